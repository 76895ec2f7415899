"""Status charts as SVG text, built from columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rigwatch.functions.states import LOW, OFFLINE, OK, UNKNOWN

COLOURS = {OK: "#2a9d8f", LOW: "#e9c46a", OFFLINE: "#d1495b", UNKNOWN: "#8d99ae"}
HOUR_WIDTH, BAR_WIDTH, PLOT_HEIGHT = 40, 9, 200
LEFT, TOP = 20, 50

# everything but the characters that XML 1.0 can carry
_NOT_XML = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"


def xml_text(text: Column) -> Column:
    """Text that stands for itself inside an XML element; what XML cannot carry becomes U+FFFD."""
    safe = F.regexp_replace(text, _NOT_XML, "�")
    for sign, name in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        safe = F.replace(safe, F.lit(sign), F.lit(name))
    return safe


def status_chart(account: Column, day: Column, bars: Column) -> Column:
    """One picture: hours of the day from left to right, a bar per state with readings.

    ``bars`` is an array of structs with hour (0 to 23), state and readings. All bars of a
    picture share one scale, on which the highest fills the plot.
    """
    top = F.array_max(F.transform(bars, lambda b: b["readings"]))
    place = F.create_map(*[F.lit(v) for i, state in enumerate(COLOURS) for v in (state, i * BAR_WIDTH)])
    colour = F.create_map(*[F.lit(v) for pair in COLOURS.items() for v in pair])

    def rect(bar: Column) -> Column:
        height = bar["readings"] / top * F.lit(float(PLOT_HEIGHT))
        return F.format_string(
            '<rect x="%d" y="%s" width="%d" height="%s" fill="%s" data-hour="%d" data-state="%s" data-readings="%d"/>',
            F.lit(LEFT) + bar["hour"] * F.lit(HOUR_WIDTH) + place[bar["state"]],
            (F.lit(float(TOP + PLOT_HEIGHT)) - height).cast("string"),
            F.lit(BAR_WIDTH - 1),
            height.cast("string"),
            colour[bar["state"]],
            bar["hour"],
            bar["state"],
            bar["readings"],
        )

    base = TOP + PLOT_HEIGHT
    hours = "".join(f'<text x="{LEFT + h * HOUR_WIDTH}" y="{base + 15}">{h:02d}</text>' for h in range(24))
    legend = "".join(
        f'<text x="{LEFT + 420 + i * 90}" y="20" fill="{c}">{state}</text>' for i, (state, c) in enumerate(COLOURS.items())
    )
    width, height = LEFT + 24 * HOUR_WIDTH, base + 40
    return F.concat(
        F.lit(f'<svg xmlns="http://www.w3.org/2000/svg" viewBox="0 0 {width} {height}" font-family="sans-serif" font-size="12">'),
        F.lit(f'<text x="{LEFT}" y="20" font-size="15">'),
        xml_text(account),
        F.lit(" "),
        day.cast("string"),
        F.lit("</text>" + legend),
        F.array_join(F.transform(F.array_sort(bars), rect), ""),
        F.lit(f'{hours}<text x="{LEFT}" y="{base + 32}">hour (UTC); bars: readings per state</text></svg>'),
    )
