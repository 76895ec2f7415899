"""Registered machine counts written as text.

Registries write counts in many ways: ``30``, ``'30.0'``, ``2.75``, ``3.0e1``.
A count is read as a decimal number (exponent allowed, surrounding spaces
ignored) and truncated toward zero. Text that is not a finite decimal number
(``nan``, a placeholder word, an empty string) has no count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# a plain decimal number with an optional exponent; rejects nan, inf, hex and suffixes
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# its sign, digits before and after the point, and exponent
DECIMAL_PARTS = r"^([+-]?)([0-9]*)\.?([0-9]*)(?:[eE]([+-]?[0-9]+))?$"
MOST_DIGITS = 19  # of a BIGINT
# leading or trailing white space of any kind (Unicode spaces, tabs, line breaks, separators)
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"


def strip_space(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE, "")


def count_value(text: Column) -> Column:
    """The count text as a double, or null when it is not a decimal number."""
    t = strip_space(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def count_to_int(text: Column) -> Column:
    """The count truncated toward zero, or null when the text is no number or
    lies outside the range of a BIGINT.

    The digits before the decimal point, after the exponent has moved it, are cut out as
    text, so that no digit is lost to rounding.
    """
    t = strip_space(text)
    whole, fraction = F.regexp_extract(t, DECIMAL_PARTS, 2), F.regexp_extract(t, DECIMAL_PARTS, 3)
    exponent = F.regexp_extract(t, DECIMAL_PARTS, 4)
    digits = F.concat(whole, fraction)
    zeros = F.length(digits) - F.length(F.ltrim(digits, F.lit("0")))
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("decimal(38,0)"))
    # digits before the point, leading zeros aside
    before = F.length(whole) + shift - zeros
    kept = F.substring(F.rpad(F.ltrim(digits, F.lit("0")), MOST_DIGITS, "0"), F.lit(1), before.try_cast("int"))
    size = (
        F.when((zeros == F.length(digits)) | exponent.startswith("-") & shift.isNull() | (before <= 0), F.lit("0"))
        .when(before <= MOST_DIGITS, kept)
    )
    sign = F.when(t.startswith("-"), "-").otherwise("")
    return F.when(t.rlike(DECIMAL_TEXT), F.concat(sign, size).try_cast("long"))
