"""Alert routing: who receives the alerts of an account, and on which channel.

Routes are cleaned first (enabled only, channel trimmed and lower-cased,
address trimmed, duplicates collapsed). An account uses its own routes on a
channel when it has any there, otherwise the default routes (null account) of
that channel. The default routes are a fixed set that does not grow with the
accounts; they enter the plan as one array value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rigwatch.config import DEFAULT, Params
from rigwatch.functions.timeparts import utc_minute_text


def clean_routes(routes: DataFrame) -> DataFrame:
    """account, channel, address of enabled routes, normalized and distinct."""
    return (
        routes.where(F.col("enabled"))
        .select("account", F.lower(F.trim("channel")).alias("channel"), F.trim("address").alias("address"))
        .distinct()
    )


def fanout(rows: DataFrame, routes: DataFrame) -> DataFrame:
    """Every row once per recipient of its account, with ``channel`` and ``address``.

    Rows without an account have no recipient.
    """
    clean = clean_routes(routes)
    pairs = F.collect_list(F.struct("channel", "address"))
    own = clean.where(F.col("account").isNotNull()).groupBy("account").agg(pairs.alias("_own"))
    defaults = clean.where(F.col("account").isNull()).agg(pairs).scalar()
    mine = F.coalesce("_own", F.array().cast("array<struct<channel:string,address:string>>"))
    others = F.filter(
        "_defaults",
        lambda d: ~F.exists(mine, lambda o: F.coalesce(o["channel"] == d["channel"], F.lit(False))),
    )
    return (
        rows.where(F.col("account").isNotNull())
        .join(own, on="account", how="left")
        .withColumn("_defaults", defaults)
        .withColumn("_route", F.explode(F.concat(mine, others)))
        .select(*rows.columns, "_route.channel", "_route.address")
    )


def resolve(accounts: DataFrame, routes: DataFrame) -> DataFrame:
    """account, channel, address for every account in ``accounts``."""
    return fanout(accounts.select("account").distinct(), routes)


def message_columns(alerts: DataFrame) -> DataFrame:
    """Add subject and contents text naming account, kind, site, machines and poll time."""
    site = F.coalesce(F.col("site"), F.lit("unknown"))
    when = F.concat(utc_minute_text("poll_ts"), F.lit(" UTC"))
    return alerts.withColumn(
        "subject", F.format_string("[%s] %s alert at site %s", F.col("account"), F.col("kind"), site)
    ).withColumn(
        "contents",
        F.format_string(
            "Account %s, site %s: %d machine(s) %s at the %s cycle.",
            F.col("account"),
            site,
            F.col("machines"),
            F.col("kind"),
            when,
        ),
    )


def audit(routes: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """route_id, account, issues (sorted) for every route with at least one issue.

    Copies are counted per (account, normalized channel, trimmed address);
    window partitions treat null accounts as equal, like the default routes.
    """
    from pyspark.sql import Window

    norm_channel = F.lower(F.trim("channel"))
    norm_address = F.trim("address")
    same = Window.partitionBy("account", norm_channel, norm_address)
    keyed = routes.withColumn("_ch", norm_channel).withColumn("_copies", F.count(F.lit(1)).over(same))
    issues = F.array_compact(
        F.array(
            F.when(~F.col("enabled"), F.lit("disabled")),
            F.when(F.col("_copies") > 1, F.lit("duplicate")),
            F.when(F.col("channel") != F.col("_ch"), F.lit("channel_spelling")),
            F.when(F.col("address") != norm_address, F.lit("address_spaces")),
            F.when(~F.col("_ch").isin(*params.channels), F.lit("unknown_channel")),
        )
    )
    return keyed.select("route_id", "account", F.array_sort(issues).alias("issues")).where(F.size("issues") > 0)
