"""The daily report by mail: each account gets its machines' status of the day, the data
behind its chart and the chart itself, addressed to its email recipients.

What is attached is stored under ``day=.../account_key=...``, where the key is a digest of
the account's name, so any name makes a safe path. Running the job again replaces it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.functions.charts import status_chart
from rigwatch.functions.timeparts import utc_day, utc_hour
from rigwatch.operators import routing as rt
from rigwatch.plans.context import Fleet
from rigwatch.plans.daily import build_daily_report, hourly_states, near_days, report_for_days
from rigwatch.plans.oracle_parts import ROUTES, RUNS, with_ctes
from rigwatch.session import checkpoint_dir, table_path
from rigwatch.sinks.tables import clustered, read_table, stored_for_now

EMAIL = "email"
FLAGS = ("long_offline", "frequent_offline", "sustained_low", "frequent_low")


def account_key() -> Column:
    return F.sha2("account", 256).substr(1, 16)


def one_file_each(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Bring the rows of each small file together, and spread the files over all tasks of a shuffle.

    Writing them takes time by their number, not by their bytes, by which adaptive
    execution would put them all into one task.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def store(rows: DataFrame, path: str, days: list[dt.date] | None, keys: list[str], form: str = "parquet") -> None:
    """Write rows under their day and further ``keys``: everything anew, or the given days whole."""
    gather = one_file_each if keys else clustered
    parts = [(path, ["day", *keys], rows)]
    if days is not None:
        parts = [(f"{path}/day={day}", keys, rows.where(F.col("day") == F.lit(day)).drop("day")) for day in days]
    for place, by, part in parts:
        writer = (gather(part, by) if by else part).write.mode("overwrite").option("partitionOverwriteMode", "static")
        (writer.partitionBy(*by) if by else writer).format(form).save(place)


def of_days(rows: DataFrame, days: list[dt.date] | None) -> DataFrame:
    return rows if days is None else rows.where(F.col("day").isin(days))


def stored_series(f: Fleet, states: DataFrame, days: list[dt.date] | None) -> DataFrame:
    """The hourly counts behind the charts, stored by day and account."""
    checkpoint_dir(f.spark)
    series = of_days(hourly_states(states).withColumn("day", utc_day("hour_start")), days).checkpoint()
    store(series.withColumn("account_key", account_key()), table_path(f.spark, f.data_dir, "mail/series"), days, ["account_key"])
    return series


def draw_charts(series: DataFrame) -> DataFrame:
    """day, account, readings, chart: one picture per account and day."""
    bar = F.struct(utc_hour("hour_start").alias("hour"), "state", "readings")
    # at most 24 hours of four states each
    drawn = series.groupBy("day", "account").agg(F.sum("readings").alias("readings"), F.collect_list(bar).alias("bars"))
    return drawn.select("day", "account", "readings", status_chart(F.col("account"), F.col("day"), F.col("bars")).alias("chart"))


def stored_charts(f: Fleet, states: DataFrame, days: list[dt.date] | None) -> DataFrame:
    """The charts, stored as one file each next to the counts they show."""
    charts = draw_charts(stored_series(f, states, days))
    files = charts.select("day", account_key().alias("account_key"), "chart")
    store(files, table_path(f.spark, f.data_dir, "mail/charts"), days, ["account_key"], "text")
    return charts


def daily_status_charts(spark: SparkSession, data_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """Each account's status chart of each day (or of ``days``), stored as one file per chart
    next to the counts it shows."""
    f = Fleet(spark, data_dir)
    return stored_charts(f, f.states if days is None else f.states.where(utc_day("poll_ts").isin(days)), days)


DAILY_REPORT_MAIL_SQL = with_ctes(
    RUNS + "," + ROUTES,
    """
, flags AS (
  SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, account, worker,
         bool_or(state = 'offline' AND minutes >= 60) AS long_offline,
         count(*) FILTER (state = 'offline') >= 3 AS frequent_offline,
         bool_or(state = 'low' AND minutes >= 60) AS sustained_low
  FROM runs GROUP BY 1, 2, 3
),
counts AS (
  SELECT day, account, worker, count(*) FILTER (state = 'low') >= 3 AS frequent_low FROM states GROUP BY 1, 2, 3
),
per_account AS (
  SELECT day, account, count(*)::BIGINT AS machines, count(*) FILTER (long_offline)::BIGINT AS long_offline,
         count(*) FILTER (frequent_offline)::BIGINT AS frequent_offline,
         count(*) FILTER (sustained_low)::BIGINT AS sustained_low, count(*) FILTER (frequent_low)::BIGINT AS frequent_low
  FROM counts LEFT JOIN flags USING (day, account, worker) GROUP BY day, account
)
SELECT day, p.account, address, machines, long_offline, frequent_offline, sustained_low, frequent_low
FROM per_account p JOIN routes r ON r.account = p.account WHERE channel = 'email'
""",
)


def daily_report_mail(spark: SparkSession, data_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """One message per day, account and email recipient, with the account's report attached.

    Attached are the account's report rows, its chart series and its chart. ``days`` names
    the days to report (default: the whole history); their messages are replaced whole, so
    a repeated run leaves one message per recipient, with the newest figures. Accounts
    without problems get their report too; accounts without an email route get none.
    """
    f = Fleet(spark, data_dir)
    base = table_path(spark, data_dir, "mail")
    checkpoint_dir(spark)
    states = f.states if days is None else near_days(f.states, days, f.params)
    # the report and the charts both go over all readings
    with stored_for_now(states.select("account", "worker", "poll_ts", "state")) as states:
        report = build_daily_report(states, f.params) if days is None else report_for_days(states, days, f.params)
        report = report.checkpoint()
        store(report.withColumn("account_key", account_key()), f"{base}/reports", days, ["account_key"])
        stored_charts(f, states, days)

    counts = report.groupBy("day", "account").agg(
        F.count(F.lit(1)).alias("machines"), *[F.count_if(flag).alias(flag) for flag in FLAGS]
    )
    part = F.concat(F.lit("/day="), F.col("day").cast("string"), F.lit("/account_key="), account_key())
    name = F.format_string("%s, %s", F.col("account"), F.col("day").cast("string"))
    text = "Machines reported: %d. Offline for long: %d, often offline: %d, low for long: %d, often low: %d."
    messages = (
        rt.fanout(counts, f.routes)
        .where(F.col("channel") == EMAIL)
        .select(
            "day",
            "account",
            "address",
            "machines",
            *FLAGS,
            F.concat(F.lit("Daily machine report: "), name).alias("subject"),
            F.concat(name, F.lit("\n"), F.format_string(text, "machines", *FLAGS)).alias("contents"),
            F.array(*[F.concat(F.lit(f"{base}/{kind}"), part) for kind in ("reports", "series", "charts")]).alias("attachments"),
        )
    )
    store(messages, f"{base}/outbox", days, [])
    return of_days(read_table(spark, f"{base}/outbox", messages.schema), days).select(*messages.columns)
