"""Landing jobs: the deduplicated reading history, its upsert, and sample validation.

The history is the table every report could read instead of the raw landing
table: one row per (account, poll_ts, worker), partitioned by UTC day so that
day-bounded reports prune partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.functions.timeparts import MICROS_PER_MINUTE, micros, utc_day
from rigwatch.operators import readings as rd
from rigwatch.plans.context import Fleet
from rigwatch.plans.snapshots import detail_columns
from rigwatch.session import table_path
from rigwatch.sinks.tables import read_table, replace_partitions, replace_table, table_exists

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("worker", T.StringType()),
        T.StructField("hashrate", T.DoubleType()),
        T.StructField("hashrate_1h", T.DoubleType()),
        T.StructField("hashrate_24h", T.DoubleType()),
        T.StructField("last_share_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

HISTORY_KEY = ["account", "poll_ts", "worker"]

#: tasks, and so files, that the readings of one day are spread over at most
SLICES = 64
#: readings that a merge writes with one task
TASK_ROWS = 500_000


def by_day(rows: DataFrame) -> DataFrame:
    """Bring all copies of a reading together, and a day into few tasks, in one shuffle.

    Adds ``slice``; windows over it, ``day`` and the key need no further shuffle,
    nor does a write partitioned by day.
    """
    machine = F.pmod(F.xxhash64("account", "worker"), F.lit(SLICES))
    return rows.withColumn("slice", machine).repartition("day", "slice")


def history_rows(samples: DataFrame) -> DataFrame:
    """Deduplicated readings with the history columns and their ``day``, clustered by day."""
    named = samples.where(F.col("worker").isNotNull()).select(*rd.HISTORY_COLUMNS, utc_day("poll_ts").alias("day"))
    return rd.first_received(by_day(named), ["day", "slice", *HISTORY_KEY]).drop("slice")


SAMPLE_LOAD_SQL = """
SELECT * EXCLUDE (rn), CAST(timezone('UTC', poll_ts) AS DATE) AS day FROM (
  SELECT account, coin, poll_ts, worker, hashrate, hashrate_1h, hashrate_24h, last_share_ts, received_ts, sample_id,
         row_number() OVER (PARTITION BY account, poll_ts, worker ORDER BY received_ts, sample_id) AS rn
  FROM worker_samples WHERE worker IS NOT NULL) t WHERE rn = 1
"""


def sample_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw samples into the reading history, partitioned by day.

    Rows without a worker go to the quarantine table; repeated deliveries keep
    the first-received copy. Both tables are rewritten from the landed rows, so
    a rerun leaves them unchanged.
    """
    f = Fleet(spark, data_dir)
    path = table_path(spark, data_dir, "reading_history")
    replace_table(history_rows(f.samples), path, ["day"], cluster=False)
    quarantine = f.samples.where(F.col("worker").isNull()).withColumn("reason", F.lit("null_worker"))
    replace_table(quarantine, table_path(spark, data_dir, "sample_quarantine"))
    stored = read_table(spark, path, HISTORY_SCHEMA)
    replace_table(load_stats(f.samples, stored), table_path(spark, data_dir, "sample_load_stats"))
    return stored


def load_stats(samples: DataFrame, history: DataFrame) -> DataFrame:
    """Per day: rows landed, rows quarantined, repeated copies dropped, readings kept."""
    landed = samples.groupBy(utc_day("poll_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("landed"), F.count_if(F.col("worker").isNull()).alias("quarantined")
    )
    kept = history.groupBy("day").agg(F.count(F.lit(1)).alias("kept"))
    both = landed.join(kept, on="day", how="left").na.fill(0, ["kept"])
    return both.withColumn("copies_dropped", F.col("landed") - F.col("quarantined") - F.col("kept"))


def merge_batch(spark: SparkSession, path: str, batch: DataFrame) -> None:
    """Upsert landed rows into the history at ``path``.

    A new key is inserted; for a known key the copy received first (then the
    smaller sample_id) wins. Only day partitions that gain or change a row are
    rewritten; merging the same batch again finds nothing to change.
    """
    if not table_exists(spark, path):
        replace_table(history_rows(batch), path, ["day"], cluster=False)
        return
    columns = HISTORY_SCHEMA.fieldNames()
    incoming = batch.where(F.col("worker").isNotNull()).withColumn("day", utc_day("poll_ts")).select(*columns)
    stored = read_table(spark, path, HISTORY_SCHEMA)
    current = of_days(stored, incoming.select("day").distinct())
    # stored copies take part with what orders them only; of equal copies the stored one stays
    known = current.select("day", *HISTORY_KEY, "received_ts", "sample_id", F.lit(True).alias("known"))
    copies = by_day(incoming.withColumn("known", F.lit(False)).unionByName(known, allowMissingColumns=True))
    same = Window.partitionBy("day", "slice", *HISTORY_KEY)
    place = F.row_number().over(same.orderBy("received_ts", "sample_id", F.col("known").desc()))
    better = (
        copies.select("*", place.alias("place"), F.max("known").over(same).alias("replaces"))
        .where((F.col("place") == 1) & ~F.col("known"))
        .select(*columns, "replaces")
        .persist()
    )
    # stored rows are rarely replaced: counted first, so that few of them are broadcast
    replaced = better.where("replaces").select(*[F.col(c).alias(f"_{c}") for c in HISTORY_KEY]).persist()
    try:
        replaced.count()
        n = better.count()
        if not n:
            return
        changed_days = better.select("day").distinct()
        is_replaced = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in HISTORY_KEY]
        kept = of_days(current, changed_days).join(replaced, is_replaced, "left_anti")
        merged = kept.select(*columns).unionByName(better.select(*columns).coalesce(-(-n // TASK_ROWS)))
        replace_partitions(merged, path, ["day"], cluster=False)
    finally:
        replaced.unpersist()
        better.unpersist()


def of_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """The rows of the given days; a missing day counts as one."""
    wanted = F.broadcast(days.select(F.col("day").alias("_day")))
    return rows.join(wanted, F.col("day").eqNullSafe(F.col("_day")), "left_semi")


# the cut time that splits the landed rows into a stored history and a new batch
UPSERT_CUT = dt.datetime(2026, 3, 5, 0, 0, tzinfo=dt.timezone.utc)


def history_upsert(spark: SparkSession, data_dir: str, cut: dt.datetime = UPSERT_CUT) -> DataFrame:
    """Build the history from rows received before ``cut``, then merge the rows
    received from ``cut`` on as a new batch. The result equals loading the
    whole table at once; merging the same batch again changes nothing."""
    f = Fleet(spark, data_dir)
    path = table_path(spark, data_dir, "upserted_history")
    early = f.samples.where(F.col("received_ts") < F.lit(cut))
    late = f.samples.where(F.col("received_ts") >= F.lit(cut))
    replace_table(history_rows(early), path, ["day"], cluster=False)
    merge_batch(spark, path, late)
    return read_table(spark, path, HISTORY_SCHEMA)


SAMPLE_VALIDATION_SQL = """
WITH r AS (
  SELECT sample_id, account, poll_ts, unnest([
    CASE WHEN worker IS NULL THEN 'null_worker' END,
    CASE WHEN hashrate < 0 THEN 'negative_hashrate' END,
    CASE WHEN detail IS NOT NULL
          AND NOT (CASE WHEN json_valid(detail) THEN json_type(detail) = 'OBJECT' ELSE false END)
         THEN 'bad_detail' END,
    CASE WHEN epoch_us(poll_ts) % 900000000 <> 0 THEN 'off_grid' END,
    CASE WHEN received_ts < poll_ts THEN 'early_receipt' END]) AS reason
  FROM worker_samples
)
SELECT * FROM r WHERE reason IS NOT NULL
"""


def validation_failures(samples: DataFrame, poll_minutes: int = 15) -> DataFrame:
    """sample_id, account, poll_ts, reason for each rule a landed row breaks."""
    valid_detail, _ = detail_columns(F.col("detail"))
    step = poll_minutes * MICROS_PER_MINUTE
    reasons = F.array_compact(
        F.array(
            F.when(F.col("worker").isNull(), F.lit("null_worker")),
            F.when(F.col("hashrate") < 0, F.lit("negative_hashrate")),
            F.when(F.col("detail").isNotNull() & ~valid_detail, F.lit("bad_detail")),
            F.when(F.pmod(micros("poll_ts"), F.lit(step)) != 0, F.lit("off_grid")),
            F.when(F.col("received_ts") < F.col("poll_ts"), F.lit("early_receipt")),
        )
    )
    return samples.select("sample_id", "account", "poll_ts", F.explode(reasons).alias("reason"))


def sample_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed sample rows that break a validation rule, one row per rule broken,
    written to the sample quarantine table."""
    f = Fleet(spark, data_dir)
    path = table_path(spark, data_dir, "sample_validation")
    failures = validation_failures(f.samples, f.params.poll_minutes)
    replace_table(failures, path)
    return read_table(spark, path, failures.schema)
