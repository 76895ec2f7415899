"""Replay-safe micro-batch landing and versioned results for ``foreachBatch`` jobs.

Structured Streaming's ``foreachBatch`` is at-least-once: after a failure a
micro-batch runs again with the same id and the same input. Every write here
goes to folders of its batch id and replaces them, so a replay never
duplicates a row.

*Landed rows* are stored by UTC day, then by batch. A micro-batch that needs what
landed earlier for the days it touches lists and reads the folders of these days
only, however long the stream has been running.

*Results* that late data can change (the alerts of a cycle, the offline report
of an hour) are recomputed for the keys a batch touches and written as one run
per batch, together with a marker row per touched key (a recomputation can
legitimately produce no rows). Readers take, per key, the rows of the newest
batch only. Every RUNS runs are merged into one of the next level, without the
rows that newer ones replaced, so a reader opens at most RUNS runs a level
and each row is rewritten once a level. Merged runs stand in for the ones they were
made of, which are not read again and may be removed by the storage's own
retention rules.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.sinks.tables import is_complete, replace_partitions, table_exists

# version of the folder layout below; stream jobs keep their state under a
# name carrying it, so a layout change starts from fresh state
STATE_LAYOUT = 4
RUNS = 32
#: 32 ** 4 micro-batches of 15 minutes are 30 years
LEVELS = 4


class VersionedStore:
    """Landed rows and results of one streaming job under ``base``.

    ``key`` names the columns results are versioned by, and ``results`` gives the
    schema of each result table; both are empty for a job that only lands rows.
    """

    def __init__(self, spark: SparkSession, base: str, key: T.StructType | None = None,
                 results: dict[str, T.StructType] | None = None, runs: int = RUNS):
        self.spark = spark
        self.base = base
        self.key = key.fieldNames() if key else []
        self.schemas = {
            name: T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
            for name, schema in {**(results or {}), "keys": key or T.StructType()}.items()
        }
        self.runs = runs

    def path(self, name: str) -> str:
        return os.path.join(self.base, name)

    @property
    def checkpoint(self) -> str:
        return self.path("_checkpoint")

    def land(self, name: str, rows: DataFrame, batch_id: int, sort_by: list[str] | None = None) -> None:
        """Write this batch's rows, which have a ``day``, replacing what this batch wrote before.

        ``sort_by`` orders rows inside each file so that parquet row-group
        statistics let later reads skip to the keys they need.
        """
        rows = rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if sort_by:
            rows = rows.sortWithinPartitions("day", *sort_by)
        replace_partitions(rows, self.path(name), ["day", "batch_id"], cluster=False)

    def landed(self, name: str, schema: T.StructType, days: Iterable[dt.date | None] | None = None) -> DataFrame | None:
        """Landed rows, of the given days or all; None where nothing has landed."""
        base = self.path(name)
        paths = [base] if days is None else [f"{base}/day={day}" for day in sorted(d for d in set(days) if d)]
        paths = [path for path in paths if table_exists(self.spark, path)]
        if not paths:
            return None
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths)

    def _run(self, name: str, level: int, number: int) -> str:
        return self.path(f"{name}/level-{level}/run-{number}")

    def _read(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def write(self, name: str, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a result of one batch, and return it as stored."""
        columns = self.schemas[name].fieldNames()
        path = self._run(name, 0, batch_id)
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).select(*columns).write.mode("overwrite").parquet(path)
        return self._read(name, [path]).drop("batch_id")

    def publish(self, keys: DataFrame, batch_id: int) -> None:
        """Make the results of a batch current for the keys it recomputed, and merge full levels.

        Comes after all results of the batch are written: until then readers see those before.
        """
        self.write("keys", keys, batch_id)
        for level in range(1, LEVELS + 1):
            number, rest = divmod(batch_id + 1, self.runs**level)
            if rest:
                break
            self._merge(level, number - 1)

    def _merge(self, level: int, number: int) -> None:
        parts = range(number * self.runs, (number + 1) * self.runs)
        # a batch without rows may have left no run
        stored = {
            name: self._read(name, [p for p in (self._run(name, level - 1, i) for i in parts) if is_complete(self.spark, p)])
            for name in self.schemas
        }
        newest = self._newest(stored.pop("keys"))
        for name, rows in stored.items():
            self._current(rows, newest).write.mode("overwrite").parquet(self._run(name, level, number))
        newest.write.mode("overwrite").parquet(self._run("keys", level, number))

    def _newest(self, keys: DataFrame) -> DataFrame:
        return keys.groupBy(*self.key).agg(F.max("batch_id").alias("batch_id"))

    def _current(self, rows: DataFrame, newest: DataFrame) -> DataFrame:
        cond = [rows[k].eqNullSafe(newest[k]) for k in self.key] + [rows["batch_id"] == newest["batch_id"]]
        return rows.join(newest, on=cond, how="left_semi")

    def run_paths(self, name: str) -> list[str]:
        """The fewest runs that hold all published batches: at each batch the largest merged run that starts there."""
        found, batch = [], 0
        while True:
            for level in range(LEVELS, -1, -1):
                number, rest = divmod(batch, self.runs**level)
                if not rest and is_complete(self.spark, path := self._run(name, level, number)):
                    found.append(path)
                    batch += self.runs**level
                    break
            else:
                return found

    def current(self, name: str) -> DataFrame:
        """Rows of the newest version of every key.

        The newest version per key is a per-key max over the (small) marker
        table; the rows then join it on key and batch id.
        """
        keys = self._newest(self._read("keys", self.run_paths("keys")))
        return self._current(self._read(name, self.run_paths(name)), keys).drop("batch_id")


def spread(batch: DataFrame) -> DataFrame:
    """A micro-batch that arrived in fewer partitions than the cluster has cores
    (one large file, say) is spread round-robin so that landing and
    recomputation use every core. Round-robin rather than by key: one account
    may hold a large share of a cycle's rows."""
    target = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < target:
        return batch.repartition(target)
    return batch


def run_stream(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None):
    """Start ``stream`` with ``handler`` as its foreachBatch sink.

    ``trigger`` defaults to one cycle every 15 minutes; pass
    ``{"availableNow": True}`` to process what has landed and stop.
    """
    trig = trigger or {"processingTime": "15 minutes"}
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(**trig)
        .start()
    )
    if trig.get("availableNow") or trig.get("once"):
        query.awaitTermination()
    return query
