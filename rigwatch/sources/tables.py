"""Readers for the landed tables, always with a fixed schema (nothing inferred).

The landed tables are:

* ``registry_docs``   - raw registry YAML files as loaded.
* ``pool_polls``      - one row per fetch attempt of an account.
* ``worker_samples``  - workers listed by the pool in ok fetches (largest table).
* ``coin_thresholds`` - minimum acceptable hashrate per coin.
* ``alert_routes``    - where the alerts of an account go.
* ``machine_scans``   - rounds through the racks, one row per machine scanned.

Each is stored as ``<data_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

REGISTRY_DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("loaded_ts", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

POOL_POLLS = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("fetched_ts", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("error_text", T.StringType()),
    ]
)

WORKER_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("poll_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
        T.StructField("worker", T.StringType()),
        T.StructField("hashrate", T.DoubleType()),
        T.StructField("hashrate_1h", T.DoubleType()),
        T.StructField("hashrate_24h", T.DoubleType()),
        T.StructField("last_share_ts", T.TimestampType()),
        T.StructField("detail", T.StringType()),
    ]
)

COIN_THRESHOLDS = T.StructType(
    [
        T.StructField("coin", T.StringType()),
        T.StructField("min_hashrate", T.DoubleType()),
        T.StructField("unit", T.StringType()),
    ]
)

ALERT_ROUTES = T.StructType(
    [
        T.StructField("route_id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
    ]
)

MACHINE_SCANS = T.StructType(
    [
        T.StructField("scan_id", T.LongType()),
        T.StructField("scanned_ts", T.TimestampType()),
        T.StructField("serial", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("worker", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("rated_hashrate", T.DoubleType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "registry_docs": REGISTRY_DOCS,
    "pool_polls": POOL_POLLS,
    "worker_samples": WORKER_SAMPLES,
    "coin_thresholds": COIN_THRESHOLDS,
    "alert_routes": ALERT_ROUTES,
    "machine_scans": MACHINE_SCANS,
}


def table_location(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))


def stream_location(data_dir: str, name: str) -> str:
    """Path pattern for streaming a landed table.

    The file source takes a plain path as its base folder, which fails for a
    table stored as one file; a one-character class turns the path into a
    glob that matches the table whether it is one file or a folder of files.
    """
    return os.path.join(data_dir, f"{name}.parque[t]")


#: compressed bytes that a stream reads per micro-batch (always at least one file)
STREAM_BYTES = 8 << 30


def load_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landed table as a stream of the files matching ``path``.

    A micro-batch takes at most ``max_files_per_trigger`` files, or STREAM_BYTES if
    no number is given, so a long history is read in several steps.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(STREAM_BYTES))
    return reader.parquet(path)


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, d).samples``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, item: str) -> DataFrame:
        alias = {
            "docs": "registry_docs",
            "polls": "pool_polls",
            "samples": "worker_samples",
            "thresholds": "coin_thresholds",
            "routes": "alert_routes",
            "scans": "machine_scans",
        }
        name = alias.get(item, item)
        if name not in SCHEMAS:
            raise AttributeError(item)
        return load(self.spark, self.data_dir, name)
