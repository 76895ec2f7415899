"""Session helpers: build a session for the command line and find shared storage.

Jobs that write tables (the registry, the reading history, the outbox, the
daily report, stream state) put them under one *warehouse* folder. It is taken,
in order, from the session setting ``rigwatch.warehouse.dir``, or from a
``rigwatch`` folder inside the folder named by ``spark.checkpoint.dir`` - the
shared folder a cluster names for checkpoints, which every executor can reach,
and which stays the same across applications so streams resume. Only a
local-mode session without either setting gets a temporary folder, as in tests.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "rigwatch.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "rigwatch") -> SparkSession:
    """Session with the settings the jobs are tuned for (AQE on, UTC, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder as named in the settings, if any.

    (The context checkpoints into a per-application subfolder of it; tables
    that must outlive the application are placed relative to this folder.)
    """
    named = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if named:
        return named
    current = spark.sparkContext.getCheckpointDir()
    return os.path.dirname(current.rstrip("/")) if current else None


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder, and return it.

    The context uses the configured shared folder; only a local session with
    none configured gets a temporary folder, as in tests. A cluster without
    one is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = configured_checkpoint_dir(spark)
    if named:
        sc.setCheckpointDir(named)
    elif _is_local(spark):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rigwatch-checkpoint-"))
    else:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job")
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """Where written tables and stream state go (stable across applications)."""
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit
    named = configured_checkpoint_dir(spark)
    if named:
        return os.path.join(named, "rigwatch")
    if not _is_local(spark):
        raise RuntimeError(f"set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a folder shared by all executors")
    # a local session with nothing configured: one temporary warehouse for this session
    local = tempfile.mkdtemp(prefix="rigwatch-warehouse-")
    spark.conf.set(WAREHOUSE_CONF, local)
    return local


def dataset_key(data_dir: str) -> str:
    """A short stable folder name for one input folder, so outputs of different
    inputs never mix and rerunning a job on the same input reuses its tables."""
    norm = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    tail = os.path.basename(norm.rstrip("/")) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{tail}-{digest}"


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the table ``name`` derived from ``data_dir`` is stored."""
    return os.path.join(warehouse_dir(spark), dataset_key(data_dir), name)
