"""Where the corpus operators read their input and keep intermediate tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rigwatch.session import checkpoint_dir
from rigwatch.workers import ensure_importable


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def working_path(spark: SparkSession, name: str) -> str:
    """A new folder name in the storage that all executors share."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """The frame, computed once and stored where every executor can read it."""
    checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def map_arrow(frame: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema) -> DataFrame:
    """``mapInArrow`` on workers that can import this package."""
    ensure_importable(frame.sparkSession)
    return frame.mapInArrow(run, schema)
