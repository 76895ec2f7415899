"""Idempotent table writers.

* ``replace_table``       - rewrite a whole table (rerunning a job gives the same table).
* ``replace_partitions``  - rewrite only the partitions present in the new rows,
  leaving the others untouched (dynamic partition overwrite).
* ``read_table``          - read a written table back with its schema.
* ``stored_for_now``      - rows stored while a job goes over them several times.

A job may read the table whose partitions it replaces: Spark writes the new
partitions aside and puts them in place when all of them are complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rigwatch.session import checkpoint_dir


def clustered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of each output partition together before a partitioned write,
    so that a task writes a few files instead of a small one into every partition.
    Adaptive execution spreads a very large partition over several tasks."""
    return df.hint("rebalance", *[F.col(c) for c in partition_by])


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, cluster: bool = True) -> None:
    if partition_by and cluster:
        df = clustered(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], cluster: bool = True) -> None:
    """Overwrite only the partitions that ``df`` has rows for."""
    if cluster:
        df = clustered(df, partition_by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def table_exists(spark: SparkSession, path: str) -> bool:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished."""
    return table_exists(spark, f"{path}/_SUCCESS")


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Compute rows once and read them from the shared checkpoint folder until the block ends.

    They are stored by column, so each reading takes only the columns it needs.
    """
    spark = rows.sparkSession
    path = f"{checkpoint_dir(spark)}/rows-{uuid.uuid4().hex}"
    try:
        rows.write.parquet(path)
        yield read_table(spark, path, rows.schema)
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)
