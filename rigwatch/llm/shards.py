"""Cut a corpus into shards of bounded size by extendible hashing.

A document's shard is named by the leading bits of its hash. All documents start in
one shard; a shard over the byte limit splits on the next bit, and only that one, so
shards have different depths and each fits the limit. Sizes are summed per group of
leading bits before any shuffle, and the directory has one row per shard.

The first 40 bits come from doc_id, the others from the row, so rows that repeat a
doc_id can be separated too. A single row larger than the limit is a shard of its
own. Null or empty text has size 0; an empty table has no shards. Other columns than
doc_id and text are carried along only if asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.tables import checkpointed, read

SHARD_BYTES = 64 << 20
_ROW_BITS = 24
_MORE_BITS = 6


def _prefix(depth: Column | int) -> Column:
    """The first ``depth`` of a hash's 63 bits, as a number."""
    return F.expr(f"shiftrightunsigned(hash, {63 - depth})")


def assign_shards(docs: DataFrame, limit: int = SHARD_BYTES, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every document with bytes, shard (its leading bits) and depth."""
    row_mask = (1 << _ROW_BITS) - 1
    key = F.xxhash64("doc_id").bitwiseAND(F.lit(((1 << 63) - 1) ^ row_mask))
    own = F.xxhash64("doc_id", F.monotonically_increasing_id()).bitwiseAND(F.lit(row_mask))
    rows = checkpointed(
        docs.select(
            F.struct(*keep).alias("kept"),
            F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"),
            key.bitwiseOR(own).alias("hash"),
        )
    )
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    depth, least, waiting, done = (total // limit).bit_length() + _MORE_BITS, 0, rows, []
    while True:
        depth = min(depth, 63)
        cells = checkpointed(
            waiting.groupBy(_prefix(depth).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        )
        above = cells.withColumn("depth", F.explode(F.sequence(F.lit(least), F.lit(depth)))).withColumn(
            "prefix", F.expr(f"shiftrightunsigned(cell, {depth} - depth)")
        )
        fits = above.groupBy("depth", "prefix").agg(F.sum("bytes").alias("size"), F.sum("n").alias("rows"))
        fits = fits.where((F.col("size") <= limit) | (F.col("rows") == 1) | (F.col("depth") == 63))
        found = checkpointed(above.join(fits, ["depth", "prefix"]).groupBy("cell").agg(F.min("depth").alias("depth")))
        placed = waiting.withColumn("cell", _prefix(depth)).join(found, "cell")
        shard = F.expr(f"substring(lpad(bin(cell), {depth}, '0'), 1, depth)")
        done.append(placed.select("kept.*", "bytes", shard.alias("shard"), "depth"))
        full = cells.join(found, "cell", "left_anti").select("cell")
        if full.isEmpty():
            break
        waiting = waiting.withColumn("cell", _prefix(depth)).join(full, "cell", "left_semi").drop("cell")
        least, depth = depth + 1, depth + _MORE_BITS
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    return result


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the documents as Parquet, one folder ``shard=<bits>`` per shard."""
    sharded = assign_shards(docs, limit, tuple(docs.columns)).withColumnRenamed("bytes", "shard_bytes")
    sharded.drop("shard_bytes", "depth").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read(spark, data_dir, "documents"))
