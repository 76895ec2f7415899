"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced to
one row per digest, merge-anti-joined with the index without shuffling the index,
and what is new is appended.

Texts are equal when they match after removing all white space. Null and empty
texts are equal to each other. Of equal texts in a batch the longest original
stays, then the smallest doc_id; a text that the index already knows keeps its
first owner. Rows that share a doc_id share their decision. Only doc_id and text
are read, so further columns of any name are harmless; an empty batch adds
nothing and returns no rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.tables import checkpointed, read, working_path
from rigwatch.llm.text import without_white


def text_digest() -> Column:
    """What equal texts have in common: the SHA-256 of the text without white space."""
    return F.sha2(without_white(F.coalesce("text", F.lit(""))), 256)


class DigestIndex:
    """Digests seen so far, kept at ``path``; ``buckets`` must not change for a path."""

    def __init__(self, spark: SparkSession, path: str, buckets: int):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digests_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT, copies BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Decide on a batch and remember its new texts.

        Returns doc_id, digest, keep_id (the document that stays), copies (rows of
        this text in the batch that brought it) and kept. Running a batch again
        gives the same decisions.
        """
        text = F.coalesce("text", F.lit(""))
        prints = checkpointed(
            docs.select(
                "doc_id", text_digest().alias("digest"), F.char_length(text).alias("length")
            )
        )
        best = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), F.col("doc_id")))
        texts = prints.groupBy("digest").agg(best["doc_id"].alias("keep_id"), F.count("*").alias("copies"))
        new = texts.join(self.spark.table(self.table).select("digest"), "digest", "left_anti")
        new.repartition(self.buckets, "digest").write.insertInto(self.table)
        # read as plain files: with both sides shuffled, a text with very many copies can be split
        owners = self.spark.read.schema("digest string, keep_id long, copies long").parquet(self.path)
        return prints.join(owners, "digest").select(
            "doc_id", "digest", "keep_id", "copies", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index for one run, with as many buckets as the session has shuffle partitions."""
    return DigestIndex(spark, working_path(spark, "digests"), int(spark.conf.get("spark.sql.shuffle.partitions")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stands for each text of ``documents``."""
    found = new_index(spark).deduplicate(read(spark, data_dir, "documents"))
    return found.select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"), "kept", F.col("digest").alias("text_sha256")
    )


EXACT_DUPLICATES_SQL = r"""
WITH prints AS (
  SELECT doc_id, length(coalesce(text, '')) AS length,
         sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS digest
  FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY digest ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY digest) AS group_size,
       doc_id = first_value(doc_id) OVER (PARTITION BY digest ORDER BY length DESC, doc_id) AS kept,
       digest AS text_sha256
FROM prints
"""
