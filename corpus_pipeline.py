"""Turn a raw document table into a tokenised training mix.

Each stage takes (spark, docs, data_dir) and returns documents with their original
columns; the last one returns their tokens. ``run`` stores every stage's result as
Parquet and reads it back for the next, so a stage can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm import bpe, exact, langid, mixing, near
from rigwatch.llm.tables import read, working_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold no text in any language (null, empty or without a letter)."""
    model = langid.learn(docs)
    if model is None:
        return docs.where(langid.has_letters())
    rows = docs.select("text", F.struct(*docs.columns).alias("row"))
    found = langid.identify(rows, model, keep=("row",))
    return found.where(F.col("lang_pred") != langid.UNKNOWN).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text, white space aside.

    A row is known by its doc_id and its text, so different texts that share a doc_id, or
    lack one, each stay.
    """
    key = lambda digest: F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), digest))
    kept = exact.new_index(spark).deduplicate(docs).where("kept").select(key(F.col("digest")).alias("_key"))
    return docs.withColumn("_key", key(exact.text_digest())).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop every document but the smallest doc_id of each group of near-duplicates (a similarity of 80% or more)."""
    copies = near.near_duplicates(docs).where("doc_id > component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document comes as often as the mix begins it.
    """
    times = mixing.mixed_sizes(docs).groupBy("doc_id").agg(F.max("copies").alias("_times")).where("_times > 0")
    return (
        docs.join(times.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
        .withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int"))))
        .select(*docs.columns)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document: doc_id, n_tokens and tokens."""
    coded = bpe.encode_documents(docs, bpe.default_ranks())
    return coded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), "tokens")


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("tokenisation", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        path = working_path(spark, "stage")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
