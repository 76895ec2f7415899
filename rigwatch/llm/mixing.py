"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by hash and cut into blocks of equally many
words. The mix is a sequence of slots: slot i has the golden-ratio point
frac(i * phi), which falls into one source's share of the whole, so sources
alternate evenly at every length of the sequence. The r-th slot of a source takes
its r-th block, starting over after the last; the last slot is cut so that the
source gives exactly the words of its target.

A source may give at most MAX_EPOCHS times its words; what it cannot give is shared
among the others by weight. Null counts as a source of its own, ordered last. Null
or empty texts have no words: they are never taken. Repeated rows are separate
documents. An empty corpus gives an empty mix. Only doc_id, text and source are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm.tables import checkpointed, read
from rigwatch.llm.text import word_count

BLOCK_WORDS = 1024
MAX_EPOCHS = 3
_GOLDEN = (math.sqrt(5) - 1) / 2
_CELLS = 1024


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source: its words, its target and its number of blocks and slots.

    ``sizes`` has a row (source, size) per document. Sources in code-point order weigh
    1, 2, 3, 1, ... The windows run over this table of one row per source.
    """
    one = Window.orderBy(F.col("source").isNull(), "source")
    fill = Window.orderBy("full_at", F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    total, capped = F.sum("source_size").over(everything), F.lit(MAX_EPOCHS) * F.col("source_size")
    level = (F.col("total") - (F.sum("most").over(fill) - F.col("most"))) / (
        F.sum("weight").over(everything) - F.sum("weight").over(fill) + F.col("weight")
    )
    block = F.lit(BLOCK_WORDS)
    goal = F.col("goal")
    rest = goal % F.greatest("source_size", F.lit(1))
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", (F.row_number().over(one) - 1) % 3 + 1)
        .withColumn("total", total)
        .withColumn("most", capped)
        .withColumn("full_at", F.col("most") / F.col("weight"))
        # words per weight if exactly the sources before this one are full
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.col("level")))
        .withColumn("goal", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn(
            "slots",
            F.when(F.col("source_size") == 0, 0).otherwise(
                F.floor(goal / F.col("source_size")) * F.col("blocks") + F.ceil(rest / block)
            ),
        )
        .select("source", "source_size", "target", "goal", "blocks", "slots")
    )


def _running(rows: DataFrame, part: str, order: list, value: Column, name: str) -> DataFrame:
    """Sum of ``value`` over the earlier rows of the same source.

    ``part`` cuts a source into ordered parts; only their sums are gathered per
    source, so no task has to order a whole source.
    """
    parts = rows.groupBy("source", part).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("source").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col("source").alias("_source"), F.col(part).alias("_part"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("source", part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(parts, F.col("source").eqNullSafe(F.col("_source")) & (F.col(part) == F.col("_part")))
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_source", "_part", "_before")
    )


def slot_schedule(spark: SparkSession, targets: DataFrame) -> DataFrame:
    """The mix as slots: (slot, source, block, words), where words cuts the last block."""
    share = Window.orderBy(F.col("source").isNull(), "source")
    n = targets.agg(F.sum("slots")).first()[0] or 0
    ranges = targets.where("slots > 0").withColumn("high", F.sum("slots").over(share) / F.lit(max(n, 1)))
    ranges = ranges.withColumn("low", F.coalesce(F.lag("high").over(share), F.lit(0.0)))
    cells = ranges.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS)))
    )
    # i * phi in two parts, so that the fraction stays exact for very long schedules
    high, low = F.floor(F.col("slot") / 2**20), F.col("slot") % 2**20
    point = (high * F.lit(_GOLDEN * 2**20 % 1.0) + low * F.lit(_GOLDEN)) % 1.0
    points = spark.range(n).withColumnRenamed("id", "slot").withColumn("point", point)
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    chosen = (
        points.join(cells, "cell")
        .where("point >= low AND point < high")
        .withColumn("part", F.floor(F.col("slot") / F.lit(math.isqrt(n) + 1)))
        .select("slot", "part", "source", "source_size", "goal", "blocks", "slots")
    )
    ranked = _running(chosen, "part", ["slot"], F.lit(1), "rank").where("rank < slots")
    # points fall within a few slots of each share; the few still missing come last
    counts = chosen.groupBy("source").agg(F.count("*").alias("have")).withColumnRenamed("source", "_source")
    missing = (
        targets.where("slots > 0")
        .join(counts, F.col("source").eqNullSafe(F.col("_source")), "left")
        .withColumn("have", F.coalesce("have", F.lit(0)))
        .where("have < slots")
        .withColumn("rank", F.explode(F.sequence("have", F.col("slots") - 1)))
        .withColumn("slot", F.lit(n) + F.col("rank"))
    )
    columns = ["slot", "source", "source_size", "goal", "blocks", "rank"]
    left = F.col("goal") - F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size")
    block = F.col("rank") % F.col("blocks")
    return (
        ranked.select(columns)
        .union(missing.select(columns))
        .select("slot", "source", block.alias("block"), (left - block * BLOCK_WORDS).alias("words"))
    )


def mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes, and the pieces of documents that make up the mix.

    The first has row (a row's number), doc_id, size, source_size and target. The second
    has slot, row, from_word and to_word: read by slot, it is the mixed corpus.
    """
    spark = docs.sparkSession
    sizes = checkpointed(
        docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "source", word_count(F.col("text")).alias("size")
        )
    )
    targets = checkpointed(source_targets(sizes))
    parts = math.isqrt(sizes.count()) + 1
    shuffled = sizes.withColumn("order", F.xxhash64("doc_id")).withColumn("part", F.pmod("order", F.lit(parts)))
    placed = _running(shuffled.where("size > 0"), "part", ["order", "row"], F.col("size"), "start")
    last = F.col("start") + F.col("size")
    pieces = (
        placed.withColumn(
            "block",
            F.explode(F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((last - 1) / BLOCK_WORDS))),
        )
        .withColumn("opens", F.greatest("start", F.col("block") * BLOCK_WORDS))
        .withColumn("closes", F.least(last, (F.col("block") + 1) * BLOCK_WORDS))
        .select(F.col("source").alias("_source"), F.col("block").alias("_block"), "row", "start", "opens", "closes")
    )
    slots = slot_schedule(spark, targets)
    cut = F.least("closes", F.col("block") * BLOCK_WORDS + F.col("words"))
    taken = (
        slots.join(pieces, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
        .withColumn("cut", cut)
        .where("cut > opens")
        .select("slot", "row", (F.col("opens") - F.col("start")).alias("from_word"), (F.col("cut") - F.col("start")).alias("to_word"))
    )
    known = targets.select(F.col("source").alias("_source"), "source_size", "target")
    sized = sizes.join(known, F.col("source").eqNullSafe(F.col("_source"))).select(
        "row", "doc_id", "size", "source_size", "target"
    )
    return sized, taken


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Per document: size, its source's size and target, the words taken and how often it begins."""
    sized, taken = mix(docs)
    sums = taken.groupBy("row").agg(
        F.sum(F.col("to_word") - F.col("from_word")).alias("taken"),
        F.count_if(F.col("from_word") == 0).alias("copies"),
    )
    return sized.join(sums, "row", "left").drop("row").na.fill(0, ["taken", "copies"])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mixed_sizes(read(spark, data_dir, "documents")).drop("copies")
