"""Whitening of embeddings with distributed block matrices.

Whitened vectors have mean 0, variance 1 in every component, and no correlation
between components, so distances no longer depend on a few dominant directions.

1. Vectors are put on a grid (``on_grid``), and every distinct one counts once.
2. Numbered and centred, they form a BlockMatrix; its transpose times itself is the
   scatter matrix, one small square whatever the number of vectors.
3. The driver finds the eigenvectors of that square.
4. The BlockMatrix times the whitening matrix gives the whitened vectors, and the
   scatter of those shows how far they are from being white.

Vectors that are null, empty, or hold null, non-finite or very large entries are left
out, and so are those of another length than most have. Copies of a vector get the same
result. Components without variance are left out; a table with fewer than two distinct
vectors therefore gives an empty result. Only vec_id and embedding are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.grid import on_grid
from rigwatch.llm.tables import checkpointed, read

COMPONENTS, SCALE = 16, 64
ROWS_PER_BLOCK, BLOCKS_PER_TASK = 1024, 128
#: a component with less than this share of the largest variance counts as having none
_NO_VARIANCE = 1e-12
_WHITENED = "vec_id long, deviation long, whitened array<double>"


def numbered(frame: DataFrame) -> DataFrame:
    """The rows, stored, with ``row`` numbers 0, 1, ... without gaps."""
    stored = checkpointed(frame).withColumn("_at", F.monotonically_increasing_id())
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = stored.groupBy(part.alias("part")).count().orderBy("part").collect()  # one row per partition
    starts = np.cumsum([0] + [row["count"] for row in counts]).tolist()
    first = frame.sparkSession.createDataFrame(
        [(row.part, start) for row, start in zip(counts, starts)], "part long, start long"
    )
    return stored.join(F.broadcast(first), part == F.col("part")).select(
        *frame.columns, (F.col("start") + place).alias("row")
    )


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The matrix's transpose times itself, added up by as many tasks as its size asks for."""
    tasks = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    # Spark's method can split the sum over the rows; its Python form lacks that argument
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


@dataclass
class Whitening:
    """``rows`` has vec_id, deviation and whitened (one entry per component).

    ``n`` is the number of distinct vectors, ``explained`` each component's share of the
    variance, and ``identity_error`` the largest entry by which the covariance of the
    whitened vectors differs from the identity. ``deviation`` is the exact squared
    distance from the mean, times n squared; null beyond the range of a BIGINT.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> Whitening:
    """Whiten all vectors, keeping the components with the largest variance."""
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", on_grid("embedding", scale).alias("x")).where(F.size("x") > 0)
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if lengths is None:
        return Whitening(spark.createDataFrame([], _WHITENED), 0, [], 0.0)
    rows = rows.where(F.size("x") == lengths.length)
    fit = numbered(rows.select("x").distinct())
    totals = fit.select(F.posexplode("x").alias("i", "entry")).groupBy("i").agg(F.sum("entry"), F.count("*")).collect()
    n, sums = totals[0][2], [total for _, total, _ in sorted(totals)]

    # the mean as a whole number and a fraction, so that no digits are lost in the difference
    whole, rest = F.lit([s // n for s in sums]).cast("array<long>"), F.lit([s % n for s in sums]).cast("array<long>")
    offset = F.zip_with("x", whole, lambda entry, mean: entry - mean)
    centred = F.zip_with(offset, rest, lambda entry, part: entry - part / F.lit(float(n)))
    exact = F.zip_with(offset, rest, lambda entry, part: F.try_subtract(F.try_multiply(entry, F.lit(n)), part))
    deviation = F.aggregate(exact, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))

    indexed = MLUtils.convertVectorColumnsFromML(fit.select("row", array_to_vector(centred).alias("vector")), "vector")
    matrix = IndexedRowMatrix(indexed, n, len(sums)).toBlockMatrix(ROWS_PER_BLOCK, len(sums))
    variance, directions = np.linalg.eigh(scatter(matrix) / n)
    order = [i for i in np.argsort(-variance) if variance[i] > _NO_VARIANCE * variance.max()][:components]
    if not order:
        return Whitening(spark.createDataFrame([], _WHITENED), n, [], 0.0)
    turn = directions[:, order] / np.sqrt(variance[order])
    block = Matrices.dense(*turn.shape, turn.ravel(order="F"))
    white = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), *turn.shape))
    identity_error = float(np.abs(scatter(white) / n - np.eye(len(order))).max())

    found = spark.createDataFrame(
        white.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist())),
        "row long, whitened array<double>",
    )
    results = fit.select("row", "x", deviation.alias("deviation")).join(found, "row").drop("row")
    return Whitening(
        rows.join(results, "x").select("vec_id", "deviation", "whitened"),
        n,
        (variance[order] / variance.sum()).tolist(),
        identity_error,
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whitened components of every row of ``embeddings``, one per row."""
    white = whiten(read(spark, data_dir, "embeddings"))
    return white.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")).select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        F.lit(white.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(white.explained or [0.0]), F.col("i") + 1).alias("explained"),
        F.lit(white.identity_error).alias("identity_error"),
    )
