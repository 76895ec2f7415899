"""K-means in whole numbers, with Orchard's search for the nearest centroid.

Every centroid keeps a list of all centroids by their distance from it. A vector
starts at one centroid and walks down its list; as soon as a closer centroid turns
up, it goes on with that one's list. By the triangle inequality the search is over
when the list has come strictly beyond twice the vector's distance: nothing further
down can be as close. Centroids that were tried already are skipped.

Vectors are scaled and rounded down to whole numbers first, so distances, sums and
means are exact and reruns agree. Equally near centroids go by the smaller number; a
centroid that loses all its vectors stays where it is. The driver holds the centroids
only: each task adds up its own vectors, and Spark adds up the tasks.

Vectors that are null, of another length, or hold null, non-finite or very large
entries (see ``on_grid``) are left out. Repeated rows count as often as they occur. With
fewer vectors than centroids there are fewer centroids; an empty table gives an empty
result. Only vec_id and embedding are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.grid import on_grid
from rigwatch.llm.tables import checkpointed, map_arrow, read

CLUSTERS, ROUNDS, DIMENSIONS, SCALE = 40, 5, 64, 256
SEED = "2"
_CHUNK = 4096


def squared(gaps: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", gaps, gaps)


class Orchard:
    """Centroids with their neighbour lists."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        gaps = squared(centroids[:, None] - centroids[None])
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        # a gap beyond twice a distance, in squares: gap > 4 * distance, without overflow
        self.reach = np.take_along_axis((gaps - 1) // 4, self.lists, axis=1)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each point."""
        n, k = len(points), len(self.centroids)
        best, place = np.zeros(n, np.int64), np.zeros(n, np.int64)
        distance = squared(points - self.centroids[0])
        tried = np.zeros((n, k), bool)
        tried[:, 0] = True
        walking = np.arange(n)
        while len(walking):
            at = best[walking], place[walking]
            near = self.reach[at] < distance[walking]
            walking, candidate = walking[near], self.lists[at][near]
            place[walking] += 1
            fresh = ~tried[walking, candidate]
            rows, candidate = walking[fresh], candidate[fresh]
            tried[rows, candidate] = True
            found = squared(points[rows] - self.centroids[candidate])
            closer = (found < distance[rows]) | ((found == distance[rows]) & (candidate < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = candidate[closer], found[closer], 0
            walking = walking[place[walking] < k]
        return best, distance


def _points(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK):
            part = batch.slice(start, _CHUNK)
            yield part, part.column("x").flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def first_centroids(points: DataFrame, clusters: int, seed: str) -> np.ndarray:
    """The vectors whose ids, with the seed before them, have the smallest SHA-256."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select("x", order.alias("hash")).orderBy(F.col("hash").asc_nulls_last(), "x").limit(clusters).collect()
    return np.array([row.x for row in rows], np.int64)


def next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the mean of its vectors, rounded down."""
    k, dimensions = centroids.shape
    search = Orchard(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, x in _points(batches, dimensions):
            best, _ = search.nearest(x)
            order = np.argsort(best, kind="stable")
            found, starts = np.unique(best[order], return_index=True)
            sums[found] += np.add.reduceat(x[order], starts)
            counts += np.bincount(best, minlength=k)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(some), pa.array(counts[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"],
        )

    parts = map_arrow(points.select("x"), add_up, "cluster long, n long, sums array<long>")
    totals = (
        parts.select("cluster", "n", F.posexplode("sums").alias("i", "part"))
        .groupBy("cluster", "i")
        .agg(F.sum("n").alias("n"), F.sum("part").alias("total"))
    )
    moved = centroids.copy()
    for row in totals.collect():  # one row per centroid and dimension
        moved[row.cluster, row.i] = row.total // row.n
    return moved


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    dimensions: int = DIMENSIONS,
    scale: int = SCALE,
    seed: str = SEED,
) -> tuple[DataFrame, np.ndarray]:
    """vec_id, cluster and distance (squared) of every vector, and the final centroids."""
    points = vectors.select("vec_id", on_grid("embedding", scale).alias("x")).where(F.size("x") == dimensions)
    centroids = first_centroids(points, clusters, seed).reshape(-1, dimensions)
    schema = "vec_id long, cluster int, distance long"
    if not len(centroids):
        return vectors.sparkSession.createDataFrame([], schema), centroids
    for _ in range(rounds):
        centroids = next_centroids(points, centroids)
    search = Orchard(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, x in _points(batches, dimensions):
            best, distance = search.nearest(x)
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(distance)],
                ["vec_id", "cluster", "distance"],
            )

    return map_arrow(points, assign, schema), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every row of ``embeddings``, with the inertia of each cluster and of all."""
    found, centroids = cluster_vectors(read(spark, data_dir, "embeddings"))
    found = checkpointed(found)
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    names = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    named = inertia.join(spark.createDataFrame(names, "cluster int, centroid_sha256 string"), "cluster")
    total = F.lit(found.agg(F.sum("distance")).first()[0]).cast("long")
    return found.join(F.broadcast(named), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), "centroid_sha256"
    )
