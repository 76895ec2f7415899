"""Near-duplicate embeddings by NN-descent.

1. Equal vectors form a class with one representative, weighted by its copies.
2. Random hyperplanes deal the representatives into small groups; comparing each group
   gives everyone a first list of near vectors, NEIGHBOURS long.
3. Descent: a vector's neighbours, in either direction, are compared with each other where
   one of them is new, and everyone keeps the nearest found. Vectors reachable through links
   form groups.
4. A list full of links is saturated: it may hide more. Everyone therefore keeps the nearest
   of its own group and, apart from them, the nearest of all others, and saturated vectors
   search anew among the others; rounds go on until no groups join.
5. A sample of vectors is compared with the whole table to audit which links lie inside
   groups. Below RECALL, all lists double and the search goes on from new random groups.
6. Each group is compared completely, in blocks of bounded size.

Two vectors are linked when their cosine, in double precision, is at least THRESHOLD.
Vectors that are null, zero, or hold null or non-finite components link with nothing;
missing components of a shorter vector count as 0. Repeated rows link like copies. An
empty table gives an empty result. Only vec_id and embedding are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm.components import connected_components
from rigwatch.llm.groups import block_pairs, map_groups, spanning_links
from rigwatch.llm.tables import checkpointed, map_arrow, read

THRESHOLD = 0.9
NEIGHBOURS, PLANES_TRIED, GROUP_ROWS = 10, 8, 128
RECALL, AUDITED = 0.99, 200
#: vectors are searched in half precision, which changes a cosine by less than this; groups are compared exactly
_SLACK = 2e-3


def _matrix(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """Vectors stored as bytes, one per row, filled up with zeros to equal length."""
    rows = [np.frombuffer(v, kind) for v in column.to_pylist()]
    out = np.zeros((len(rows), max(map(len, rows), default=0)), kind)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def _brief(column: pa.ChunkedArray) -> np.ndarray:
    return _matrix(column, np.float16).astype(np.float32)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, unit (double precision, as bytes) and brief (half precision)."""
    usable = F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    vectors = vectors.where(usable).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            size = column.value_lengths().to_numpy(zero_copy_only=False)
            flat, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(size)
            units, briefs = [], []
            for end, n in zip(ends.tolist(), size.tolist()):
                vector = flat[end - n : end] / np.abs(flat[end - n : end]).max()
                vector = vector / math.sqrt(vector @ vector)
                units.append(vector.tobytes())
                briefs.append(vector.astype(np.float16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(units, pa.binary()), pa.array(briefs, pa.binary())],
                ["vec_id", "unit", "brief"],
            )

    return map_arrow(vectors, run, "vec_id long, unit binary, brief binary")


def random_groups(reps: DataFrame, seed: int) -> DataFrame:
    """(group, rep): everyone in PLANES_TRIED groups of about GROUP_ROWS on the same side of random hyperplanes."""
    depth = max(0, math.ceil(math.log2(max(reps.count(), 1) / GROUP_ROWS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _brief(batch.column("brief"))
            # drawn row by row, so that shorter vectors meet the same planes
            planes = np.random.default_rng(seed).normal(size=(x.shape[1], PLANES_TRIED * depth))
            side = (x @ planes > 0).reshape(len(x), PLANES_TRIED, depth)
            group = side @ (1 << np.arange(depth)) + (np.arange(PLANES_TRIED) << 40)
            rep = np.repeat(batch.column("rep").to_numpy(), PLANES_TRIED)
            yield pa.RecordBatch.from_arrays([pa.array(group.ravel().astype(np.int64)), pa.array(rep)], ["group", "rep"])

    return map_arrow(reps.select("rep", "brief"), run, "group long, rep long")


def _nearest(table: pa.Table, width: int) -> dict | None:
    """For each vector of a cell the nearest of its own group and of all others, as (a, b, near).

    Of two vectors that are not fresh, the distance is known already.
    """
    table = table.group_by("rep", use_threads=False).aggregate([("brief", "first"), ("part", "first"), ("fresh", "max")])
    ids, x = table.column("rep").to_numpy(), _brief(table.column("brief_first"))
    if len(ids) < 2:
        return None
    part, near = table.column("part_first").to_numpy(), x @ x.T
    fresh = table.column("fresh_max").to_numpy() > 0
    near[np.ix_(~fresh, ~fresh)] = -2
    np.fill_diagonal(near, -2)
    own, k, found = part[:, None] == part[None, :], min(width, len(ids) - 1), []
    for some in (own, ~own):
        value = np.where(some, near, -2)
        best = np.argpartition(-value, k - 1, axis=1)[:, :k]
        value = np.take_along_axis(value, best, 1)
        row, column = np.nonzero(value > -2)
        found.append((ids[row], ids[best[row, column]], value[row, column]))
    return dict(zip(("a", "b", "near"), map(np.concatenate, zip(*found))))


def _lists(found: DataFrame, reps: DataFrame, width: int) -> DataFrame:
    """The ``width`` nearest of each vector in its own group, and as many of all others.

    (a, b, near, fresh, other): fresh is 1 for neighbours that were not in the list before,
    other tells whether b is of another group.
    """
    of = lambda end: reps.select(F.col("rep").alias(end), F.col("part").alias(f"{end}_part"))
    found = found.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    found = found.join(of("a"), "a").join(of("b"), "b").withColumn("other", F.col("a_part") != F.col("b_part"))
    rank = F.row_number().over(Window.partitionBy("a", "other").orderBy(F.desc("near"), "b"))
    return checkpointed(found.withColumn("rank", rank).where(F.col("rank") <= width).select("a", "b", "near", "fresh", "other"))


def _compare(groups: DataFrame, briefs: DataFrame, width: int) -> DataFrame:
    """Compare the members (rep) of each group that has a fresh one; large groups in blocks."""
    sizes = groups.groupBy("group").agg(F.count("*").alias("members"), F.max("fresh").alias("any"))
    cells = block_pairs(groups.join(sizes.where("members > 1 AND any = 1").drop("any"), "group"), "group", "rep", F.col("members"))
    found = map_groups(
        cells.select("cell", "rep", "fresh").join(briefs, "rep"), "cell", partial(_nearest, width=width), "a long, b long, near double"
    )
    return found.withColumn("fresh", F.lit(1))


def _around(lists: DataFrame, saturated: DataFrame, width: int) -> DataFrame:
    """(group, rep, fresh): every vector, its neighbours, and some of those that name it as theirs.

    A vector in very many lists takes about 2 * width of them, chosen by hash.
    """
    named = lists.groupBy("b").agg(F.count("*").alias("times")).where(F.col("times") > 2 * width)
    chosen = F.pmod(F.xxhash64("a", "b"), F.coalesce("times", F.lit(1))) < 2 * width
    back = lists.join(named, "b", "left").where(chosen).select(F.col("b").alias("group"), F.col("a").alias("rep"), "fresh")
    rows = lists.select(F.col("a").alias("group"), F.col("b").alias("rep"), "fresh").union(back)
    rows = rows.union(lists.select("a", "a", F.lit(0)).distinct()).union(saturated.select("rep", "rep", F.lit(1)))
    return rows.groupBy("group", "rep").agg(F.max("fresh").alias("fresh"))


def _saturated(lists: DataFrame, width: int) -> DataFrame:
    """Vectors (rep) whose list of other groups' vectors is full of links."""
    links = lists.where(F.col("other") & (F.col("near") >= THRESHOLD - _SLACK)).groupBy("a").agg(F.count("*").alias("n"))
    return links.where(F.col("n") >= width).select(F.col("a").alias("rep"))


def _linked(lists: DataFrame, reps: DataFrame) -> DataFrame:
    """The groups of before, joined by the links of the lists."""
    links = lists.where(F.col("near") >= THRESHOLD - _SLACK).select("a", "b")
    return checkpointed(connected_components(links.union(reps.where("rep <> part").select("rep", "part")), "a", "b"))


def audit(reps: DataFrame, groups: DataFrame) -> float:
    """Share of the sampled vectors' links whose ends are in one group."""
    sample = reps.orderBy(F.xxhash64("rep")).limit(AUDITED).select("rep", "brief").collect()
    if not sample:
        return 1.0
    ids = np.array([row.rep for row in sample])
    queries = [bytes(row.brief) for row in sample]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _brief(pa.chunked_array([pa.array(queries, pa.binary()), batch.column("brief").cast(pa.binary())]))
            q, row = np.nonzero(x[: len(ids)] @ x[len(ids) :].T >= THRESHOLD)
            other = batch.column("rep").to_numpy()[row]
            other, q = other[other != ids[q]], q[other != ids[q]]
            yield pa.RecordBatch.from_arrays([pa.array(ids[q]), pa.array(other)], ["a", "b"])

    true = map_arrow(reps.select("rep", "brief"), run, "a long, b long")
    of = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"{end}_group"))
    found = F.count_if(F.col("a_group") == F.col("b_group"))
    hits, links = true.join(of("a"), "a", "left").join(of("b"), "b", "left").agg(found, F.count("*")).first()
    return hits / links if links else 1.0


def linked_groups(reps: DataFrame) -> DataFrame:
    """(node, component): groups that hold nearly all links between ``reps``, found by descent."""
    width, seed, lists = NEIGHBOURS, 0, None
    briefs = reps.select("rep", "brief", F.col("rep").alias("part"))
    while True:
        joined = None  # at least one descent follows
        dealt = checkpointed(random_groups(reps, seed))
        found = _compare(dealt.withColumn("fresh", F.lit(1)), briefs, width)
        if lists is not None:
            found = found.union(lists.select("a", "b", "near", F.lit(0)))
        lists = _lists(found, briefs, width)
        while True:
            saturated = checkpointed(_saturated(lists, width))
            again = dealt.join(saturated.withColumn("fresh", F.lit(1)), "rep", "left").select("group", "rep", F.coalesce("fresh", F.lit(0)).alias("fresh"))
            groups = _linked(lists, briefs)
            before, joined = joined, groups.where("node <> component").count()
            named = groups.select(F.col("node").alias("rep"), "component")
            briefs = checkpointed(
                reps.select("rep", "brief").join(named, "rep", "left").select("rep", "brief", F.coalesce("component", "rep").alias("part"))
            )
            if joined == before:
                break
            found = _compare(_around(lists, saturated, width), briefs, width).union(_compare(again, briefs, width))
            lists = _lists(found.union(lists.select("a", "b", "near", F.lit(0))), briefs, width)
        if audit(reps, groups) >= RECALL:
            return groups
        width, seed = 2 * width, seed + 1


def _all_links(table: pa.Table) -> dict | None:
    """Of one cell: links that span it (n = 0), and per vector how many copies it links with (a = b)."""
    ids, copies = table.column("rep").to_numpy(), table.column("copies").to_numpy()
    x = _matrix(table.column("unit"), np.float64)
    linked = x @ x.T >= THRESHOLD
    np.fill_diagonal(linked, False)
    if table.column("cross")[0].as_py():
        block = table.column("block").to_numpy()
        linked &= block[:, None] != block[None, :]
    a, b = spanning_links(linked, ids)
    return {"a": np.append(a, ids), "b": np.append(b, ids), "n": np.append(np.zeros(len(a), np.int64), linked @ copies)}


def link_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links and component_id of every vector."""
    hashes = [F.xxhash64("unit").alias("h1"), F.xxhash64(F.lit(1), "unit").alias("h2")]
    units = checkpointed(unit_vectors(vectors).select("*", *hashes))
    classes = checkpointed(units.groupBy("h1", "h2").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")))
    columns = units.select(F.col("vec_id").alias("rep"), "unit", "brief").dropDuplicates(["rep"])
    reps = checkpointed(classes.select("rep", "copies").join(columns, "rep"))
    groups = linked_groups(reps)
    sizes = checkpointed(groups.groupBy("component").agg(F.count("*").alias("members")))
    cells = block_pairs(groups.join(sizes, "component"), "component", "node", F.col("members"))
    cells = cells.select("cell", "cross", "block", F.col("node").alias("rep")).join(reps.select("rep", "copies", "unit"), "rep")
    found = checkpointed(map_groups(cells, "cell", _all_links, "a long, b long, n long"))
    linked = connected_components(found.where("a <> b"), "a", "b").withColumnRenamed("node", "rep")
    counts = found.where("a = b").groupBy(F.col("a").alias("rep")).agg(F.sum("n").alias("n"))
    named = checkpointed(
        classes.join(linked, "rep", "left")
        .join(counts, "rep", "left")
        .select(
            "h1", "h2",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "rep").alias("component_id"),
        )
    )
    known = units.select("vec_id", "h1", "h2").join(named, ["h1", "h2"]).select("vec_id", "n_links", "component_id")
    known = known.dropDuplicates(["vec_id"])
    return vectors.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding; the smallest vec_id of a component is kept."""
    found = link_vectors(read(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
