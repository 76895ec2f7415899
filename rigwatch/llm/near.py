"""Near-duplicate documents by SetSketch registers, confirmed on full shingle sets.

A document is the set of its distinct five-word shingles (A-Z lower-cased; a shorter
text is one shingle of all its words). Documents are linked when their sets have a
Jaccard similarity of at least ``threshold`` percent, and linked documents form
components. The steps:

1. One pass over the texts gives each document its set size, a digest of its set and
   REGISTERS SetSketch registers. A register is the exponentially spaced, truncated
   minimum of one hash function over the set, so registers of two sets agree about as
   often as the sets do, and the sketch of a union is the elementwise maximum.
2. Documents of equal sets form a class with one representative.
3. Bands of registers put representatives into buckets. Inside a bucket the joint
   likelihood of the registers of two sets of known sizes tells whether the threshold
   is plausible. Plausible pairs only say which documents belong to one candidate group.
4. Candidate groups are compared completely on their full sets: exact intersections of
   all pairs, in blocks of bounded size. Only links that span a group leave a task.

A pair at the threshold shares no band with probability below 1e-4, and one further
away from it far less. Null texts and texts without words have an empty set and are
linked with nothing. Repeated rows are linked like copies. Only doc_id and text are
read; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.components import connected_components
from rigwatch.llm.groups import block_pairs, map_groups, spanning_links
from rigwatch.llm.tables import checkpointed, map_arrow, read
from rigwatch.llm.words import Words, find_words, hashed, mix, text_chunks

SHINGLE = 5
THRESHOLD = 80  # percent
#: what ``near_duplicate_documents`` removes: texts closer than most rewrites are
STRICT_THRESHOLD = 85
REGISTERS = 120
#: chance that no band of a pair at the threshold agrees
MISSED = 1e-4
SKETCH_BASE, SKETCH_RATE = 1.001, 20.0
#: a pair is implausible if no similarity from the threshold up has a log-likelihood this close to the best
IMPLAUSIBLE = 10.0
_COLUMNS = 4096

_PLACE = hashed(SHINGLE, 2) | np.uint64(1)
_FLIP = hashed(REGISTERS, 3).astype(np.uint32)
_FACTOR = hashed(REGISTERS, 4).astype(np.uint32) | np.uint32(1)


def shingle_sets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingle hashes of each text, end to end, and their counts."""
    n, ends = len(words.hash), np.repeat(words.first[1:], words.counts)
    index = np.arange(n)
    whole = (index + SHINGLE <= ends) | (index == np.repeat(words.first[:-1], words.counts))
    start, ends = index[whole], ends[whole]
    value = np.zeros(len(start), np.uint64)
    for k in range(SHINGLE):
        inside = start + k < ends
        value += np.where(inside, words.hash[np.minimum(start + k, max(n - 1, 0))], 0) * _PLACE[k]
    mix(value)
    cuts = np.searchsorted(start, words.first)
    for lo, hi in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        value[lo:hi].sort()
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    new[cuts[:-1][cuts[:-1] < len(value)]] = True
    total = np.concatenate([[0], np.cumsum(new)])
    return value[new], np.diff(total[cuts])


def sketches(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """SetSketch registers (uint16) per set; those of an empty set are 0."""
    out = np.zeros((len(counts), REGISTERS), np.uint16)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
    low = np.empty((REGISTERS, len(full)), np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    work = np.empty_like(short)
    for i in range(REGISTERS):
        np.bitwise_xor(short, _FLIP[i], out=work)
        np.multiply(work, _FACTOR[i], out=work)
        np.minimum.reduceat(work, starts, out=low[i])
    # the smallest of uniform hashes as that of exponential ones, on a logarithmic scale
    smallest = -np.log1p(-(low.T + 0.5) / 2.0**32) / SKETCH_RATE
    out[full] = np.clip(np.floor(1 - np.log(smallest) / np.log(SKETCH_BASE)), 0, 65535)
    return out


def band_rows(threshold: int) -> int:
    """The most registers a band may have for pairs at the threshold to be missed as rarely as MISSED."""
    fits = [r for r in range(1, REGISTERS + 1) if REGISTERS % r == 0 and (1 - (threshold / 100) ** r) ** (REGISTERS // r) <= MISSED]
    return max(fits, default=1)


def plausible(
    sketch: np.ndarray, size: np.ndarray, other: np.ndarray, other_size: np.ndarray, threshold: int
) -> np.ndarray:
    """Which pairs of sets may reach the threshold, by the likelihood of their registers.

    Given the Jaccard similarity j and the sizes, a register of one set is larger than,
    equal to or smaller than the other's with known probabilities; the counts of the
    three outcomes are tried against a grid of similarities. Returns a matrix.
    """
    more = np.zeros((len(sketch), len(other)), np.int32)
    less = np.zeros_like(more)
    for i in range(REGISTERS):
        more += sketch[:, i, None] > other[None, :, i]
        less += sketch[:, i, None] < other[None, :, i]
    same = REGISTERS - more - less
    u = size[:, None] / (size[:, None] + other_size[None, :])
    v = 1 - u
    limit = np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        inner = 1 - np.maximum(x, 0) * (SKETCH_BASE - 1) / SKETCH_BASE
        return np.maximum(-np.log(inner) / np.log(SKETCH_BASE), 1e-12)

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = chance(u - v * j), chance(v - u * j)
        return more * np.log(p) + less * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-12))

    # best over all similarities, and over those from the threshold up
    reached = best = likelihood(np.minimum(limit, threshold / 100))
    for j in np.linspace(0.1, 0.999, 12):
        value = likelihood(limit * j)
        best = np.maximum(best, value)
        reached = np.where(limit * j * 100 >= threshold, np.maximum(reached, value), reached)
    return (limit * 100 >= threshold) & (reached >= best - IMPLAUSIBLE)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, two halves of a set digest, and the sketch as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch.column("text")):
                shingles, counts = shingle_sets(find_words(data, bounds))
                at = np.concatenate([[0], np.cumsum(counts)])
                halves = []
                for part in (shingles, mix(shingles.copy())):
                    total = np.concatenate([[np.uint64(0)], np.cumsum(part, dtype=np.uint64)])
                    halves.append((total[at[1:]] - total[at[:-1]]).view(np.int64))
                registers = sketches(shingles, counts)
                width = registers.shape[1] * 2
                sketch = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(width), len(registers), [None, pa.py_buffer(registers.tobytes())]
                ).cast(pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[rows], pa.array(counts), *map(pa.array, halves), sketch],
                    ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
                )

    return map_arrow(
        docs.select("doc_id", "text"), run, "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"
    )


def _candidates(table: pa.Table, threshold: int) -> dict | None:
    """Links that span the plausible pairs of one bucket (or of two of its blocks)."""
    ids, size = table.column("rep").to_numpy(), table.column("n_shingles").to_numpy()
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint16).reshape(len(ids), REGISTERS)
    linked = np.zeros((len(ids), len(ids)), bool)
    for lo in range(0, len(ids), 128):
        linked[lo : lo + 128] = plausible(sketch[lo : lo + 128], size[lo : lo + 128], sketch, size, threshold)
    np.fill_diagonal(linked, False)
    a, b = spanning_links(linked, ids)
    return {"a": a, "b": b} if len(a) else None


def _confirmed(table: pa.Table, threshold: int) -> dict | None:
    """Links that span the pairs of one cell whose full sets reach the threshold."""
    ids, size = table.column("rep").to_numpy(), table.column("n_shingles").to_numpy()
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    if len(ids) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        if 100 * shared < threshold * (size[0] + size[1] - shared):
            return None
        return {"a": ids.max(keepdims=True), "b": ids.min(keepdims=True)}
    # a column per shingle that two sets or more hold; row products count what they share
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(held > 1) - 1
    row, use = np.repeat(np.arange(len(ids)), size), held[column] > 1
    row, column = row[use], number[column[use]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for lo in range(0, int(number[-1]) + 1, _COLUMNS):
        part = slice(*np.searchsorted(column, [lo, lo + _COLUMNS]))
        has = np.zeros((len(ids), _COLUMNS), np.float32)
        has[row[part], column[part] - lo] = 1
        shared += has @ has.T
    linked = 100.0 * shared >= threshold * (size[:, None] + size[None, :] - shared.astype(np.float64))
    np.fill_diagonal(linked, False)
    a, b = spanning_links(linked, ids)
    return {"a": a, "b": b} if len(a) else None


def _sets_by_cell(docs: DataFrame, cells: DataFrame) -> DataFrame:
    """(cell, rep, n_shingles, shingles) for documents and the array of cells each belongs to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch.column("text")):
                shingles, counts = shingle_sets(find_words(data, bounds))
                at = np.concatenate([[0], np.cumsum(counts)])
                own = [shingles[lo:hi].tobytes() for lo, hi in zip(at, at[1:])]
                cells = batch.column("cells")[rows]
                which = np.repeat(np.arange(len(counts)), cells.value_lengths().to_numpy())
                for part in range(0, len(which), 1024):  # a document may belong to many cells
                    some = which[part : part + 1024]
                    yield pa.RecordBatch.from_arrays(
                        [
                            cells.flatten()[part : part + 1024],
                            batch.column("rep")[rows].take(pa.array(some)),
                            pa.array(counts[some]),
                            pa.array([own[i] for i in some], pa.binary()),
                        ],
                        ["cell", "rep", "n_shingles", "shingles"],
                    )

    wanted = docs.select(F.col("doc_id").alias("rep"), "text").dropDuplicates(["rep"]).join(cells, "rep")
    return map_arrow(
        wanted.select("rep", "text", "cells"), run, "cell long, rep long, n_shingles long, shingles binary"
    )


def near_duplicates(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id linked, itself included)."""
    prints = checkpointed(sketch_documents(docs))
    classes = prints.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
    classes = checkpointed(classes.agg(F.min("doc_id").alias("rep")))
    reps = checkpointed(
        classes.join(prints.select(F.col("doc_id").alias("rep"), "sketch").dropDuplicates(["rep"]), "rep")
    )
    rows = band_rows(threshold)
    width = 2 * rows
    keys = [F.xxhash64(F.lit(b), F.substring("sketch", 1 + b * width, width)) for b in range(REGISTERS // rows)]
    banded = reps.select("rep", F.explode(F.array(*keys)).alias("bucket"))
    # bands in which the same documents meet are one bucket
    mark = F.sum(F.shiftright(F.xxhash64("rep"), 24)).alias("mark")
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64(F.lit(1), "rep")).alias("own"), mark)
        .where("members > 1")
        .groupBy("members", "own", "mark")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "members")
    )
    meeting = checkpointed(banded.join(buckets, "bucket"))
    cells = block_pairs(meeting, "bucket", "rep", F.col("members")).select("cell", "rep")
    cells = cells.join(reps.select("rep", "n_shingles", "sketch"), "rep")
    likely = map_groups(cells, "cell", partial(_candidates, threshold=threshold), "a long, b long")
    groups = checkpointed(connected_components(likely, "a", "b"))
    sizes = checkpointed(groups.groupBy("component").agg(F.count("*").alias("members")))
    cells = block_pairs(groups.join(sizes, "component"), "component", "node", F.col("members"))
    cells = cells.groupBy(F.col("node").alias("rep")).agg(F.collect_list("cell").alias("cells"))
    links = map_groups(_sets_by_cell(docs, cells), "cell", partial(_confirmed, threshold=threshold), "a long, b long")
    linked = connected_components(links, "a", "b").withColumnRenamed("node", "rep")
    component = F.coalesce("component", "rep").alias("component_id")
    named = checkpointed(classes.join(linked, "rep", "left").select("set_a", "set_b", "n_shingles", component))
    return prints.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document; its smallest doc_id is kept."""
    found = near_duplicates(read(spark, data_dir, "documents"), STRICT_THRESHOLD)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
