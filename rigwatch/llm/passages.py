"""Passages that repeat across documents, exactly or with small edits, by collinear chaining.

1. Seeds are runs of SEED words whose hash is among the lowest DENSITY of all hashes. Two
   texts that share a run of words thus always agree on whether it is a seed, whatever
   stands around it, so passages with edits keep enough seeds in common.
2. All documents with a seed are matched with the smallest doc_id that holds it, so a
   passage in n documents costs n matches and not n * n pairs. That document may hold
   only a part of the passage; pairs of shared seeds that lie SPAN words apart are
   therefore matched in the same way, with the smallest doc_id that holds both.
3. Matches of two documents are chained in the order of both texts. The best earlier
   match for each one, less the cost of the gap between them, comes from a Fenwick tree.
4. Each chain is aligned word by word, over small insertions, deletions and
   replacements, and reaches out beyond its ends as far as the texts agree. Where the
   texts part for longer, the alignment begins anew at the chain's next match.

A passage has at least MIN_WORDS words, of which IDENTITY agree. Case of A-Z is ignored.
Null, empty and shorter texts have none; a document is never compared with itself, and
rows that share a doc_id count as one document. Only doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm.groups import map_groups
from rigwatch.llm.tables import checkpointed, map_arrow, read
from rigwatch.llm.words import Words, find_words, hashed, mix, sliding, text_chunks

MIN_WORDS, IDENTITY = 50, 0.8
SEED, DENSITY, WINDOW = 6, 0.2, 32
#: words between two seeds that are matched as a pair: at least and at most
SPAN = (36, 72)
#: matches at equal distance in both texts are one piece up to this many words apart
NEAR = 24
#: cost of a skipped word, and the furthest that an alignment looks ahead to find its way again
GAP_COST, LOOK_AHEAD, AGREE = 0.05, 32, 3
#: bytes of text beyond a chain's ends that are given to the alignment
MARGIN = 1024
_PLACE = hashed(SEED, 9) | np.uint64(1)
_SEED_BELOW = np.uint64(int(DENSITY * 2**64))


def find_seeds(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, hash) of the seeds of a chunk; of equal seeds of a text, the first."""
    n = len(words.hash) - SEED + 1
    if n < 1:
        none = np.zeros(0, np.int64)
        return none, none, none
    value = np.zeros(n, np.uint64)
    for k in range(SEED):
        value += words.hash[k : k + n] * _PLACE[k]
    mix(value)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    whole = (text[:n] == text[SEED - 1 :]) & (words.counts[text[:n]] >= MIN_WORDS)
    least = sliding(np.where(whole, value, np.iinfo(np.uint64).max), WINDOW, np.minimum)
    last = np.minimum(np.arange(n) + WINDOW + SEED - 2, len(text) - 1)
    least[(least < _SEED_BELOW) | (text[:n] != text[last]) | (np.arange(n) + WINDOW > n)] = 0
    lowest = value == sliding(least[::-1], WINDOW, np.maximum)[::-1]
    picked = np.flatnonzero(whole & ((value < _SEED_BELOW) | lowest))
    owner = text[picked]
    order = np.lexsort((picked, value[picked], owner))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(owner[order]) != 0) | (np.diff(value[picked][order]) != 0)
    picked = picked[order][new]
    return text[picked], picked, value[picked].view(np.int64)


def _seeds(docs: DataFrame) -> DataFrame:
    """doc_id, seed and place (word number and byte offset in one number)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in text_chunks(batch.column("text")):
                words = find_words(data, bounds)
                text, at, seed = find_seeds(words)
                place = (at - words.first[text] << 32) + words.start[at] - bounds[text]
                ids = batch.column("doc_id")[rows].take(pa.array(text))
                yield pa.RecordBatch.from_arrays([ids, pa.array(seed), pa.array(place)], ["doc_id", "seed", "place"])

    return map_arrow(docs, run, "doc_id long, seed long, place long")


class HighestBefore:
    """Fenwick tree: the highest (score, item) put at any place before a given one."""

    def __init__(self, places: int):
        self.best = [(0.0, -1)] * (places + 1)

    def put(self, place: int, entry: tuple[float, int]) -> None:
        place += 1
        while place < len(self.best):
            self.best[place] = max(self.best[place], entry)
            place += place & -place

    def before(self, place: int) -> tuple[float, int]:
        found = (0.0, -1)
        while place:
            found = max(found, self.best[place])
            place -= place & -place
        return found


def chain(x: np.ndarray, y: np.ndarray) -> list[tuple[list[int], int]]:
    """Collinear chains of matches (x, y), sorted by x: the first match of each piece, and the last of all.

    Matches that follow each other at equal distance in both texts are joined to pieces first.
    """
    apart = (np.diff(x) != np.diff(y)) | (np.diff(x) > NEAR)
    first = np.concatenate([[0], np.flatnonzero(apart) + 1])
    last = np.append(first[1:] - 1, len(x) - 1)
    if len(first) == 1:
        return [([0], len(x) - 1)]
    x0, y0, x1, y1 = x[first].tolist(), y[first].tolist(), (x[last] + SEED).tolist(), (y[last] + SEED).tolist()
    rank = np.searchsorted(np.unique(y[last] + SEED), y[last] + SEED).tolist()
    below = np.searchsorted(np.unique(y[last] + SEED), y[first], "right").tolist()
    tree, done, total, back = HighestBefore(max(rank) + 1), 0, [0.0] * len(first), [-1] * len(first)
    by_end = np.argsort(x1, kind="stable").tolist()
    for i in range(len(first)):
        while done < len(first) and x1[by_end[done]] <= x0[i]:
            j = by_end[done]
            # with the cost of a gap linear in both texts, it splits into an end and a start
            tree.put(rank[j], (total[j] + GAP_COST * (x1[j] + y1[j]), j))
            done += 1
        score, j = tree.before(below[i])
        score -= GAP_COST * (x0[i] + y0[i])
        total[i] = x1[i] - x0[i] + max(score, 0)
        back[i] = j if score > 0 else -1
    used, chains = set(), []
    for i in sorted(range(len(first)), key=lambda i: -total[i]):
        if i in used:
            continue
        pieces = [i]
        used.add(i)
        while back[pieces[-1]] >= 0 and back[pieces[-1]] not in used:
            pieces.append(back[pieces[-1]])
            used.add(pieces[-1])
        chains.append((first[pieces[::-1]].tolist(), int(last[i])))
    return chains


def _chains(table: pa.Table) -> dict:
    """The pieces (at, other_at) of the chains between two documents, with the bytes each chain covers in both."""
    here, there = table.column("place").to_numpy(), table.column("other_place").to_numpy()
    order = np.argsort(here)
    here, there = here[order], there[order]
    chains = chain(here >> 32, there >> 32)
    sizes = [len(pieces) for pieces, _ in chains]
    at = np.concatenate([pieces for pieces, _ in chains])
    a, b = (np.repeat(ends, sizes) for ends in zip(*((pieces[0], last) for pieces, last in chains)))
    full = lambda name: np.full(len(a), table.column(name)[0].as_py())
    return {
        "doc_id": full("doc_id"), "other_id": full("other_id"), "start": here[a], "other_start": there[a],
        "stop": here[b] & 0xFFFFFFFF, "other_stop": there[b] & 0xFFFFFFFF, "at": here[at], "other_at": there[at],
    }


def follow(a: np.ndarray, b: np.ndarray, runs: list[tuple[int, int, int]] | None = None) -> tuple[int, int, int]:
    """Align two word sequences from their beginnings: words covered in each, and how many agree.

    Where they differ, the nearest place at which AGREE words agree again is taken; with
    none within LOOK_AHEAD words, the alignment ends. Runs of equal words are added to
    ``runs`` as (place in a, place in b, words).
    """
    i = j = same = 0
    while i < len(a) and j < len(b):
        n = min(len(a) - i, len(b) - j)
        differ = np.flatnonzero(a[i : i + n] != b[j : j + n])
        run = int(differ[0]) if len(differ) else n
        if runs is not None and run:
            runs.append((i, j, run))
        i, j, same = i + run, j + run, same + run
        if run == n:
            break
        left, right = a[i : i + LOOK_AHEAD + AGREE], b[j : j + LOOK_AHEAD + AGREE]
        p, q = len(left) - AGREE + 1, len(right) - AGREE + 1
        if p < 1 or q < 1:
            break
        agree = np.ones((p, q), bool)
        for k in range(AGREE):
            agree &= left[k : k + p, None] == right[None, k : k + q]
        u, v = np.nonzero(agree)
        if not len(u):
            break
        near = np.argmin(np.maximum(u, v) * 2 * LOOK_AHEAD + u + v)
        u, v = int(u[near]), int(v[near])
        if u == v:  # words were replaced: single ones in between may still agree
            kept = np.flatnonzero(left[:u] == right[:u])
            same += len(kept)
            if runs is not None:
                runs += [(i + int(k), j + int(k), 1) for k in kept]
        i, j = i + u, j + v
    return i, j, same


def passages_along(runs: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """The longest passages among the runs of an alignment: begin and end in both texts, and words that agree."""
    found, todo = [], [(0, len(runs))]
    begin, end = runs[:, :2], runs[:, :2] + runs[:, 2:]
    total = np.concatenate([[0], np.cumsum(runs[:, 2])])
    while todo:
        lo, hi = todo.pop()
        best = (MIN_WORDS - 1, 0, 0)
        for first in range(lo, hi):
            if end[hi - 1, 0] - begin[first, 0] <= best[0]:
                break
            size = end[first:hi] - begin[first]
            fits = np.flatnonzero(total[first + 1 : hi + 1] - total[first] >= IDENTITY * size.max(axis=1))
            if len(fits):
                best = max(best, (int(size[fits[-1], 0]), first, first + int(fits[-1]) + 1))
        _, first, stop = best
        if stop:
            found.append((*begin[first].tolist(), *end[stop - 1].tolist(), int(total[stop] - total[first])))
            todo += [(lo, first), (stop, hi)]
    return found


def _align(table: pa.Table) -> dict | None:
    """Align the two texts of a chain from each match that no earlier alignment covers, and measure what agrees."""
    rows = {0: [], 1: [], 2: []}
    for row in table.to_pylist():
        rows[row["side"]].append(row)
    if not rows[0] or not rows[1]:
        return None
    sides = []
    for row in (rows[0][0], rows[1][0]):
        data = np.frombuffer(row["region"], np.uint8)
        words = find_words(data, np.array([0, len(data)]))
        sides.append((words.hash, row["word"] - int(np.searchsorted(words.start, row["anchor"])), row["doc_id"]))
    (a, before, doc), (b, other_before, other) = sides
    places = [(rows[0][0]["word"], rows[1][0]["word"]), *((row["word"], row["anchor"]) for row in rows[2])]
    covered, other_covered, found = 0, 0, []
    for i, j in sorted((x - before, y - other_before) for x, y in places):
        if i < covered:
            continue
        back, ahead = [], []
        other_covered = min(other_covered, j)
        follow(a[covered:i][::-1], b[other_covered:j][::-1], back)
        covered, other_covered, _ = np.add(follow(a[i:], b[j:], ahead), (i, j, 0)).tolist()
        runs = [(i - x - n, j - y - n, n) for x, y, n in reversed(back)] + [(i + x, j + y, n) for x, y, n in ahead]
        found += passages_along(np.array(runs))
    if not found:
        return None
    x, y, x1, y1, agree = np.array(found).T
    return {
        "doc_id": np.full(len(x), doc), "other_id": np.full(len(x), other),
        "first_word": x + before, "n_words": x1 - x, "other_first_word": y + other_before,
        "identity": agree / np.maximum(x1 - x, y1 - y),
    }


def _matches(seeds: DataFrame) -> DataFrame:
    """doc_id, other_id, place and other_place of seeds that an earlier document holds too."""
    here = F.struct("doc_id", "place")

    def with_first(rows: DataFrame, key: str) -> DataFrame:
        same = Window.partitionBy(key)
        found = rows.select("*", F.min(here).over(same).alias("first"), F.max("doc_id").over(same).alias("last"))
        return found.where(F.col("first.doc_id") < F.col("last"))

    shared = with_first(seeds, "seed").select("doc_id", "place", "seed", "first")
    word = F.shiftright("place", 32)
    ahead = Window.partitionBy("doc_id").orderBy("word").rangeBetween(*SPAN)
    pairs = shared.withColumn("word", word).withColumn("far", F.first("seed").over(ahead)).where(F.col("far").isNotNull())
    spans = with_first(
        pairs.select("doc_id", "place", F.xxhash64("seed", "far").alias("span"), F.col("first.doc_id").alias("known")), "span"
    )
    found = shared.select("doc_id", "place", "first").union(
        spans.where(F.col("first.doc_id") != F.col("known")).select("doc_id", "place", "first")
    )
    return found.where(F.col("doc_id") != F.col("first.doc_id")).select(
        "doc_id", F.col("first.doc_id").alias("other_id"), "place", F.col("first.place").alias("other_place")
    )


def repeated_passages(docs: DataFrame) -> DataFrame:
    """doc_id, other_id (a smaller doc_id with the passage), first_word, n_words, other_first_word, identity."""
    docs = docs.select("doc_id", "text")
    matches = _matches(_seeds(docs)).withColumn("pair", F.xxhash64("doc_id", "other_id"))
    chains = map_groups(
        matches, "pair", _chains,
        "doc_id long, other_id long, start long, other_start long, stop long, other_stop long, at long, other_at long",
    )
    pieces = checkpointed(chains.withColumn("chain", F.xxhash64("doc_id", "other_id", "start", "other_start")))
    chains = pieces.where("at = start")
    side = lambda number, doc, start, stop: F.struct(
        F.lit(number).alias("side"), F.col(doc).alias("doc_id"), F.col(start).alias("start"), F.col(stop).alias("stop")
    )
    wanted = chains.select(
        "chain", F.explode(F.array(side(0, "doc_id", "start", "stop"), side(1, "other_id", "other_start", "other_stop"))).alias("s")
    ).select("chain", "s.*")
    offset = F.col("start").bitwiseAND(F.lit(0xFFFFFFFF))
    low = F.greatest(offset - MARGIN, F.lit(0))
    regions = (
        wanted.join(docs.dropDuplicates(["doc_id"]), "doc_id")
        .withColumn("low", low)
        .select(
            "chain", "side", "doc_id",
            F.shiftright("start", 32).alias("word"),
            (offset - F.col("low")).alias("anchor"),
            F.substring(F.col("text").cast("binary"), (F.col("low") + 1).cast("int"), (F.col("stop") - F.col("low") + MARGIN).cast("int")).alias("region"),
        )
    )
    later = pieces.where("at <> start").select(
        "chain", F.lit(2).alias("side"), "doc_id",
        F.shiftright("at", 32).alias("word"), F.shiftright("other_at", 32).alias("anchor"), F.lit(None).cast("binary").alias("region"),
    )
    found = map_groups(
        regions.union(later), "chain", _align,
        "doc_id long, other_id long, first_word long, n_words long, other_first_word long, identity double",
    )
    # two chains of one passage lead to the same alignment
    return found.dropDuplicates(["doc_id", "other_id", "first_word"])


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage that a document shares with an earlier one."""
    return repeated_passages(read(spark, data_dir, "documents"))
