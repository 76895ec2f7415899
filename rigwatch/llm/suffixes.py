"""Exact removal of byte strings that an earlier document already holds.

Every string of LENGTH bytes that also starts in a document with a smaller doc_id is
removed. Strings are judged on the input and never cross documents.

1. In every string of LENGTH bytes, the run of SEED bytes with the smallest hash is its
   anchor. Equal strings have equal anchors, and they also agree on the NEAR bytes before
   or on the NEAR bytes after the anchor. Only anchors for which two documents agree so
   far can lie in a repeated string.
2. Around these anchors, documents send pieces of text to the first document that has
   the anchor. Strings that are equal meet there, whatever documents they come from.
3. There, the suffixes that begin at anchors are sorted. Neighbours in that order show how
   far each string reaches to the right. Suffixes with the same text before them as well
   stand together, so only the first of them is compared further; for the others, a hash
   of the bytes before the anchor tells which of them also agree to the left.
4. What is found by hash is compared byte by byte. Should two hashes ever agree by chance,
   the search is repeated with other hashes.

Null text is empty. Documents without doc_id come after all others and are returned
without one. Rows that share a doc_id do not remove each other's text. Texts that are not
longer than LENGTH - 1 bytes stay as they are; an empty table gives an empty result. Only
doc_id and text are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rigwatch.llm.tables import map_arrow, read
from rigwatch.llm.words import hashed, mix, running_hash, sliding, span_hash, text_chunks

LENGTH, SEED = 50, 16
#: bytes of a string that may lie before its anchor
LEAD = LENGTH - SEED
#: a string has at least this many bytes before or after its anchor
NEAR = LEAD // 2
#: bits of an anchor's code for the bytes before it, and as many for those after it
SIDE_BITS = 12
#: suffixes sorted at once; a group of pieces is never cut
SUFFIXES = 1 << 17
_LAST = (1 << 63) - 1
_NONE = np.uint64(2**64 - 1)


def find_anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and codes of the anchors of all texts whose boundaries are ``bounds``.

    A code is made of a hash of the anchor and short hashes of the NEAR bytes before and after it.
    """
    at = np.arange(len(data))
    end = np.repeat(bounds[1:], np.diff(bounds))
    whole = np.flatnonzero(at + SEED <= end)
    value = np.full(len(data), _NONE)
    total = running_hash(hashed(256, 7)[data])
    value[whole] = mix(span_hash(total, whole, whole + SEED)) >> np.uint64(1)
    least = sliding(value, LEAD + 1, np.minimum)
    least[at + LENGTH > end] = 0
    # an anchor is the least of some string that holds it
    most = sliding(least[::-1], LEAD + 1, np.maximum)[::-1]
    found = np.flatnonzero((value == most) & (most > 0))
    row = np.searchsorted(bounds, found, "right") - 1
    before = span_hash(total, np.maximum(found - NEAR, bounds[row]), found)
    after = span_hash(total, found + SEED, np.minimum(found + SEED + NEAR, bounds[row + 1]))
    code = value[found] & np.uint64((1 << 63 - 2 * SIDE_BITS) - 1)
    for side in (before, after):
        code = code << np.uint64(SIDE_BITS) | mix(side) >> np.uint64(64 - SIDE_BITS)
    return found, code.astype(np.int64)


def anchor_rows(docs: DataFrame) -> DataFrame:
    """rank and anchor: every anchor of every document once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            for rows, data, bounds in text_chunks(batch.column("text")):
                at, anchor = find_anchors(data, bounds)
                row = np.searchsorted(bounds, at, "right") - 1
                order = np.lexsort((anchor, row))
                row, anchor = row[order], anchor[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (anchor[1:] != anchor[:-1])
                yield pa.RecordBatch.from_arrays([pa.array(rank[rows][row[new]]), pa.array(anchor[new])], ["rank", "anchor"])

    return map_arrow(docs, run, "rank long, anchor long")


def shared_anchors(anchors: DataFrame) -> DataFrame:
    """rank, anchor and owner (its first document) of anchors that may lie in a string of two documents."""
    seed = F.shiftright("anchor", 2 * SIDE_BITS)
    rows = anchors.repartition(seed).withColumn("seed", seed)
    before = F.shiftright("anchor", SIDE_BITS).bitwiseAND((1 << SIDE_BITS) - 1)
    after = F.col("anchor").bitwiseAND((1 << SIDE_BITS) - 1)

    def several(*keys) -> Column:
        same = Window.partitionBy("seed", *keys)
        return F.min("rank").over(same) < F.max("rank").over(same)

    rows = rows.withColumn("several", several()).where("several")
    rows = rows.withColumn("before", several(before)).withColumn("after", several(after)).where("before or after")
    return rows.select("rank", "anchor", F.min("rank").over(Window.partitionBy("seed")).alias("owner"))


def shared_pieces(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """Text around the anchors that documents share, addressed to each anchor's first document."""
    rows = docs.join(shared, "rank").select("rank", F.xxhash64("text").alias("print"), "text", "anchors", "owners")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank, prints = batch.column("rank").to_numpy(), batch.column("print").to_numpy()
            for rows, data, bounds in text_chunks(batch.column("text")):
                at, anchor = find_anchors(data, bounds)
                row = np.searchsorted(bounds, at, "right") - 1
                part = batch.slice(rows.start, rows.stop - rows.start)
                known, owners = (part.column(c).flatten().to_numpy() for c in ("anchors", "owners"))
                known_row = np.repeat(np.arange(part.num_rows), part.column("anchors").value_lengths().to_numpy())
                key, wanted = _row_keys(known, known_row), _row_keys(anchor, row)
                order = np.argsort(key)
                place = np.minimum(np.searchsorted(key[order], wanted), len(key) - 1)
                hit = key[order][place] == wanted
                at, row, owner = at[hit], row[hit], owners[order][place][hit]
                if not len(at):
                    continue
                new = np.ones(len(at), bool)
                new[1:] = (row[1:] != row[:-1]) | (owner[1:] != owner[:-1]) | (np.diff(at) > LEAD + LENGTH)
                first = np.flatnonzero(new)
                last = np.append(first[1:], len(at))
                row = row[first]
                start = np.maximum(at[first] - LEAD, bounds[row])
                stop = np.minimum(at[last - 1] + LENGTH, bounds[row + 1])
                offsets = (at - np.repeat(start, last - first)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(owner[first]),
                        pa.array(rank[rows][row]),
                        pa.array(prints[rows][row]),
                        pa.array(start - bounds[row]),
                        pa.array([data[a:b].tobytes() for a, b in zip(start.tolist(), stop.tolist())], pa.binary()),
                        pa.array([offsets[a:b].tobytes() for a, b in zip(first.tolist(), last.tolist())], pa.binary()),
                    ],
                    ["owner", "rank", "print", "start", "piece", "anchors"],
                )

    return map_arrow(rows, run, "owner long, rank long, print long, start long, piece binary, anchors binary")


def _row_keys(anchor: np.ndarray, row: np.ndarray) -> np.ndarray:
    return anchor.astype(np.uint64) ^ mix(row.astype(np.uint64) + np.uint64(1))


class Suffixes:
    """Suffixes of a text at the positions ``at``: ``size`` bytes each, at most LENGTH, and ``lead`` bytes before them.

    ``text`` has a row for each, with the suffix from column LEAD on; what is not part of it is 0.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, size: np.ndarray, lead: np.ndarray | int):
        self.size, self.lead = size, np.broadcast_to(lead, len(at))
        padded = np.concatenate([np.zeros(LEAD, np.uint8), data, np.zeros(LENGTH, np.uint8)])
        width = LEAD + LENGTH
        around = np.ndarray(len(data) + 1, f"V{width}", padded, strides=(1,))
        self.text = around[at].view(np.uint8).reshape(-1, width)
        cut = np.flatnonzero((self.lead < LEAD) | (size < LENGTH))
        column = np.arange(width)
        self.text[cut] *= (column >= LEAD - self.lead[cut, None]) & (column < LEAD + size[cut, None])

    def sort(self, group: np.ndarray) -> np.ndarray:
        """Order of the suffixes by ``group`` and text; a suffix comes before its extensions.

        Equal suffixes are ordered by the bytes before them, and stay as they are if these are equal too.
        """
        parts = [
            group.astype(">u8").view(np.uint8).reshape(-1, 8),
            self.text[:, LEAD:],
            self.size.astype(np.uint8)[:, None],
            self.text[:, :LEAD],
            self.lead.astype(np.uint8)[:, None],
        ]
        key = np.concatenate(parts, axis=1)
        return np.argsort(key.view(f"S{key.shape[1]}").ravel(), kind="stable")


def repeated_spans(pieces: list[bytes], ranks: np.ndarray, anchors: list[bytes], seed: int = 8) -> tuple[np.ndarray, ...]:
    """Where pieces repeat strings of pieces with a smaller rank: (piece, start, end), merged."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    bounds = np.cumsum([0] + [len(p) for p in pieces])
    piece = np.repeat(np.arange(len(pieces)), [len(a) // 4 for a in anchors])
    at = np.frombuffer(b"".join(anchors), np.int32) + bounds[piece]
    order = np.argsort(ranks[piece], kind="stable")
    at, piece = at[order], piece[order]
    lead, size = np.minimum(at - bounds[piece], LEAD), np.minimum(bounds[piece + 1] - at, LENGTH)
    suffixes = Suffixes(data, at, size, lead)
    order = suffixes.sort(np.zeros(len(at)))
    text, at, piece, lead, size = suffixes.text[order], at[order], piece[order], lead[order], size[order]
    rank = ranks[piece]
    same = text[1:] == text[:-1]
    right = same[:, LEAD:]
    common = np.zeros(len(at), np.int64)
    common[1:] = np.minimum(np.where(right.all(axis=1), LENGTH, right.argmin(axis=1)), np.minimum(size[1:], size[:-1]))

    # where all bytes around the anchor are those of an earlier document, every string there is repeated
    new = np.ones(len(at), bool)
    new[1:] = ~same.all(axis=1) | (size[1:] != size[:-1]) | (lead[1:] != lead[:-1])
    copy = rank > rank[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))]
    whole = np.flatnonzero(copy & (lead + size >= LENGTH))
    found = [(piece[whole], at[whole] - lead[whole], at[whole] + size[whole])]

    # the rest is compared string by string, if anything else has the anchor
    rest = np.flatnonzero(~copy)
    run = np.cumsum(common[rest] < SEED)
    rest = rest[np.bincount(run)[run] > 1]
    text, at, piece, lead, size, rank, common = (x[rest] for x in (text, at, piece, lead, size, rank, common))
    codes, left = hashed(256, seed), np.zeros(len(at), np.uint64)
    for before in range(LEAD + 1):
        # strings with this many bytes before the anchor: equal to the right within a run, to the left by hash
        if before:
            left = mix(left + codes[text[:, LEAD - before]])
        run = np.cumsum(common < LENGTH - before)
        rows = np.flatnonzero((lead >= before) & (size >= LENGTH - before))
        key = mix(left[rows] ^ mix(run[rows].astype(np.uint64)))
        by = np.lexsort((rank[rows], key))
        new = np.ones(len(rows), bool)
        new[1:] = key[by][1:] != key[by][:-1]
        rows, source = rows[by], rows[by][np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
        later = rank[rows] > rank[source]
        rows, source = rows[later], source[later]
        string = slice(LEAD - before, LEAD - before + LENGTH)
        if (text[rows, string] != text[source, string]).any():
            return repeated_spans(pieces, ranks, anchors, seed + 1)
        found.append((piece[rows], at[rows] - before, at[rows] - before + LENGTH))

    piece, start, end = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(start, kind="stable")
    piece, start, end = piece[order], start[order], np.maximum.accumulate(end[order])
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] > end[:-1]) | (piece[1:] != piece[:-1])
    first = np.flatnonzero(new)
    end = end[np.append(first[1:], len(start)) - 1] if len(start) else end
    piece = piece[first]
    return piece, start[first] - bounds[piece], end - bounds[piece]


def repeated_parts(pieces: DataFrame) -> DataFrame:
    """rank, print, start and end of text that an earlier document holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        owner, first, seen, rows, size = None, {}, [], [], 0

        def result(found: list) -> pa.RecordBatch:
            columns = list(zip(*found)) or [[]] * 4
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["rank", "print", "start", "end"])

        def sort_rows() -> pa.RecordBatch:
            piece, start, end = repeated_spans([r[4] for r in rows], np.array([r[1] for r in rows]), [r[5] for r in rows])
            return result(
                [(rows[p][1], rows[p][2], rows[p][3] + a, rows[p][3] + b) for p, a, b in zip(piece.tolist(), start.tolist(), end.tolist())]
            )

        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[0] != owner:
                    if size >= SUFFIXES:
                        yield sort_rows()
                        rows, size = [], 0
                    owner, first = row[0], {}
                # rows come by rank, so of equal pieces only the first can hold anything new
                earlier = first.setdefault(row[4], row[1])
                if earlier < row[1] and len(row[4]) >= LENGTH:
                    seen.append((row[1], row[2], row[3], row[3] + len(row[4])))
                else:
                    rows.append(row)
                    size += len(row[5]) // 4
            yield result(seen)
            seen = []
        if rows:
            yield sort_rows()

    grouped = pieces.repartition("owner").sortWithinPartitions("owner", "rank")
    return map_arrow(grouped, run, "rank long, print long, start long, end long")


def remove_repeated(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (removed runs) and kept (the remaining bytes) of every document."""
    docs = docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("rank"), F.coalesce("text", F.lit("")).alias("text"))
    shared = (
        shared_anchors(anchor_rows(docs))
        .groupBy("rank")
        .agg(F.collect_list("anchor").alias("anchors"), F.collect_list("owner").alias("owners"))
    )
    parts = repeated_parts(shared_pieces(docs, shared))
    parts = parts.groupBy("rank").agg(F.collect_list(F.struct("start", "end", "print")).alias("parts"))
    rows = docs.join(parts, "rank", "left").select(
        F.nullif("rank", F.lit(_LAST)).alias("doc_id"),
        "text",
        F.transform(F.filter("parts", lambda p: p["print"] == F.xxhash64("text")), lambda p: p["start"]).alias("starts"),
        F.transform(F.filter("parts", lambda p: p["print"] == F.xxhash64("text")), lambda p: p["end"]).alias("ends"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts, ends in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "ends"))):
                text, kept, done, spans = text.encode(), [], 0, 0
                for start, end in sorted(zip(starts or [], ends or [])):
                    if start > done or not spans:
                        kept.append(text[done:start])
                        spans += 1
                    done = max(done, end)
                left = b"".join(kept) + text[done:]
                out.append((len(text), len(text) - len(left), spans, left))
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out), [pa.int64()] * 3 + [pa.binary()])] if out else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return map_arrow(rows, run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, and the digest of what is left."""
    found = remove_repeated(read(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
