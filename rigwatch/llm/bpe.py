"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a byte string has one BPE encoding, so it has one last token; that
token is the only one that fits both the vocabulary and the last token of the prefix
before it. ``BytePairs.last_tokens`` stores it for each prefix. The table can be
extended when bytes are appended and repaired around an edit, and reading it
backwards gives the encoding.

Texts are first split by PATTERN, and each match is encoded by itself. Null reads as
empty and has no tokens; special tokens are never produced. Repeated rows are encoded
alike, and only the columns asked for are carried along.
"""

from __future__ import annotations

import base64
import functools
import math
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.llm.tables import map_arrow, read
from rigwatch.llm.words import hashed, running_hash, span_hash

#: the split pattern that belongs to the rank files
PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: pairs of tokens that a worker remembers before it starts afresh
_REMEMBERED = 200_000
#: bytes of words and their tokens that it remembers, and the longest word among them
_REMEMBERED_BYTES, _WORD_CHARS = 64 << 20, 64
#: about what a remembered word takes besides its letters and tokens
_ENTRY_BYTES = 200
#: pieces beyond this size are encoded one by one; together with others they would hold those up
_LONG_PIECE = 256
_PART_BYTES = 1 << 20


class BytePairs:
    """A BPE vocabulary: merge ranks, which are the token ids, by token bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._halves: dict[bytes, tuple[bytes, bytes] | None] = {}
        self._fits: dict[int, bool] = {}

    def halves(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two tokens whose merge makes ``token``, or None if merging never gets there."""
        if token not in self._halves:
            parts = [token[i : i + 1] for i in range(len(token))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
                i = ranks.index(min(ranks))
                if ranks[i] == math.inf:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._halves[token] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self._halves[token]

    def _edge(self, token: bytes, side: int) -> list[bytes]:
        """The tokens that stand at one end of ``token`` while it is merged, smallest first."""
        edge = [token]
        while len(edge[-1]) > 1:
            edge.append(self.halves(edge[-1])[side])
        return edge[::-1]

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether BPE on the joined bytes leaves the border between two tokens open."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            across = self.ranks.get(a[i] + b[j], math.inf)
            next_left = self.ranks[a[i + 1]] if i + 1 < len(a) else math.inf
            next_right = self.ranks[b[j + 1]] if j + 1 < len(b) else math.inf
            # of equal ranks the leftmost pair merges first
            if across < next_left and across <= next_right and across < math.inf:
                return False
            if next_left == next_right == math.inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def fits(self, key: int) -> bool:
        """Whether a token can follow another one or begin a text.

        ``key`` is the token's id, plus 2**32 times one more than the id of the token before.
        """
        fits = self._fits.get(key)
        if fits is None:
            before, token = (key >> 32) - 1, self.tokens[key & 0xFFFFFFFF]
            fits = len(token) == 1 or self.halves(token) is not None
            if fits and before >= 0:
                fits = self.stay_apart(self.tokens[before], token)
            if len(self._fits) >= _REMEMBERED:
                self._fits.clear()
            self._fits[key] = fits
        return fits

    def _last(self, data: bytes, end: int, last: list[int]) -> int:
        """The one token that ends at ``end`` and fits what the prefix before it ends with."""
        for start in range(end - 1, max(0, end - self.longest) - 1, -1):
            token = self.ranks.get(data[start:end])
            if token is None:
                continue
            if self.fits(((last[start - 1] + 1) << 32 if start else 0) + token):
                return token
        raise ValueError(f"no token ends with byte {data[end - 1]}")

    def last_tokens(self, data: bytes, last: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``data``; ``last`` may hold those of its beginning."""
        last = list(last or [])
        for end in range(len(last) + 1, len(data) + 1):
            last.append(self._last(data, end, last))
        return last

    def edited(self, data: bytes, last: list[int], start: int, stop: int, new: bytes) -> tuple[bytes, list[int]]:
        """Replace data[start:stop] by ``new``; only prefixes that end near the edit are done again."""
        fresh, moved, same = data[:start] + new + data[stop:], len(new) - (stop - start), 0
        done = last[:start]
        for end in range(start + 1, len(fresh) + 1):
            done.append(self._last(fresh, end, done))
            same = same + 1 if end > start + len(new) and done[-1] == last[end - moved - 1] else 0
            if same >= self.longest:  # later prefixes depend on no more than these
                return fresh, done + last[end - moved :]
        return fresh, done

    def encode(self, data: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        last, ids, end = self.last_tokens(data), [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return ids[::-1]


class ManyPieces:
    """The same prefix table for many pieces at once, one prefix length after another.

    Tokens are found by hash in a table with linear probing. Which tokens fit each
    other is remembered in a direct-mapped table, and worked out for what is new.
    """

    _FIT_SLOTS = 1 << 21

    def __init__(self, pairs: BytePairs):
        self.pairs = pairs
        self.codes, self.spread = hashed(256, 5), hashed(1, 6)[0] | np.uint64(1)
        spelled = np.frombuffer(b"".join(pairs.ranks), np.uint8)
        ends = np.cumsum([len(token) for token in pairs.ranks])
        starts = np.concatenate([[0], ends[:-1]])
        keys = span_hash(running_hash(self.codes[spelled]), starts, ends)
        bits = len(keys).bit_length() + 4
        self.shift, self.probes = np.uint64(64 - bits), 0
        self.keys, self.ids = np.zeros((1 << bits) + 64, np.uint64), np.full((1 << bits) + 64, -1, np.int64)
        for key, slot, rank in zip(keys, self._slot(keys), pairs.ranks.values()):
            probe = 0
            while self.ids[slot + probe] >= 0:
                probe += 1
            self.keys[slot + probe], self.ids[slot + probe] = key, rank
            self.probes = max(self.probes, probe + 1)
        self.length = np.zeros(max(pairs.tokens) + 1, np.int64)
        self.length[list(pairs.tokens)] = [len(token) for token in pairs.tokens.values()]
        self.fit_key, self.fit = np.full(self._FIT_SLOTS, -1, np.int64), np.zeros(self._FIT_SLOTS, bool)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * self.spread) >> self.shift).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slot, found = self._slot(keys), np.full(len(keys), -1, np.int64)
        for probe in range(self.probes):
            same = self.keys[slot + probe] == keys
            found[same] = self.ids[slot[same] + probe]
        return found

    def _fits(self, before: np.ndarray, token: np.ndarray) -> np.ndarray:
        key = (before + 1 << 32) + token
        slot = ((key.view(np.uint64) * self.spread) >> np.uint64(43)).astype(np.int64)
        known = self.fit_key[slot] == key
        fits = self.fit[slot]
        if not known.all():
            new, back = np.unique(key[~known], return_inverse=True)
            answers = np.array([self.pairs.fits(k) for k in new.tolist()])[back]
            fits[~known] = answers
            self.fit_key[slot[~known]], self.fit[slot[~known]] = key[~known], answers
        return fits

    def encode(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the pieces data[first[i]:first[i + 1]], end to end, and how many each has."""
        size = np.diff(first)
        order = np.argsort(-size, kind="stable")
        begin, falling = first[:-1][order], -size[order]
        total, last = running_hash(self.codes[data]), np.full(len(data) + 1, -1, np.int64)
        for end in range(1, int(size.max(initial=0)) + 1):
            waiting = begin[: np.searchsorted(falling, -end, "right")] + end
            for length in range(1, min(end, self.pairs.longest) + 1):
                token = self._find(span_hash(total, waiting - length, waiting))
                some = np.flatnonzero(token >= 0)
                before = last[waiting[some] - length] if length < end else np.full(len(some), -1)
                some = some[self._fits(before, token[some])]
                last[waiting[some]] = token[some]
                left = np.ones(len(waiting), bool)
                left[some] = False
                waiting = waiting[left]
                if not len(waiting):
                    break
            if len(waiting):
                raise ValueError("the vocabulary lacks a byte of the text")
        # last[p] is the last token of the prefix that ends at p; walk back from every end
        at, is_end = first[1:].copy(), np.zeros(len(data) + 1, bool)
        walking = np.flatnonzero(size)
        while len(walking):
            is_end[at[walking]] = True
            at[walking] -= self.length[last[at[walking]]]
            walking = walking[at[walking] > first[walking]]
        count = np.concatenate([[0], np.cumsum(is_end[1:])])
        return last[is_end].astype(np.int32), np.diff(count[first])


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a line per token, base64 bytes and rank."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(2)
def vocabulary(ranks: bytes) -> BytePairs:
    rows = (line.split() for line in ranks.splitlines() if line)
    return BytePairs({base64.b64decode(token): int(rank) for token, rank in rows})


class TextEncoder:
    """Encodes whole texts.

    No match of PATTERN reaches across a space that precedes another character than
    white space. A text is cut there, and the tokens of each part are remembered, so
    repeated words are looked up. A text with other white space around its spaces is
    cut by the pattern alone.
    """

    def __init__(self, pairs: BytePairs):
        self.pieces, self.known, self.remembered = ManyPieces(pairs), {"": b""}, 0
        self.split, self.gap = regex.compile(PATTERN), re.compile(r" (?:\s|$)")

    def _learn(self, parts: list[str]) -> None:
        """Remember the tokens of parts that are new."""
        matches = [self.split.findall(part) for part in parts]
        spelled = [match.encode() for found in matches for match in found]
        long = {i: self.pieces.pairs.encode(piece) for i, piece in enumerate(spelled) if len(piece) > _LONG_PIECE}
        for i in long:
            spelled[i] = b""
        first = np.cumsum([0, *map(len, spelled)])
        ids, counts = self.pieces.encode(np.frombuffer(b"".join(spelled), np.uint8), first)
        if long:
            sizes = [len(found) for found in long.values()]
            place = (np.cumsum(counts) - counts)[list(long)]
            ids = np.insert(ids, np.repeat(place, sizes), np.concatenate(list(long.values())))
            counts[list(long)] = sizes
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, matches)])] * 4
        coded = ids.tobytes()
        for part, lo, hi in zip(parts, ends.tolist(), ends[1:].tolist()):
            self.known[part] = coded[lo:hi]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as the bytes of an int32 array."""
        cut = []
        for text in texts:
            if self.gap.search(text):
                cut.append(self.split.findall(text))
            else:
                cut.append(text.replace(" ", "\0 ").split("\0") if "\0" not in text else [text])
        if self.remembered >= _REMEMBERED_BYTES:
            self.known, self.remembered = {"": b""}, 0
        new = set().union(*cut).difference(self.known)
        if new:
            self._learn(list(new))
        coded = [b"".join(map(self.known.__getitem__, parts)) for parts in cut]
        for part in new:  # text without spaces is one long word, and hardly comes again
            if len(part) > _WORD_CHARS:
                del self.known[part]
        self.remembered += sum(_ENTRY_BYTES + 4 * len(part) for part in new if len(part) <= _WORD_CHARS)
        return coded


@functools.lru_cache(2)
def _encoder(ranks: bytes) -> TextEncoder:
    return TextEncoder(vocabulary(ranks))


def _parts(lengths: np.ndarray) -> Iterator[tuple[int, int]]:
    """Row ranges of about _PART_BYTES each, one row at least."""
    total, row = np.concatenate([[0], np.cumsum(lengths)]), 0
    while row < len(lengths):
        stop = max(row + 1, int(np.searchsorted(total, total[row] + _PART_BYTES, "right")) - 1)
        yield row, stop
        row = stop


def _schema_with(frame: DataFrame, keep: tuple[str, ...], added: str) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in frame.select(*keep).schema]
    return ", ".join([*kept, added])


def encode_documents(docs: DataFrame, ranks: bytes, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every document and tokens, the ids of its whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        for batch in batches:
            texts = pc.fill_null(batch.column("_text"), "")
            for lo, hi in _parts(pc.binary_length(texts).to_numpy(zero_copy_only=False)):
                coded = encoder.encode(texts[lo:hi].to_pylist())
                ends = np.cumsum([0, *map(len, coded)]) // 4
                values = pa.array(np.frombuffer(b"".join(coded), np.int32))
                tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[lo:hi] for k in keep), tokens], [*keep, "tokens"])

    chosen = docs.select(*keep, F.col("text").alias("_text"))
    return map_arrow(chosen, run, _schema_with(docs, keep, "tokens array<int>"))


def decode_documents(coded: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that ``tokens`` stand for, to encoded documents."""
    names = tuple(coded.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_id = vocabulary(ranks).tokens
        spelled = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        length = np.array([len(token) for token in spelled])
        start, letters = np.cumsum(length) - length, np.frombuffer(b"".join(spelled), np.uint8)
        for batch in batches:
            tokens = batch.column("tokens")
            for lo, hi in _parts(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False) * 16):
                part = tokens[lo:hi]
                ids = part.flatten().to_numpy()
                size = length[ids]
                ends = np.cumsum(size)
                where = np.repeat(start[ids] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)
                rows = np.concatenate([[0], np.cumsum(part.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
                bounds = np.concatenate([[0], ends])[rows].astype(np.int32)
                decoded = pa.Array.from_buffers(
                    pa.binary(), hi - lo, [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(letters[where].tobytes())]
                )
                yield pa.RecordBatch.from_arrays([*(batch.column(k)[lo:hi] for k in names), decoded], [*names, "decoded"])

    return map_arrow(coded, run, _schema_with(coded, names, "decoded binary"))


def default_ranks() -> bytes:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def token_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: how many tokens, and digests of its ids and of the bytes they decode to."""
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return decode_documents(encode_documents(docs, ranks), ranks).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again and return both digests."""
    return token_digests(read(spark, data_dir, "documents"), default_ranks())
