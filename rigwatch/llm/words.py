"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a run of bytes other than ASCII white space. Its 64-bit hash ignores
the case of A-Z. All work is done on whole chunks of about a megabyte, so a
worker's memory does not depend on how many texts an Arrow batch holds; a text
longer than that forms a chunk of its own and is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64

IS_WHITE = np.zeros(256, bool)
IS_WHITE[[9, 10, 11, 12, 13, 32]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (in place)."""
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def hashed(values: int, seed: int) -> np.ndarray:
    """``values`` fixed 64-bit numbers that look random."""
    return mix(np.arange(1, values + 1, dtype=np.uint64) * np.uint64(_BASE) + np.uint64(seed))


_BYTE_CODES = hashed(256, 1)[LOWER]


class _Powers:
    """Powers of the base and of its inverse, extended to the longest chunk seen."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> None:
        if len(self.up) >= n:
            return
        self.up = np.full(n, _BASE, np.uint64)
        self.down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
        self.up[0] = self.down[0] = 1
        np.multiply.accumulate(self.up, out=self.up)
        np.multiply.accumulate(self.down, out=self.down)


_POWERS = _Powers()


def running_hash(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hash`` takes the hash of any range of ``codes``."""
    _POWERS.upto(len(codes) + 1)
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _POWERS.up[: len(codes)], out=total[1:])
    return total


def span_hash(total: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the ranges start:end, wherever they lie."""
    return (total[end] - total[start]) * _POWERS.down[start]


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over values[i : i + width], cut off at the end."""
    out, have = values.copy(), 1
    while have < width:
        step = min(have, width - have)
        out[:-step] = pick(out[:-step], out[step:])
        have += step
    return out


@dataclass
class Words:
    """Words of a chunk: byte ranges, hashes, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # first[i]:first[i + 1] are the words of text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_chunks(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Cut a text column into (rows, bytes, text boundaries); null reads as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + CHUNK_BYTES, "right")) - 1)
        yield slice(row, stop), data[at[row] : at[stop]], at[row : stop + 1] - at[row]
        row = stop


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """All words of the texts whose boundaries in ``data`` are ``bounds``."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    white = IS_WHITE[data]
    opens = np.ones(n + 1, bool)  # a word may begin here: after white space or a text's end
    opens[1:] = white
    opens[bounds] = True
    start = np.flatnonzero(opens[:n] & ~white)
    closes = np.ones(n + 1, bool)  # a word may end before here
    closes[:n] = white
    closes[bounds] = True
    end = np.flatnonzero(closes[1:] & ~white) + 1
    value = mix(span_hash(running_hash(_BYTE_CODES[data]), start, end))
    return Words(start, end, value, np.searchsorted(start, bounds))
