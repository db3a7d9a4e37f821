"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Tasks receive documents as Arrow batches.  The helpers here view a run of documents as
one byte array and find words and hashes of all of them with a few numpy passes, so no
Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes handled at a time; a longer document is handled alone.
CHUNK_BYTES = 2 << 20

#: White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WHITE = np.zeros(256, bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_UPPER = np.arange(256)
_UPPER[0x41:0x5B] += 32
LOWER = _UPPER.astype(np.uint8)

_BASE = 0x9E3779B97F4A7C17  # odd, and 3 modulo 4, so that swapped letters differ
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_powers = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}


def _power_table(sign: int, n: int) -> np.ndarray:
    """Powers 0..n-1 of the base (or of its inverse modulo 2**64)."""
    if len(_powers[sign]) < n:
        table = np.full(max(n, CHUNK_BYTES + 1), _BASE if sign > 0 else pow(_BASE, -1, 2**64), np.uint64)
        table[0] = 1
        _powers[sign] = np.cumprod(table)
    return _powers[sign][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive documents of a batch: their bytes and where each one starts."""
    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """Running sums from which :func:`span_hashes` takes the hash of any byte span."""
        return running_hashes(_BYTE_VALUES[self.data if data is None else data])


def running_hashes(values: np.ndarray) -> np.ndarray:
    """Running sums from which :func:`span_hashes` takes the hash of any span of the values."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(1, len(values)), out=out[1:])
    return out


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans ``[starts, ends)``; equal bytes or values give equal hashes."""
    return mix((prefix[ends] - prefix[starts]) * _power_table(-1, len(prefix))[starts]
               + (ends - starts).astype(np.uint64))


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Views of a text column of about ``limit`` bytes each; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of consecutive documents: byte spans, and each document's range of words."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(texts: Texts) -> Words:
    """Maximal runs of bytes other than white space; words never cross documents."""
    n = len(texts.data)
    inside = np.zeros(n + 1, bool)
    inside[:n] = ~WHITE[texts.data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    at = texts.offsets[:-1][texts.offsets[:-1] < n]
    starts[at] = inside[at]
    ends = np.zeros(n + 1, bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    at = texts.offsets[1:]
    ends[at[at > 0]] = inside[at[at > 0] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of every word, with A-Z lower-cased first if asked for."""
    return span_hashes(texts.prefix_hashes(LOWER[texts.data] if lower else None), words.starts, words.ends)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of ``length`` consecutive values, by start."""
    n = max(0, len(hashes) - length + 1)
    out = np.zeros(n, np.uint64)
    for k in range(length):
        out = out * np.uint64(_BASE) + hashes[k:k + n]
    return mix(out)


def window_starts(bounds: np.ndarray, length: int, n: int) -> np.ndarray:
    """Whether a window of ``length`` starting at each of ``n`` values stays in one document."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends))[:n] + length <= ends[:n]


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges ``start .. start + length - 1``, range after range."""
    total = np.cumsum(lengths)
    return np.arange(total[-1] if len(total) else 0) + np.repeat(starts - total + lengths, lengths)


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's signed long."""
    return x.view(np.int64)
