"""Word and word n-gram hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes outside a separator set, with A-Z lower-cased. Every word gets a 64-bit
hash; sequences of words are hashed from the hashes of their words, so no strings are built.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False
#: Letters, digits and everything outside ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)[LOWER]
_PLACE_FACTORS = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length, _BASE, dtype=np.uint64)
    down = np.full(length, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; a word never runs over the end of its row."""
    inside = word_bytes[data]
    fresh = np.zeros(len(data) + 1, dtype=bool)  # bytes at which a row begins
    fresh[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    after = np.concatenate((inside[1:], [False])) if len(data) else inside
    starts = np.flatnonzero(inside & (~before | fresh[:-1]))
    ends = np.flatnonzero(inside & (~after | fresh[1:])) + 1
    return starts, ends


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, worked out over blocks of about 64 KB of text."""
    out = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        first = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, first + _BLOCK, side="right")))
        block = _BYTE_VALUES[data[first:ends[to - 1]]]
        up, down = _powers(max(_BLOCK, len(block)))
        total = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(block * up[:len(block)], dtype=np.uint64, out=total[1:])
        s, e = starts[at:to] - first, ends[at:to] - first
        out[at:to] = mix((total[e] - total[s]) * down[s])
        at = to
    return out


def documents_words(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, and the offsets of its rows in them."""
    data, offsets = utf8(column)
    starts, ends = word_bounds(data, offsets, word_bytes)
    return word_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; a shorter text is one run."""
    if not len(words):
        return words
    length = min(length, len(words))
    count = len(words) - length + 1
    total = np.full(count, length, dtype=np.uint64)
    for i in range(length):
        total += words[i:i + count] * _PLACE_FACTORS[i]
    return mix(total)


def shingle_sets(column: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its runs of ``length`` space-separated words."""
    words, offsets = documents_words(column, SPACE_SEPARATED)
    for begin, end in zip(offsets[:-1], offsets[1:]):
        yield np.unique(sequence_hashes(words[begin:end], length))
