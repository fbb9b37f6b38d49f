"""Bloom filters over one long column, built by Spark and sent to every task.

A filter has a bounded size. Beyond it more rows pass that need not, but none is ever held back
that should pass, so callers must only let the rows that pass be checked exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm.words import mix

BITS_PER_ROW = 16
PROBES = 4
#: Largest filter that is sent to the executors: 32 MB.
MAX_FILTER_BITS = 1 << 28
SEGMENT_BITS = 1 << 19


def _positions(keys: np.ndarray, bits: int) -> np.ndarray:
    """The ``PROBES`` filter positions of each key, one row per probe."""
    mixed = mix(keys.astype(np.int64).view(np.uint64))
    step = (mixed >> np.uint64(32)) | np.uint64(1)
    return np.stack([(mixed + np.uint64(i) * step) & np.uint64(bits - 1) for i in range(PROBES)])


def _enter(hit: np.ndarray, again: np.ndarray, positions: np.ndarray) -> None:
    """Set the bits of distinct ascending ``positions`` in ``hit``, and in ``again`` those set before."""
    if not len(positions):
        return
    cells = positions >> np.uint64(3)
    first = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1])))
    masks = np.bitwise_or.reduceat(np.uint8(128) >> (positions & np.uint64(7)).astype(np.uint8), first)
    cells = cells[first]
    again[cells] |= hit[cells] & masks
    hit[cells] |= masks


def hit_positions(keys: DataFrame, bits: int, repeated: bool = False) -> np.ndarray:
    """Packed bits of the positions that the rows of ``keys`` (one long column) hit, or with
    ``repeated`` of those that they hit more than once.

    Every task sends its own once-and-more-often bits by segment; the segments are merged where
    they meet, and only the merged ``bits / 8`` bytes come to the driver.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, often = np.zeros(bits // 8, dtype=np.uint8), np.zeros(bits // 8, dtype=np.uint8)
        for batch in batches:
            for row in _positions(batch.column(0).to_numpy(zero_copy_only=False), bits):
                positions, counts = np.unique(row, return_counts=True)
                _enter(once, often, positions)
                _enter(often, often, positions[counts > 1])
        for segment, begin in enumerate(range(0, len(once), SEGMENT_BITS // 8)):
            part = slice(begin, begin + SEGMENT_BITS // 8)
            if once[part].any():
                yield pa.RecordBatch.from_pydict({
                    "segment": [segment], "once": [once[part].tobytes()], "often": [often[part].tobytes()]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, often = (np.frombuffer(row[k], dtype=np.uint8) for k in ("once", "often"))
                if row["segment"] in merged:
                    before, more = merged[row["segment"]]
                    once, often = once | before, often | more | (once & before)
                merged[row["segment"]] = (once, often)
        for segment, found in merged.items():
            yield pa.RecordBatch.from_pydict({"segment": [segment], "hit": [found[repeated].tobytes()]})

    parts = (keys.coalesce(keys.sparkSession.sparkContext.defaultParallelism)
             .mapInArrow(partial, "segment long, once binary, often binary")
             .repartition("segment").mapInArrow(merge, "segment long, hit binary"))
    out = np.zeros(bits // 8, dtype=np.uint8)
    for row in parts.collect():
        begin = row["segment"] * SEGMENT_BITS // 8
        out[begin:begin + len(row["hit"])] = np.frombuffer(row["hit"], dtype=np.uint8)
    return out


def may_hold(keys: DataFrame, key: str | Column, repeated: bool = False) -> Column:
    """Whether ``key`` may be in ``keys`` (one long column), or with ``repeated`` in several of its
    rows; never false for a key that is."""
    bits = min(MAX_FILTER_BITS, 1 << max(16, math.ceil(math.log2(1 + keys.count() * BITS_PER_ROW))))
    shared = keys.sparkSession.sparkContext.broadcast(hit_positions(keys, bits, repeated))

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        positions = _positions(values.to_numpy(zero_copy_only=False), bits)
        found = shared.value[positions >> np.uint64(3)] >> (7 - (positions & np.uint64(7))).astype(np.uint8) & 1
        return pa.array(found.all(axis=0))

    return test(key)
