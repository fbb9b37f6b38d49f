"""Shards of near equal size by histogram sort.

Rows are ordered by a 64-bit key whose upper half comes from the text and whose lower half comes
from the id, so equal texts lie together and one text with very many rows still spreads over many
keys. Counting rounds find the splitters: each round sums the exact bytes below candidate
boundaries in every partition, then only the intervals that still hold a splitter (or too many
rows for one task) get finer candidates. Rows are exchanged once, when the splitters are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.tables import stored

#: Leading key bits that the candidate boundaries of each round tell apart.
ROUND_BITS = (12, 22, 32, 40, 48, 56, 64)
TOLERANCE = 0.005
#: An interval holding more than this share of all rows is split further before the exchange.
HEAVY_SHARE = 1 / 1024


def order_key(group: str | Column, row_id: str | Column) -> Column:
    """Rows of one group share the upper 32 bits; the lower 32 come from the row's id."""
    upper = F.shiftleft(F.xxhash64(group), 32)
    return upper.bitwiseOR(F.shiftrightunsigned(F.xxhash64(row_id), 32))


def _interval(bits: int) -> Column:
    return F.shiftrightunsigned("key", 64 - bits) if bits < 64 else F.col("key")


def _histogram(keys: DataFrame, shards: int) -> tuple[list[tuple[int, int, int, int]], dict[int, list[int]]]:
    """Intervals ``(bits, prefix, rows, bytes)`` in key order, fine enough to cut shards between
    them, and for each round the prefixes of the intervals that a later round split further."""
    settled: list[tuple[int, int, int, int]] = []
    split: dict[int, list[int]] = {}
    open_rows, total_rows, share = keys, 0, 0.0
    below_of = {0: 0}  # bytes below each interval that is being split
    for depth, bits in enumerate(ROUND_BITS):
        counted = (open_rows.groupBy(_interval(bits).alias("prefix"))
                   .agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("bytes")).collect())
        ordered = sorted((r["prefix"] % (1 << 64), r["n"], r["bytes"]) for r in counted)
        if not depth:
            total_rows, share = sum(r[1] for r in ordered), sum(r[2] for r in ordered) / shards
        again, parent, below = {}, None, 0
        for prefix, n, size in ordered:
            above = prefix >> (bits - ROUND_BITS[depth - 1]) if depth else 0
            if above != parent:
                parent, below = above, below_of[above]
            to_next = share - below % share if share else 0
            misses = size > share or to_next < size and min(to_next, size - to_next) > TOLERANCE * share
            if n > 1 and bits < 64 and (misses or n > max(256, total_rows * HEAVY_SHARE)):
                again[prefix] = below
            else:
                settled.append((bits, prefix, n, size))
            below += size
        if not again:
            break
        split[bits] = [_signed(p) for p in again]
        open_rows, below_of = open_rows.filter(_interval(bits).isin(split[bits])), again
    return sorted(settled, key=lambda x: x[1] << (64 - x[0])), split


def _signed(prefix: int) -> int:
    return prefix - (1 << 64) if prefix >= 1 << 63 else prefix


def assign_shards(rows: DataFrame, shards: int, id_col: str, size_col: str, group_col: str) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards - 1``) and ``slot`` (its place in the shard, from 0).

    The sizes of the shards are near equal: each boundary lies within ``TOLERANCE`` of a shard
    from its ideal place, or at the row nearest to it. Null sizes count as 0; null ids and groups
    are values like any other. Rows that repeat an id and a group share a shard. Columns called
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    keyed = rows.select(order_key(F.col(group_col), F.col(id_col)).alias("key"), F.col(id_col).alias("id"),
                        F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size"),
                        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    intervals, split = _histogram(stored(keyed.select("key", "size"), "shard-keys"), shards)
    total, below, filled, places = sum(x[3] for x in intervals), 0, [0] * shards, []
    for bits, prefix, n, size in intervals:
        shard = min(shards - 1, int((below + size / 2) * shards / total)) if total else 0
        places.append((bits, _signed(prefix), shard, filled[shard]))
        filled[shard] += n
        below += size
    # One row per interval: a few thousand, whatever the number of rows.
    places = F.broadcast(rows.sparkSession.createDataFrame(places, "bits int, prefix long, shard int, first long"))
    depth, prefix = F.lit(ROUND_BITS[0]), _interval(ROUND_BITS[0])
    for coarse, fine in zip(ROUND_BITS, ROUND_BITS[1:]):
        if coarse in split:
            deeper = (depth == coarse) & _interval(coarse).isin(split[coarse])
            prefix = F.when(deeper, _interval(fine)).otherwise(prefix)
            depth = F.when(deeper, F.lit(fine)).otherwise(depth)
    order = Window.partitionBy("bits", "prefix").orderBy("key", "id")
    return (keyed.withColumns({"bits": depth, "prefix": prefix}).join(places, ["bits", "prefix"])
            .withColumn("slot", F.col("first") + F.row_number().over(order) - 1)
            .select("row.*", "shard", "slot"))
