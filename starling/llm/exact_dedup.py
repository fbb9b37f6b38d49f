"""Exact duplicate removal with a two-pass Bloom filter.

The first pass enters every text's hash in a filter that keeps, for each position, whether it was
hit once or more often. A text whose positions were all hit more often may be repeated; any other
text is certainly unique. Very large tables are taken in slices, so that each filter stays small. The
texts that are repeated fill one more filter, by which the second pass tests every row: only rows that
may be repeated are shuffled and compared by their full hash, the rest pass straight through.

Texts are equal when they are identical after each run of white space (space, tab, line feed,
vertical tab, form feed, carriage return) is replaced by one space; null counts as empty.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.llm import bloom
from starling.llm.tables import stored


def text_digest(text: str | Column) -> Column:
    """SHA-256 (binary) of a text with its white space normalised."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def _digested(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Stored ``doc_id, digest, key, tag, slice``, and the number of slices that the filter's bound calls for."""
    slices = max(1, math.ceil(docs.count() * bloom.BITS_PER_ROW / bloom.MAX_FILTER_BITS))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"),
                       F.monotonically_increasing_id().alias("tag"))
    key = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long")
    return stored(rows.withColumn("key", key).withColumn("slice", F.pmod("key", F.lit(slices)).cast("int")),
                  "text-digests", "slice"), slices


def _repeated_texts(rows: DataFrame, slices: int) -> DataFrame:
    """``digest, key, first, group_size`` of every text that several rows have; ``first`` is the row that stays.

    A slice's filter is needed only until the slice's repeated texts are stored.
    """
    groups = []
    for i in range(slices):
        part = rows.filter(F.col("slice") == i)
        suspects = part.filter(bloom.may_hold(part.select("key"), "key", repeated=True))
        groups.append(stored(
            suspects.groupBy("digest").agg(F.first("key").alias("key"), F.min(F.struct("doc_id", "tag")).alias("first"),
                                           F.count(F.lit(1)).alias("group_size")).filter("group_size > 1"), "repeated-texts"))
    return reduce(DataFrame.unionByName, groups)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document that stands for its group of equal texts.

    Columns: ``doc_id``, ``keep_id`` (smallest id of the group), ``group_size``, ``kept`` and
    ``digest`` (SHA-256 of the normalised text). Null and empty texts form one group with each
    other. Of rows that repeat an id and its text, exactly one is kept. An empty table gives an
    empty result.
    """
    rows, slices = _digested(docs, id_col, text_col)
    repeated = _repeated_texts(rows, slices)
    may_repeat = bloom.may_hold(repeated.select("key"), "key")
    alone = F.col("first").isNull()
    unique = rows.filter(~may_repeat).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                             F.lit(True).alias("kept"), "digest")
    grouped = rows.filter(may_repeat).join(repeated.drop("key"), "digest", "left").select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (alone | (F.col("tag") == F.col("first.tag"))).alias("kept"), "digest")
    return unique.unionByName(grouped)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of each group of equal texts: one with the smallest id.

    Only digests are stored. Rows outside the repeated groups are not shuffled, and of a repeated
    text each task passes on one row. Columns may have any name.
    """
    repeated = stored(_repeated_texts(*_digested(docs, id_col, text_col)).select(F.xxhash64("digest").alias("key")),
                      "repeated-keys")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("digest"))
    may_repeat = bloom.may_hold(repeated, F.xxhash64("digest"))
    first = rows.filter(may_repeat).groupBy("digest").agg(F.min_by("row", F.struct("doc_id")).alias("row"))
    return rows.filter(~may_repeat).select("row").unionByName(first.select("row")).select("row.*")
