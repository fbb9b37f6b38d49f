"""License notices in texts, found by diagonal voting.

Every two words of a text that are neighbours, or have one word between them, are hashed and joined
with the same hashes of the notices. A match at word ``i`` of the text and word ``j`` of a notice
votes for the diagonal ``i - j``. Votes are added up by diagonal, neighbouring diagonals are merged
(a word may be missing, added or changed), and a span counts when enough of the notice's words stand
there, with those that name the license. Whole license texts are looked for as well (see
:mod:`starling.llm.license_texts`); a notice inside one is part of it and does not count by itself.
Everything runs on built-in functions; the notices' table is a fixed list and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.llm.license_texts import TEXTS, find_license_texts

#: Phrases that count wherever their words stand consecutively.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Longer notices that count when most of their words stand in order.
NOTICES = {
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version": "gpl",
    "subject to the terms of the mozilla public license": "mpl",
}
#: Words that tell one license from another: a notice never counts without those it has.
NAMES = ("nc", "sa", "apache", "mit", "gnu", "mozilla")
#: Share of a notice's words: one of five may be missing or changed.
MIN_SHARE = 0.8
#: Diagonals this near to each other may belong to one span.
DRIFT = 2


def words(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters, digits and characters outside ASCII."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), lambda w: w != "")


def _pairs(words: str) -> Column:
    """``gram, skip`` of each word with the next one (``skip`` 0) and the one after that (1)."""
    return F.expr(f"flatten(transform({words}, (w, i) -> transform(array(0, 1), "
                  f"s -> struct(i AS at, xxhash64(w, get({words}, i + 1 + s)) AS gram, s AS skip))))")


def notice_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``gram, bits, at, notice, label, exact, size, names``: a row for every two words of a notice
    that are neighbours or, but for phrases, have one word between them.

    ``bits`` are the notice's words (a phrase's pairs) that the row stands for, ``size`` is how many
    there are, and ``names`` are the bits of the words that name the license.
    """
    rows = []
    for table, exact in ((phrases, True), (notices, False)):
        for text, label in table.items():
            parts = text.split()
            names = 0 if exact else sum(1 << i for i, word in enumerate(parts) if word in NAMES)
            for skip in (0,) if exact else (0, 1):
                rows += [(parts[i], parts[i + 1 + skip], 1 << i if exact else 1 << i | 1 << i + 1 + skip, i, text, label,
                          exact, len(parts) - exact, names) for i in range(len(parts) - 1 - skip)]
    table = spark.createDataFrame(rows, "word string, other string, bits long, at int, notice string, label string, "
                                        "exact boolean, size int, names long")
    return table.withColumn("gram", F.xxhash64("word", "other")).drop("word", "other")


def scan_notices(docs: DataFrame, carry: list[str], id_col: str = "doc_id", text_col: str = "text",
                 phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                 licenses: DataFrame | None = None) -> DataFrame:
    """One row per document: ``row`` (the ``carry`` columns), ``n_words``, ``n_places`` (places
    where a phrase stands), ``first_word`` and ``last_word`` (the first and last of those places,
    null without any), ``phrase_labels``, ``labels`` (those of notices and license texts too; both sorted
    lists) and ``score``, the largest share of a phrase, notice or license text that was found (0 for none).

    Null texts count as empty. Rows that repeat an id and its text get equal results. Phrases and
    notices have 2 to 63 words; ``licenses`` (``label``, ``text``; ``TEXTS`` by default) may be of any length.
    """
    phrases, notices = PHRASES if phrases is None else phrases, NOTICES if notices is None else notices
    if licenses is None:
        licenses = docs.sparkSession.createDataFrame([(k, v) for k, v in TEXTS.items()], "label string, text string")
    parsed = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                         words(F.col(text_col)).alias("words"))
    pairs = parsed.select("id", "text_hash", F.inline(_pairs("words"))).withColumnRenamed("at", "word")
    place = ["id", "text_hash", "notice", "label", "exact", "size", "names"]
    votes = (pairs.join(F.broadcast(notice_grams(docs.sparkSession, phrases, notices)), "gram")
             .filter(~F.col("exact") | (F.col("skip") == 0))
             .groupBy(*place, (F.col("word") - F.col("at")).alias("diagonal")).agg(F.expr("bit_or(bits)").alias("seen")))
    whole = F.bit_count("seen") == F.col("size")
    by_diagonal = Window.partitionBy(*place).orderBy("diagonal")
    apart = F.coalesce(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT), F.lit(True))
    spans = (votes.filter(~F.col("exact") | whole).withColumn("apart", apart.cast("int"))
             .withColumn("span", F.sum("apart").over(by_diagonal))
             .groupBy(*place, "span").agg(F.min("diagonal").alias("start"), F.expr("bit_or(seen)").alias("seen"))
             .withColumn("share", F.bit_count("seen") / F.col("size"))
             .filter((F.col("share") >= MIN_SHARE) & (F.col("seen").bitwiseAND(F.col("names")) == F.col("names"))))
    whole_texts = find_license_texts(parsed, licenses.select("label", words(F.col("text")).alias("words")))
    told = ["id", "text_hash", "exact", "label", "start", "share"]
    together = spans.select(*told, F.lit(None).cast("int").alias("end")).unionByName(
        whole_texts.withColumn("exact", F.lit(False)).select(*told, "end"))
    so_far = Window.partitionBy("id", "text_hash").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, 0)
    exact = F.col("exact")
    spans = (together.withColumn("covered", F.coalesce(F.max("end").over(so_far) > F.col("start"), F.lit(False)))
             .filter(exact | F.col("end").isNotNull() | ~F.col("covered")))
    found = spans.groupBy("id", "text_hash").agg(
        F.count_if(exact).alias("n_places"), F.min(F.when(exact, F.col("start"))).alias("first_word"),
        F.max(F.when(exact, F.col("start"))).alias("last_word"),
        F.sort_array(F.collect_set(F.when(exact, F.col("label")))).alias("phrase_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"), F.max("share").alias("score"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("row"), F.col(id_col).alias("own_id"),
                       F.xxhash64(text_col).alias("own_hash"), F.size(words(F.col(text_col))).cast("long").alias("n_words"))
    nothing = F.array().cast("array<string>")
    return (rows.join(found, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left")
            .select("row", "n_words", F.coalesce("n_places", F.lit(0)).cast("long").alias("n_places"),
                    F.col("first_word").cast("long"), F.col("last_word").cast("long"),
                    F.coalesce("phrase_labels", nothing).alias("phrase_labels"),
                    F.coalesce("labels", nothing).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))
