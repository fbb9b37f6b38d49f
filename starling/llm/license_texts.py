"""Whole license texts in documents, found by diagonal voting and told from similar licenses.

Every four consecutive words of a document are hashed and joined with the same hashes of the license
texts. A match at word ``i`` of the document and word ``j`` of a license votes for the diagonal ``i - j``.
Diagonals with several votes are merged where they lie near to each other, as they do when names are filled
in or sentences left out. A merged span is then checked against the license: it counts when it holds enough
of the license's runs, each counted once. Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words that are matched together.
RUN = 4
#: Runs that a diagonal needs to count, so that phrases common to many texts do not join others.
MIN_VOTES = 4
#: Words between two diagonals of one span, at most.
DRIFT = 64
#: Share of a license's runs that a span holds, at least.
MIN_SHARE = 0.7

#: Runs of all license texts together that are sent to every task, at most (about 20 MB); more are joined by a shuffle.
MAX_SENT = 200_000

#: Texts that are looked for by default: label and text.
TEXTS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
}


def _runs(words: str) -> Column:
    """``at, run`` of every ``RUN`` consecutive words."""
    following = ", ".join(f"get({words}, i + {k})" for k in range(1, RUN))
    return F.expr(f"transform(slice({words}, 1, greatest(0, size({words}) - {RUN - 1})), "
                  f"(w, i) -> struct(i AS at, xxhash64(w, {following}) AS run))")


def find_license_texts(parsed: DataFrame, licenses: DataFrame) -> DataFrame:
    """``id, text_hash, label, start, end, share``: the license texts in documents.

    ``parsed`` has ``id``, ``text_hash`` and ``words``, and ``licenses`` has ``label`` and ``words``, texts of
    any length. ``start`` and ``end`` are the first diagonal and the word after the last one's license text.
    Where several licenses fit the same words, the one with the largest share is told, then the longest.
    A license of fewer than ``RUN`` words is never found.
    """
    licenses = licenses.withColumns({"size": F.size("words") - (RUN - 1), "license": F.xxhash64("label", "words")})
    pattern = licenses.select("license", "label", "size", F.inline(_runs("words"))).withColumnRenamed("at", "place")
    if (licenses.agg(F.sum(F.greatest("size", F.lit(0)))).first()[0] or 0) <= MAX_SENT:
        pattern = F.broadcast(pattern)
    place = ["id", "text_hash", "license", "label", "size"]
    votes = (parsed.select("id", "text_hash", F.inline(_runs("words"))).join(pattern, "run")
             .select(*place, "place", (F.col("at") - F.col("place")).alias("diagonal")))
    by_diagonal = Window.partitionBy(*place).orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > DRIFT).cast("int"), F.lit(1))
    # A diagonal's places are at most as many as the license has words.
    spans = (votes.groupBy(*place, "diagonal").agg(F.collect_set("place").alias("places"))
             .filter(F.size("places") >= F.least(F.lit(MIN_VOTES), "size"))
             .withColumn("apart", apart).withColumn("span", F.sum("apart").over(by_diagonal))
             .select(*place, "span", "diagonal", F.explode("places").alias("place"))
             .groupBy(*place, "span").agg(F.min(F.col("diagonal") + F.col("place")).alias("start"),
                                          (F.max(F.col("diagonal") + F.col("place")) + RUN).alias("end"),
                                          (F.count_distinct("place") / F.first("size")).alias("share"))
             .filter(F.col("share") >= MIN_SHARE))
    in_order = Window.partitionBy("id", "text_hash").orderBy("start", F.desc("end"), "license")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    best = F.max_by(F.struct("label", "start", "end", "share"), F.struct("share", "size", "label"))
    return (spans.withColumn("fresh", F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1)))
            .withColumn("region", F.sum("fresh").over(in_order))
            .groupBy("id", "text_hash", "region").agg(best.alias("best")).select("id", "text_hash", "best.*"))
