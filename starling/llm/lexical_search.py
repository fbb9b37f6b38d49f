"""Ranked lexical search: the documents that score highest for each item of a query set.

A document's score for an item is an inner product: the weights of the item's terms times the
document's impacts, which grow with a term's occurrences and saturate, the sooner the shorter the
document. The search for the largest products keeps the impact vectors of each task in buckets by
length (norm), longest first. A bucket is passed over when the Cauchy-Schwarz bound says that none
of its vectors can reach an item's present list. Inside a bucket only documents are looked at that
hold one of the item's heavier terms, since the bounds of the other coordinates alone stay below the
list. The few documents that are left are scored exactly, in 64-bit integers.

Vectors hold only the terms of the items, and each task searches its own: documents are not moved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starling.llm.tables import annotate, stored
from starling.llm.words import ALPHANUMERIC, documents_words

#: Items are searched for in blocks of about this many distinct terms each, which every task holds.
BLOCK_TERMS = 200_000
BUCKET_ROWS = 4096
#: Bounds are worked out in floating point; this margin keeps rounding from pruning a tie.
MARGIN = 1 - 1e-9


@dataclass
class Queries:
    """A block of items: for each, its terms as positions in ``terms``, and how often it has them."""

    ids: list
    terms: np.ndarray
    places: list[np.ndarray]
    repeats: list[np.ndarray]


def query_blocks(items: DataFrame, block_terms: int = BLOCK_TERMS) -> Iterator[Queries]:
    """The items (an id and a text column) in blocks of bounded size.

    Exact repeats of a row count once; other rows of one id are one item with the terms of all.
    """
    held: dict[object, np.ndarray] = {}
    size = 0
    id_col, text_col = items.columns[:2]
    for item, text in items.distinct().orderBy(id_col, text_col).toLocalIterator():
        if item not in held and size >= block_terms:
            yield _queries(held)
            held, size = {}, 0
        words, _ = documents_words(pa.array([text], pa.string()), ALPHANUMERIC)
        held[item] = np.concatenate((held.get(item, words[:0]), words))
        size += len(np.unique(words))
    if held:
        yield _queries(held)


def _queries(held: dict[object, np.ndarray]) -> Queries:
    terms = np.unique(np.concatenate(list(held.values())))
    counted = [np.unique(words, return_counts=True) for words in held.values()]
    return Queries(list(held), terms, [np.searchsorted(terms, t) for t, _ in counted], [n for _, n in counted])


def _term_counts(docs: DataFrame, terms: np.ndarray, id_col: str, text_col: str) -> DataFrame:
    """``row`` (the id), ``n`` (all terms of the text), ``places`` and ``counts`` of the wanted terms."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def compute(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        words, offsets = documents_words(texts, ALPHANUMERIC)
        place = np.searchsorted(known, words)
        held = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == words) if len(known) else place[:0]
        row = np.searchsorted(offsets, held, side="right") - 1
        pairs, counts = np.unique(row * len(known) + place[held], return_counts=True)
        ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(known)).astype(np.int32))
        return [pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(ends, pa.array((pairs % max(1, len(known))).astype(np.int32))),
                pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64)))]

    return annotate(docs, text_col, [id_col], "n long, places array<int>, counts array<long>", compute)


def _impacts(documents: int, terms: int) -> Column:
    """The impact of each count of a document: 10^9 tf div (1000 tf + 12 m), where m is 75 and a
    quarter of the document's length in hundredths of the mean length."""
    m = F.expr(f"75L + (25L * n * {documents}L) div {max(1, terms)}L")
    return F.transform("counts", lambda tf: F.call_function("div", tf * F.lit(10**9), tf * F.lit(1000) + m * F.lit(12)))


class _Search:
    """The best documents so far for every item of a block, in one task."""

    def __init__(self, queries: Queries, weights: np.ndarray, k: int):
        self.k, self.size = k, len(queries.terms)
        self.items = []
        for places, repeats in zip(queries.places, queries.repeats):
            q = weights[places] * repeats
            order = np.argsort(-q, kind="stable")
            self.items.append((places[order], q[order], math.sqrt(float((q.astype(float) ** 2).sum()))))
        self.best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in self.items]
        self.least = np.ones(len(self.items), dtype=np.int64)

    def add(self, ids: np.ndarray, starts: np.ndarray, places: np.ndarray, impacts: np.ndarray, longest: float) -> None:
        """Search a bucket: the documents' ids, and their vectors one after the other."""
        rows = np.repeat(np.arange(len(ids)), np.diff(starts))
        by_term = np.argsort(places, kind="stable")
        ends = np.searchsorted(places[by_term], np.arange(self.size + 1))
        rows_of, impacts_of = rows[by_term], impacts[by_term]
        most = np.zeros(self.size, dtype=np.int64)
        np.maximum.at(most, places, impacts)
        for at, (terms, q, norm) in enumerate(self.items):
            least = self.least[at]
            if norm * longest < least * MARGIN:
                continue
            bounds = (q * most[terms]).astype(float)
            rest = np.append(np.cumsum(bounds[::-1])[::-1], 0.0)  # the most that a term and all lighter ones can add
            focus = int(np.argmax(rest < least * MARGIN))
            if not focus:
                continue
            score = np.zeros(len(ids), dtype=np.int64)
            for term, weight in zip(terms[:focus], q[:focus]):
                part = slice(ends[term], ends[term + 1])
                score[rows_of[part]] += weight * impacts_of[part]
            left = np.flatnonzero((score > 0) & (score + rest[focus] >= least * MARGIN))
            for term, weight in zip(terms[focus:], q[focus:]) if len(left) else ():
                part = slice(ends[term], ends[term + 1])
                score[rows_of[part]] += weight * impacts_of[part]
            left = left[score[left] >= least]
            if len(left):
                self._keep(at, score[left], ids[left])

    def _keep(self, at: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate((self.best[at][0], scores)), np.concatenate((self.best[at][1], ids))
        order = np.lexsort((ids, -scores))[:self.k]
        self.best[at] = scores[order], ids[order]
        if len(order) == self.k:
            self.least[at] = scores[order[-1]]


def _best_of_tasks(vectors: DataFrame, queries: Queries, weights: np.ndarray, k: int) -> DataFrame:
    """``item, doc_id, score`` of the ``k`` best documents in each task for every item (by position)."""
    shared = vectors.sparkSession.sparkContext.broadcast((queries, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(*shared.value, k)
        for batch in batches:
            for begin in range(0, batch.num_rows, BUCKET_ROWS):
                part = batch.slice(begin, BUCKET_ROWS)
                starts = part.column("places").offsets.to_numpy()
                search.add(part.column("doc_id").to_numpy(), starts - starts[0],
                           part.column("places").flatten().to_numpy(), part.column("impacts").flatten().to_numpy(),
                           part.column("norm")[0].as_py())
        for at, (scores, ids) in enumerate(search.best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), at)), pa.array(ids), pa.array(scores)],
                                                 ["item", "doc_id", "score"])

    longest_first = vectors.sortWithinPartitions(F.desc("norm"))
    return longest_first.select("doc_id", "places", "impacts", "norm").mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: each item's ``k`` best documents with a score above 0.

    Terms are runs of letters, digits and characters outside ASCII, only A-Z lower-cased. With N
    documents that have terms and df that hold a term, its weight is floor(1000 ln((2N + 2) / (2df + 1))).
    Scores sum over the item's terms, repeats included; equal scores are ranked by id. ``items`` has an
    id and a text column, in that order. Null and empty texts have no terms. A document id that occurs
    in several rows is ranked once for each. No documents or no items give an empty result.
    """
    spark = docs.sparkSession
    item_type = items.schema[0].dataType
    schema = T.StructType([T.StructField("item", T.LongType()), T.StructField("item_id", item_type)])
    out = []
    for queries in query_blocks(items, block_terms):
        counted = stored(_term_counts(docs, queries.terms, id_col, text_col), "term-counts")
        documents, terms = counted.select(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        # One row for each term of the block.
        holding = np.zeros(len(queries.terms), dtype=np.int64)
        for place, df in counted.select(F.explode("places").alias("at")).groupBy("at").count().toLocalIterator():
            holding[place] = df
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()],
                           dtype=np.int64)
        vectors = (counted.filter(F.size("places") > 0)
                   .select(F.col(f"row.`{id_col}`").cast("long").alias("doc_id"), "places",
                           _impacts(documents, terms).alias("impacts"))
                   .withColumn("norm", F.sqrt(F.aggregate("impacts", F.lit(0.0), lambda s, x: s + x.cast("double") * x))))
        order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc("doc_id"))
        best = (_best_of_tasks(vectors, queries, weights, k).withColumn("rank", F.row_number().over(order))
                .filter(F.col("rank") <= k))
        names = spark.createDataFrame(list(enumerate(queries.ids)), schema)
        out.append(stored(best.join(names, "item").select("item_id", "rank", "doc_id", "score"), "search-results"))
    if not out:
        return spark.createDataFrame([], T.StructType([schema[1], *T.StructType.fromDDL(
            "rank int, doc_id long, score long").fields]))
    found = out[0]
    for block in out[1:]:
        found = found.unionByName(block)
    return found
