"""Log-bilinear language model: log probabilities of whole texts.

Words fall into ``CLASSES`` classes: each of the most frequent words is one, the others share one
by their last byte. A class is predicted from the classes of the two words before it: the score of
class w after (u, v) is the product of w's vector with the sum of the context vectors of u and v,
plus w's bias. Matrix products over all contexts give the normalising terms, so every probability
is exact. Within a shared class a word has its share of the class's tokens.

Word counts and the counts of class triples come from every training text and are added up by
Spark. The vectors are trained on the triples in parts, with noise-contrastive estimation, and the
parts' models are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import annotate, stored, summarise
from starling.llm.words import SPACE_SEPARATED, utf8, word_bounds, word_hashes

CLASSES = 256
SHARED_CLASSES = 32
DIMENSIONS = 24
#: Most frequent words, whose counts every task holds (4 MB); counts of the others are joined.
HELD_WORDS = 1 << 18
PARTS = 8
EPOCHS = 4
LEAST_STEPS = 1000
BATCH = 1024
NOISE = 64
LEARNING_RATES = (0.1, 0.03)  # one for each round of training and averaging
END = 0  # the class of the token that ends a text, and stands before its first word


@dataclass(frozen=True)
class Words:
    """Counts of the training tokens. ``counts`` has a row for each distinct word: word, tail, n."""
    counts: DataFrame
    texts: int
    tokens: int  # with one end for each text
    distinct: int
    held: np.ndarray  # hashes, ascending
    held_counts: np.ndarray
    held_class: np.ndarray  # 0 for words that share a class
    shared_tokens: np.ndarray  # of each shared class
    shared_distinct: np.ndarray


@dataclass(frozen=True)
class Vectors:
    before: np.ndarray  # context vectors by place (last word, the one before it), class
    target: np.ndarray
    bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each class after each last and last but one class, and the logarithm of the
        sum over all classes for each pair of them."""
        last, earlier = self.before[0] @ self.target.T + self.bias, self.before[1] @ self.target.T
        norm = np.empty((CLASSES, CLASSES))
        for u in range(CLASSES):
            scores = last + earlier[u]
            top = scores.max(axis=1)
            norm[u] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
        return last, earlier, norm


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and last bytes of a column, and the offsets of its rows in them."""
    data, offsets = utf8(texts)
    starts, ends = word_bounds(data, offsets, SPACE_SEPARATED)
    return word_hashes(data, starts, ends), data[ends - 1] if len(ends) else data, np.searchsorted(starts, offsets)


def count_words(texts: DataFrame, text_col: str = "text") -> Words:
    """Count every word of ``texts``; null texts are empty."""
    def count(column: pa.Array) -> pa.RecordBatch:
        words, tails, _ = _tokens(column)
        words, first, counts = np.unique(words, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(tails[first].astype(np.int64)),
                                           pa.array(counts)], ["word", "tail", "n"])

    counts = stored(summarise(texts, text_col, "word long, tail long, n long", count)
                    .groupBy("word").agg(F.min("tail").alias("tail"), F.sum("n").alias("n")), "word-counts")
    shared = F.pmod("tail", F.lit(SHARED_CLASSES)).cast("int").alias("shared")
    by_class = counts.groupBy(shared).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    held = counts.filter(F.col("n") >= _least_held(counts)).orderBy(F.desc("n"), "word").toArrow()
    words, tails, n = (held.column(c).to_numpy() for c in ("word", "tail", "n"))
    own = CLASSES - SHARED_CLASSES - 1
    tokens, distinct = np.zeros(SHARED_CLASSES, dtype=np.int64), np.zeros(SHARED_CLASSES, dtype=np.int64)
    for row in by_class:
        tokens[row["shared"]], distinct[row["shared"]] = row["n"], row["words"]
    n_texts = texts.count()
    totals = int(tokens.sum()) + n_texts, int(distinct.sum()) + (n_texts > 0)
    np.subtract.at(tokens, tails[:own] % SHARED_CLASSES, n[:own])
    np.subtract.at(distinct, tails[:own] % SHARED_CLASSES, 1)
    classes = np.zeros(len(words), dtype=np.int64)
    classes[:own] = np.arange(1, len(words[:own]) + 1)
    order = np.argsort(words.view(np.uint64))
    return Words(counts, n_texts, *totals, words.view(np.uint64)[order], n[order], classes[order], tokens, distinct)


def _least_held(counts: DataFrame) -> int:
    """The least count that no more than ``HELD_WORDS`` words reach."""
    words, least = 0, 1 << 62
    for row in counts.groupBy("n").agg(F.count(F.lit(1)).alias("words")).orderBy(F.desc("n")).collect():
        words += row["words"]
        if words > HELD_WORDS:
            break
        least = row["n"]
    return least


def _held(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of words among the held ones, and whether they are there."""
    if not len(words.held):
        return np.zeros(len(hashes), dtype=np.int64), np.zeros(len(hashes), dtype=bool)
    at = np.minimum(np.searchsorted(words.held, hashes), len(words.held) - 1)
    return at, words.held[at] == hashes


def _with_ends(values: np.ndarray, offsets: np.ndarray, end: float) -> np.ndarray:
    """``values`` of all words with ``end`` added after each text's."""
    return np.insert(values, offsets[1:], end)


def _classes(words: Words, at: np.ndarray, held: np.ndarray, tails: np.ndarray) -> np.ndarray:
    own = words.held_class[at] * held if len(words.held) else np.zeros(len(at), dtype=np.int64)
    return np.where(own > 0, own, CLASSES - SHARED_CLASSES + tails.astype(np.int64) % SHARED_CLASSES)


def _contexts(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Classes of the last word and the one before it, at every token; ``END`` before a text."""
    last = np.concatenate(([END], classes[:-1]))
    return last, np.where(last == END, END, np.concatenate(([END], last[:-1])))


def _without_frame(words: Words) -> Words:
    """What tasks need of the counts."""
    return Words(None, *(getattr(words, f) for f in list(Words.__dataclass_fields__)[1:]))


def train(texts: DataFrame, words: Words, text_col: str = "text") -> Vectors:
    """Vectors learned from the class triples of all ``texts``."""
    shared = texts.sparkSession.sparkContext.broadcast(_without_frame(words))

    def count(column: pa.Array) -> pa.RecordBatch:
        hashes, tails, offsets = _tokens(column)
        classes = _with_ends(_classes(shared.value, *_held(shared.value, hashes), tails), offsets, END)
        last, earlier = _contexts(classes)
        codes, counts = np.unique((earlier * CLASSES + last) * CLASSES + classes, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    triples = stored(summarise(texts, text_col, "code long, n long", count)
                     .groupBy("code").agg(F.sum("n").alias("n")), "class-triples")
    by_class = np.full(CLASSES, 0.5)
    for row in triples.groupBy(F.pmod("code", F.lit(CLASSES)).cast("int").alias("w")).agg(F.sum("n").alias("n")).collect():
        by_class[row["w"]] += row["n"]
    noise = by_class / by_class.sum()
    rng = np.random.default_rng(5)
    vectors = Vectors(*(rng.normal(0, 0.1, (*shape, DIMENSIONS)) for shape in ((2, CLASSES), (CLASSES,))), np.log(noise))
    for rate in LEARNING_RATES:
        vectors = _average(triples, vectors, noise, rate)
    return vectors


def _average(triples: DataFrame, vectors: Vectors, noise: np.ndarray, rate: float) -> Vectors:
    """The mean of the models that ``PARTS`` tasks make of ``vectors``, each from its share of triples."""
    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:  # at most CLASSES^3 triples, however many texts there are
            codes, counts = (np.concatenate(x) for x in zip(*parts))
            fitted = _fit(vectors, codes, counts, noise, rate)
            flat = np.concatenate([x.ravel() for x in (fitted.before, fitted.target, fitted.bias)])
            yield pa.RecordBatch.from_pydict({"weight": [float(counts.sum())], "vectors": [flat.tobytes()]})

    # Frequent triples are shared out among all parts, so that each part has the shape of the whole.
    copies = F.when(F.col("n") >= 8 * PARTS, PARTS).otherwise(1)
    dealt = triples.select("code", F.explode(F.array_repeat(F.col("n") / copies, copies)).alias("n"))
    rows = dealt.repartition(PARTS).mapInArrow(fit, "weight double, vectors binary").collect()
    if not rows:
        return vectors
    mean = np.average([np.frombuffer(r["vectors"]) for r in rows], axis=0, weights=[r["weight"] for r in rows])
    cut = [vectors.before.size, vectors.before.size + vectors.target.size]
    before, target, bias = np.split(mean, cut)
    return Vectors(before.reshape(vectors.before.shape), target.reshape(vectors.target.shape), bias)


def _fit(start: Vectors, codes: np.ndarray, counts: np.ndarray, noise: np.ndarray, rate: float) -> Vectors:
    """Noise-contrastive estimation: tell real next classes from ones drawn from ``noise``.

    Triples are drawn by their counts. All examples of a batch share its noise classes.
    """
    rng = np.random.default_rng(9)
    before, target, bias = start.before.copy(), start.target.copy(), start.bias.copy()
    squares = [np.full_like(x, 1e-6) for x in (before, target, bias)]
    upto, log_noise = np.cumsum(counts), np.log(NOISE * noise)

    def added(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        cells = rows[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
        return np.bincount(cells.ravel(), values.ravel(), CLASSES * DIMENSIONS).reshape(CLASSES, DIMENSIONS)

    for _ in range(max(LEAST_STEPS, math.ceil(EPOCHS * len(codes) / BATCH))):
        drawn = codes[np.minimum(np.searchsorted(upto, rng.random(BATCH) * upto[-1], side="right"), len(codes) - 1)]
        earlier, last, real = drawn // CLASSES**2, drawn // CLASSES % CLASSES, drawn % CLASSES
        false = rng.choice(CLASSES, NOISE, p=noise)
        context = before[0][last] + before[1][earlier]
        real_score = (context * target[real]).sum(axis=1) + bias[real] - log_noise[real]
        false_score = context @ target[false].T + bias[false] - log_noise[false]
        up = 1 / (1 + np.exp(np.clip(real_score, -30, 30)))
        down = -1 / (1 + np.exp(-np.clip(false_score, -30, 30)))
        to_context = up[:, None] * target[real] + down @ target[false]
        to_target = added(real, up[:, None] * context)
        np.add.at(to_target, false, down.T @ context)
        to_bias = np.bincount(real, up, CLASSES)
        np.add.at(to_bias, false, down.sum(axis=0))
        to_before = np.stack([added(last, to_context), added(earlier, to_context)])
        for values, gradient, square in zip((before, target, bias), (to_before, to_target, to_bias), squares):
            gradient = gradient / BATCH
            square += gradient**2
            values += rate * gradient / np.sqrt(square)
    return Vectors(before, target, bias)


def score(docs: DataFrame, words: Words, vectors: Vectors, carry: list[str], text_col: str = "text") -> DataFrame:
    """One row per document: ``row`` (the ``carry`` columns), ``n_tokens`` (its words and one end),
    ``n_known`` (those that the training texts have), ``base_score`` (log10 probability by word
    counts alone, each raised by a half) and ``score`` (log10 probability by the model).

    Null texts count as empty. Without training texts all words are unknown.
    """
    shared = docs.sparkSession.sparkContext.broadcast((_without_frame(words), vectors.tables()))
    unknown = math.log10(0.5)

    def compute(column: pa.Array) -> list[pa.Array]:
        known, (after_last, after_earlier, norm) = shared.value
        hashes, tails, offsets = _tokens(column)
        at, held = _held(known, hashes)
        classes = _classes(known, at, held, tails)
        counts = known.held_counts[at] * held if len(known.held) else np.zeros(len(hashes))
        weight = np.log10(counts + 0.5)
        shared_class = classes - (CLASSES - SHARED_CLASSES)
        share = np.log10(known.shared_tokens + 0.5 * (known.shared_distinct + 1))
        inside = np.where(shared_class >= 0, weight - share[np.maximum(shared_class, 0)], 0)
        tokens = _with_ends(classes, offsets, END)
        last, earlier = _contexts(tokens)
        predicted = (after_last[last, tokens] + after_earlier[earlier, tokens] - norm[earlier, last]) / math.log(10)
        starts = offsets[:-1] + np.arange(len(column))
        sums = [np.add.reduceat(x, starts) if len(column) else np.zeros(0) for x in (
            _with_ends(held.astype(np.int64), offsets, known.texts > 0),
            _with_ends(weight, offsets, math.log10(known.texts + 0.5)), predicted + _with_ends(inside, offsets, 0))]
        n_tokens = np.diff(offsets) + 1
        sums[1] = sums[1] - n_tokens * math.log10(known.tokens + 0.5 * (known.distinct + 1))
        others = np.concatenate(([0], np.cumsum(~held)))[offsets]
        return [pa.array(n_tokens), *map(pa.array, sums),
                pa.ListArray.from_arrays(pa.array(others, pa.int32()), pa.array(hashes[~held].view(np.int64)))]

    texts = stored(annotate(docs, text_col, carry, "n_tokens long, n_known long, base_score double, score double, "
                            "others array<long>", compute).withColumn("tag", F.monotonically_increasing_id()), "text-scores")
    # Words outside the held ones were scored as unknown; those that have a count are made up for.
    gain = F.log10(F.col("n") + 0.5) - unknown
    found = (texts.select("tag", F.explode("others").alias("word")).join(words.counts, "word")
             .groupBy("tag").agg(F.sum(gain).alias("gain"), F.count(F.lit(1)).alias("known")))
    more = F.coalesce("gain", F.lit(0.0))
    return texts.join(found, "tag", "left").select(
        "row", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"), (F.col("score") + more).alias("score"))
