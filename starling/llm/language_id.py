"""Language identification by rank order.

A language's profile is the list of its most frequent n-grams (one to three bytes of lower-cased
letters, words set apart by a space), learned from labelled documents. A document gets the
language whose profile has the least out-of-place distance to the document's own list: the sum,
over the document's n-grams, of how far apart their ranks are, and the most possible where the
profile lacks the n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.llm.tables import annotate
from starling.llm.words import LOWER, utf8

PROFILE_SIZE = 400
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = LOWER[
    [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]]


def ngram_counts(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the one- to three-byte n-grams of a UTF-8 text."""
    letters = np.concatenate(([0x20], _LETTERS[text], [0x20])).astype(np.uint32)
    letters = letters[np.concatenate(([True], (letters[1:] != 0x20) | (letters[:-1] != 0x20)))]
    pairs = letters[:-1] << 8 | letters[1:]
    codes = np.concatenate((letters[letters != 0x20], pairs, pairs[:-1] << 8 | letters[2:]))
    return np.unique(codes, return_counts=True)


def _ranked(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes, first the most frequent; ties go by code."""
    return codes[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                   size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of every language, over all rows with text and language.

    Only these short lists come to the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(0))
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                rows, at = np.flatnonzero(langs == lang), 0
                while at < len(rows):  # about four megabytes of text at a time
                    to = max(at + 1, int(np.searchsorted(np.cumsum(np.diff(offsets)[rows[at:]]), 4 << 20)) + at)
                    text = b" ".join(data[offsets[i]:offsets[i + 1]].tobytes() for i in rows[at:to])
                    codes, counts = ngram_counts(np.frombuffer(text, dtype=np.uint8))
                    yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(codes), pa.string()),
                                                      "code": codes.astype(np.int32), "n": counts})
                    at = to

    rows = labelled.select(text_col, lang_col).dropna()
    counts = (rows.mapInArrow(count, "lang string, code int, n long")
              .groupBy("lang", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["code"])
    return profiles


def identify(docs: DataFrame, profiles: dict[str, list[int]], carry: list[str], text_col: str = "text") -> DataFrame:
    """One row per document: ``row`` (the ``carry`` columns), ``lang_pred`` and ``score``.

    ``lang_pred`` is the nearest profile's language (the first by name of equally near ones), or
    ``und`` for a text that is null or has no letter, and for every text if no profile was
    learned. ``score`` is 1 for a list equal to the profile and 0 for one that shares nothing.
    """
    langs = sorted(profiles)
    codes = np.unique(np.concatenate([np.array(profiles[x], dtype=np.uint32) for x in langs])) if langs else None
    size = max(map(len, profiles.values()), default=0)
    places = np.full((len(langs), len(codes) + 1 if langs else 1), 1 << 20, dtype=np.int64)
    for i, lang in enumerate(langs):
        places[i, np.searchsorted(codes, profiles[lang])] = np.arange(len(profiles[lang]))

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = utf8(texts)
        found, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
        for i, text in enumerate(texts):
            if not langs or not text.is_valid or not _LETTER.search(text.as_py()):
                continue
            own = _ranked(*ngram_counts(data[offsets[i]:offsets[i + 1]]), size)
            at = np.searchsorted(codes, own)
            at[codes[np.minimum(at, len(codes) - 1)] != own] = len(codes)
            distance = np.minimum(np.abs(places[:, at] - np.arange(len(own))), size).sum(axis=1)
            best = int(np.argmin(distance))
            found[i], scores[i] = langs[best], 1 - distance[best] / (size * len(own))
        return [pa.array(found, pa.string()), pa.array(scores)]

    return annotate(docs, text_col, carry, "lang_pred string, score double", compute)
