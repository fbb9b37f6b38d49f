"""Encoding texts into subword ids with their N best segmentations, and decoding ids into text."""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm import subwords
from starling.llm.tables import annotate

N_BEST = 3
_STATE: dict[int, tuple[subwords.Remembered, subwords.Remembered]] = {}

FIELDS = ("ids array<int>, score double, alternatives array<struct<score: double, "
          "changes: array<struct<start: int, length: int, ids: array<int>>>>>, round_trip boolean")
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("changes", pa.list_(pa.struct([
    ("start", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def _units(vocabulary: subwords.Vocabulary, n: int) -> tuple[subwords.Remembered, subwords.Remembered]:
    """For a unit its best ids packed as 32-bit integers, their number and text, its score and how
    much the second best split loses; and its ``n`` best splits, which few units need."""
    def solve(unit: str) -> tuple[bytes, int, float, float, bytes]:
        ids, score, loss = vocabulary.best(unit)
        return array("i", ids).tobytes(), len(ids), score, loss, b"".join([vocabulary.text[i] for i in ids])

    if id(vocabulary) not in _STATE:
        _STATE.clear()
        _STATE[id(vocabulary)] = (subwords.Remembered(solve), subwords.Remembered(lambda u: vocabulary.n_best(u, n), 10_000))
    return _STATE[id(vocabulary)]


def _combined(choices: list[list[float]], n: int) -> list[tuple[float, tuple[int, ...]]]:
    """The ``n`` least sums of one loss from each of the ascending lists ``choices``, with the picks."""
    sums: list[tuple[float, tuple[int, ...]]] = [(0.0, ())]
    for losses in choices:
        sums = heapq.nsmallest(n, ((total + loss, (*picks, i)) for total, picks in sums for i, loss in enumerate(losses)))
    return sums


def encode(docs: DataFrame, model_path: str, carry: list[str], text_col: str = "text", n_best: int = N_BEST) -> DataFrame:
    """One row per document: ``row`` (the ``carry`` columns), ``ids`` and ``score`` of the best
    segmentation of the whole text, ``alternatives`` and ``round_trip``.

    ``alternatives`` holds the next best ``n_best - 1`` segmentations (fewer if there are no more),
    each as its score and its changes: ``length`` pieces of the best one, from ``start``, give way to
    ``ids``. ``round_trip`` tells whether decoding the ids gives the text back; it is false only for
    texts that hold the mark that pieces use for a space. Null and empty texts have no pieces.
    """
    model = docs.sparkSession.sparkContext.broadcast(subwords.read_model(model_path))

    def alternatives(units: list[str], counts: tuple[int, ...], losses: tuple[float, ...], total: float,
                     deeper: subwords.Remembered) -> list[dict]:
        # The n best texts differ from the best one in units of the n - 1 least losses only.
        near = np.argsort(np.array(losses), kind="stable")[:n_best - 1].tolist()
        near = sorted(i for i in near if losses[i] < float("inf"))
        options = [deeper[units[i]] for i in near]
        starts = np.concatenate(([0], np.cumsum(counts)))
        return [{"score": total - loss, "changes": [
                    {"start": int(starts[i]), "length": counts[i], "ids": options[k][pick][1]}
                    for k, (i, pick) in enumerate(zip(near, picks)) if pick]}
                for loss, picks in _combined([[o[0][0] - score for score, _ in o] for o in options], n_best)[1:]]

    def compute(texts: pa.Array) -> list[pa.Array]:
        vocabulary = subwords.opened(model.value)
        first, deeper = _units(vocabulary, n_best)
        packed, ends, scores, others, same = [], [0], [], [], []
        for text in texts.to_pylist():
            units = vocabulary.split(text)
            ids, counts, own, losses, spelled = zip(*map(first.__getitem__, units)) if units else [()] * 5
            packed.append(b"".join(ids))
            ends.append(ends[-1] + len(packed[-1]) // 4)
            scores.append(sum(own))
            others.append(alternatives(units, counts, losses, scores[-1], deeper) if units and n_best > 1 else [])
            same.append(b"".join(spelled).removeprefix(b" ") == (text or "").encode())
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
        return [ids, pa.array(scores, pa.float64()), pa.array(others, _ALTERNATIVES), pa.array(same)]

    return annotate(docs, text_col, carry, FIELDS, compute)


def decode(encoded: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with the text that ``ids_col`` spells, in ``decoded``; null ids give an empty text.

    A column called ``decoded`` is replaced.
    """
    model = encoded.sparkSession.sparkContext.broadcast(subwords.read_model(model_path))
    kept = [c for c in encoded.columns if c != "decoded"]

    @F.pandas_udf("string")
    def text(ids):
        vocabulary = subwords.opened(model.value)
        return ids.map(lambda row: "" if row is None else vocabulary.decode(row))

    return encoded.select(*[F.col(f"`{c}`") for c in kept], text(F.col(ids_col)).alias("decoded"))
