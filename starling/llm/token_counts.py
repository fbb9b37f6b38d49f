"""How many tokens texts have, by a Viterbi pass that keeps a score and a count but no split."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from starling.llm import subwords
from starling.llm.tables import annotate

_COUNTS: dict[int, subwords.Remembered] = {}


def count_tokens(docs: DataFrame, model_path: str, carry: list[str], text_col: str = "text") -> DataFrame:
    """One row per document: ``row`` (the ``carry`` columns) and ``n_tokens``.

    ``model_path`` is a file that the driver can read. Null and empty texts have no tokens.
    """
    model = docs.sparkSession.sparkContext.broadcast(subwords.read_model(model_path))

    def compute(texts: pa.Array) -> list[pa.Array]:
        vocabulary = subwords.opened(model.value)
        if id(vocabulary) not in _COUNTS:
            _COUNTS.clear()
            _COUNTS[id(vocabulary)] = subwords.Remembered(vocabulary.count)
        count = _COUNTS[id(vocabulary)].__getitem__
        return [pa.array([sum(map(count, vocabulary.split(text.as_py()))) for text in texts], pa.int64())]

    return annotate(docs, text_col, carry, "n_tokens long", compute)
