"""Benchmark decontamination: find passages of test items in the documents.

The items' windows of consecutive words go into one Aho-Corasick automaton. Each document is
normalised byte by byte (A-Z lower-cased, separators to spaces), scanned once, and every match is
mapped back to character offsets of the original text.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import annotate
from starling.llm.words import ALPHANUMERIC, LOWER, utf8, word_bounds

WINDOW_WORDS = 10
#: The items are held in memory by every task, so their texts may not exceed this many characters.
MAX_ITEM_CHARS = 200_000_000
_NORMAL = np.where(ALPHANUMERIC, LOWER, 0x20).astype(np.uint8)


def item_windows(items: list[tuple[object, str | None]], words: int) -> dict[str, list[str]]:
    """For each run of ``words`` normalised words the ids of the items that hold it.

    An item with fewer words is one run; one without words, or with a null text, has none. Null ids
    count as empty. The runs are Latin-1 readings of UTF-8 bytes, as the scan uses them.
    """
    windows: dict[str, set[str]] = {}
    for item_id, text in items:
        parts = bytes(_NORMAL[np.frombuffer((text or "").encode(), dtype=np.uint8)]).decode("latin-1").split(" ")
        parts = [p for p in parts if p]
        for i in range(max(1, len(parts) - words + 1) if parts else 0):
            windows.setdefault(" ".join(parts[i:i + words]), set()).add("" if item_id is None else str(item_id))
    return {run: sorted(ids) for run, ids in windows.items()}


def _matcher(windows: dict[str, list[str]]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for run, ids in windows.items():
        automaton.add_word(f" {run} ", (run.count(" ") + 1, ids))
    automaton.make_automaton()
    return automaton


def _character_spans(text: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> list[dict[str, int]]:
    """Byte ranges of a UTF-8 text as character ranges."""
    before = np.concatenate(([0], np.cumsum((text & 0xC0) != 0x80)))
    return [{"start": int(before[b]), "end": int(before[e])} for b, e in zip(begins, ends)]


def find_passages(docs: DataFrame, items: DataFrame, carry: list[str], text_col: str = "text",
                  words: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: ``row`` (the ``carry`` columns), ``n_words``, ``n_hit`` (words inside
    any match), ``items`` (ids of the items that occur, sorted as strings) and ``spans`` (character
    ranges of the matched words in the original text, touching matches joined).

    ``items`` has an id and a text column, in that order. Null and empty documents have no words;
    without items nothing matches. Repeated items count once.
    """
    id_col, item_text = items.columns[:2]
    items = items.select(F.col(id_col), F.col(item_text))
    size = items.select(F.sum(F.length(item_text))).first()[0] or 0
    if size > MAX_ITEM_CHARS:
        raise ValueError(f"the items have {size} characters; scan them in parts of at most {MAX_ITEM_CHARS}")
    windows = item_windows([tuple(r) for r in items.collect()], words)
    shared = docs.sparkSession.sparkContext.broadcast(_matcher(windows)) if windows else None

    def compute(texts: pa.Array) -> list[pa.Array]:
        data, offsets = utf8(texts)
        starts, ends = word_bounds(data, offsets, ALPHANUMERIC)
        first = np.searchsorted(starts, offsets)
        normal = _NORMAL[data].tobytes()
        hit, ids, spans = np.zeros(len(texts), dtype=np.int64), [[]] * len(texts), [[]] * len(texts)
        for i in range(len(texts) if shared else 0):
            text = f" {b' '.join(normal[offsets[i]:offsets[i + 1]].split()).decode('latin-1')} "
            found = list(shared.value.iter(text))
            if not found:
                continue
            spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), dtype=np.uint8) == 0x20)
            last = np.searchsorted(spaces, [end for end, _ in found])  # one past the last word
            edges = np.zeros(len(spaces) + 1, dtype=np.int64)
            np.add.at(edges, last - [n for _, (n, _) in found], 1)
            np.add.at(edges, last, -1)
            inside = np.concatenate(([False], np.cumsum(edges) > 0, [False]))
            begin, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
            hit[i] = (end - begin).sum()
            ids[i] = sorted({x for _, (_, of) in found for x in of})
            spans[i] = _character_spans(data[offsets[i]:offsets[i + 1]], starts[first[i] + begin] - offsets[i],
                                        ends[first[i] + end - 1] - offsets[i])
        return [pa.array(np.diff(first)), pa.array(hit), pa.array(ids, pa.list_(pa.string())),
                pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))]

    return annotate(docs, text_col, carry, "n_words long, n_hit long, items array<string>, "
                    "spans array<struct<start: int, end: int>>", compute)


def drop_contaminated(docs: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents in which a passage of an item occurs."""
    return find_passages(docs, items, docs.columns, text_col).filter("n_hit = 0").select("row.*")
