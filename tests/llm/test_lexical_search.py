"""Ranked search on small made-up texts, compared with scoring every document for every item."""

import math
import random
from collections import Counter

from starling.llm import lexical_search
from tests.llm.brute_force import alphanumeric_words

SCHEMA = "doc_id long, text string"


def ranked(docs, items, k):
    """item_id -> [(rank, doc_id, score)], by a score for every pair."""
    counts = {i: Counter(alphanumeric_words(text)) for i, text in docs}
    n_docs = sum(1 for c in counts.values() if c)
    total = sum(sum(c.values()) for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in counts.items():
            m = 75 + 25 * sum(c.values()) * n_docs // total if total else 0
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                    * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in alphanumeric_words(text) if c[t])
            if s > 0:
                scores.append((-s, i))
        if scores:
            out[item] = [(r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return out


def found(spark, docs, items, **options):
    frame = spark.createDataFrame(docs, SCHEMA).selectExpr("doc_id", "text", "1 AS row", "2 AS n").repartition(3)
    got = {}
    for r in lexical_search.search(frame, spark.createDataFrame(items, "item_id long, text string"), **options).collect():
        got.setdefault(r.item_id, []).append((r["rank"], r.doc_id, r.score))
    return {item: sorted(rows) for item, rows in got.items()}


def test_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BUCKET_ROWS", 16)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.6)) % 400}" for _ in range(5000)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 80)))) for i in range(400)]
    docs += [(1000 + i, docs[i % 3][1].upper()) for i in range(40)]  # many equal scores
    docs += [(2000, None), (2001, ""), (2002, "--"), (2003, "É é ß w1-w2 " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=20))) for i in range(30)]
    items += [(50, docs[0][1] + " " + docs[1][1]), (51, None), (52, "nowhere"), (53, "w1 w1 é"), (54, "!")]
    expected = ranked(docs, items, 20)
    assert found(spark, docs, items) == expected
    assert found(spark, docs, items[:12], block_terms=40, k=3) == ranked(docs, items[:12], 3)


def test_repeated_items_and_empty_tables(spark):
    docs = [(1, "a b"), (2, "a c"), (3, "d")]
    assert found(spark, docs, [(7, "a"), (7, "a"), (8, "b"), (8, "c")]) == ranked(docs, [(7, "a"), (8, "b c")], 20)
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(docs, SCHEMA)
    assert lexical_search.search(none, some).count() == 0
    assert lexical_search.search(some, none).count() == 0
    assert lexical_search.search(none, none).columns == ["item_id", "rank", "doc_id", "score"]
