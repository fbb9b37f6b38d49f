"""Title-bearing jobs against a plain Python reading of the same rows (lenient UTF-8 decoding)."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from starling.plans import popularity, quality, reports


def folders(data_root):
    return [f for f in (os.path.join(data_root, "odd"), os.path.join(data_root, "sf0.01")) if os.path.isdir(f)]


def py_catalog(tables_dir):
    entries = []
    for raw in pq.read_table(f"{tables_dir}/movie_lines.parquet").column("line").to_pylist():
        text = raw.decode("utf-8", errors="replace")
        parts = text.split("|")
        if parts[0].isascii() and parts[0].isdigit() and len(parts) >= 2:
            entries.append((int(parts[0]), parts[1]))
    return entries


def py_counts(tables_dir):
    t = pq.read_table(f"{tables_dir}/movie_ratings.parquet", columns=["movie_id", "rating"]).to_pylist()
    return Counter(r["movie_id"] for r in t
                   if r["movie_id"] is not None and r["rating"] is not None and not math.isnan(r["rating"]))


@pytest.fixture(params=["odd", "sf0.01"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    return path


def test_popular_movies(spark, tables_dir):
    counts = py_counts(tables_dir)
    candidates = [(m, t, counts[m]) for m, t in py_catalog(tables_dir) if counts.get(m)]
    expected = sorted(candidates, key=lambda c: (-c[2], c[0], c[1]))[:10]
    assert [tuple(r) for r in popularity.popular_movies(spark, tables_dir).collect()] == expected
    lines = [tuple(r) for r in reports.popular_movies_report(spark, tables_dir).orderBy("pos").collect()]
    assert lines == [(i + 1, f"{{movieId: {t}, rating: {n}}}") for i, (_, t, n) in enumerate(expected)]


def test_popular_lookup(spark, tables_dir):
    counts = py_counts(tables_dir)
    titles = defaultdict(set)
    for m, t in py_catalog(tables_dir):
        titles[m].add(t)
    top = sorted(counts.items(), key=lambda c: (-c[1], c[0]))[:10]
    job = popularity.popular_movies_lookup(spark, tables_dir)
    if all(len(titles.get(m, ())) == 1 for m, _ in top):
        assert [tuple(r) for r in job.collect()] == [(m, next(iter(titles[m])), n) for m, n in top]
    else:
        with pytest.raises(Exception):
            job.collect()


def test_untitled_rated(spark, tables_dir):
    titled = {m for m, _ in py_catalog(tables_dir)}
    expected = sorted((m, n) for m, n in py_counts(tables_dir).items() if m not in titled)
    assert sorted(tuple(r) for r in quality.untitled_rated_movies(spark, tables_dir).collect()) == expected
