"""Approximate answers stay within their stated error bounds on the shared tables."""

import bisect

import pytest
from pyspark.sql import functions as F

from starling.operators import sketches, summaries
from starling.operators.cleaning import valid_ratings
from tests.helpers import rows


@pytest.fixture(scope="module")
def ratings(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/movie_ratings.parquet")


def test_distinct_raters_within_five_percent(ratings):
    est = dict(rows(sketches.approx_distinct_raters(ratings)))
    exact = dict(rows(valid_ratings(ratings).groupBy("movie_id").agg(F.count_distinct("user_id"))))
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_popular_movies_bounds(ratings):
    epsilon, k = 0.001, 10
    got = rows(sketches.approx_popular_movies(ratings, k, epsilon))
    counts = dict(rows(summaries.movie_rating_counts(ratings)))
    n = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[k - 1]
    assert [r[0] for r in got] == list(range(1, k + 1)) and len({r[1] for r in got}) == k
    assert all(abs(est - counts[m]) <= epsilon * n and counts[m] >= kth - 2 * epsilon * n for _, m, est in got)


def test_popular_movies_tiny_budget(ratings):
    epsilon, k = 0.05, 5
    got = rows(sketches.approx_popular_movies(ratings, k, epsilon))
    counts = dict(rows(summaries.movie_rating_counts(ratings)))
    n = sum(counts.values())
    assert all(abs(est - counts[m]) <= epsilon * n for _, m, est in got)


def test_rating_quantile_ranks(ratings):
    est = {r.movie_id: (r.p50, r.p90) for r in sketches.approx_rating_quantiles(ratings).collect()}
    values = {}
    for r in valid_ratings(ratings).select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    assert est.keys() == values.keys()
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, v in zip((0.5, 0.9), est[m]):
            lo, hi = bisect.bisect_left(vs, v) + 1, bisect.bisect_right(vs, v)
            assert lo <= hi and (abs(lo - q * n) <= 0.01 * n + 1 or abs(hi - q * n) <= 0.01 * n + 1
                                 or lo <= q * n <= hi)


def test_spend_quantiles(spark, data_root):
    orders = spark.read.parquet(f"{data_root}/sf0.01/customer_orders.parquet")
    got = sketches.approx_customer_spend_quantiles(orders).first()
    totals = sorted(r.total for r in summaries.customer_totals(orders).collect())
    c = len(totals)
    assert got.customers == c
    for q, v in zip((0.5, 0.9, 0.99), (got.p50, got.p90, got.p99)):
        lo, hi = bisect.bisect_left(totals, v) + 1, bisect.bisect_right(totals, v)
        assert lo <= hi and min(abs(r - q * c) for r in (lo, hi)) <= 0.001 * c + 1 or lo <= q * c <= hi
