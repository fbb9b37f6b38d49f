"""Approximate answers with bounded error: distinct counts, heavy hitters and quantiles."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.operators.cleaning import valid_ratings
from starling.operators.summaries import customer_totals


def approx_distinct_raters(ratings: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """``movie_id, raters_estimate``: HyperLogLog estimate of distinct users per movie.

    The sketch is a partial aggregate, so a hot movie costs one sketch per task, not a set of its
    users. It starts as a short list and grows with its movie, up to 2^``lg_config_k`` registers; with 14
    the relative standard error is below 1%.
    """
    raters = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(lg_config_k)))
    return valid_ratings(ratings).groupBy("movie_id").agg(F.round(raters).cast("bigint").alias("raters_estimate"))


def approx_rating_quantiles(ratings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``movie_id, p50, p90``: Greenwald-Khanna quantile summaries per movie.

    Each returned value is one of the movie's ratings whose rank is within ``n / accuracy`` of the
    requested rank. Summaries merge map-side, so a hot movie is summarised in every task.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (valid_ratings(ratings).groupBy("movie_id").agg(q.alias("_q"))
            .select("movie_id", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def approx_customer_spend_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``customers, p50, p90, p99`` over exact customer totals (rank error at most C / accuracy)."""
    totals = customer_totals(orders)
    ranked = F.col("total").cast("double")
    found = totals.agg(F.percentile_approx(ranked, [0.5, 0.9, 0.99], accuracy)).first()[0] or [None] * 3
    # The summary works in doubles: take the least exact total behind each of its values.
    exact = [F.min(F.when(ranked == F.lit(value).cast("double"), F.col("total"))).cast("decimal(28,2)").alias(name)
             for value, name in zip(found, ("p50", "p90", "p99"))]
    return totals.agg(F.count(F.lit(1)).alias("customers"), *exact)


def _misra_gries(counters: int, k: int):
    """A per-partition Misra-Gries summary over batches of ids, keeping at most ``counters + k`` ids.

    Each batch is counted and merged into the summary; whenever more than ``counters`` ids are
    held, the (counters+1)-th largest count is subtracted from all and non-positive ids drop, except
    that the smallest of them stay with a count of 0 while fewer than ``k`` ids are left. Every
    kept estimate undercounts by at most rows / (counters + 1) of the partition, and an id missing
    from the summary has at most that many rows in it.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["movie_id"].value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                left = (summary - cut).clip(lower=0)
                summary = left[left > 0]
                if len(summary) < k:
                    summary = pd.concat([summary, left[left == 0].sort_index().head(k - len(summary))])
        yield pd.DataFrame({"movie_id": summary.index.astype("int64"), "n_estimate": summary.values.astype("int64")})
    return summarise


def approx_popular_movies(ratings: DataFrame, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    """``rank, movie_id, n_estimate``: the ``k`` most-rated movies from bounded-memory summaries.

    Every task keeps a Misra-Gries summary of ``ceil(1/epsilon)`` counters, so its memory does not
    grow with the data. The per-task summaries are summed by movie id: each estimate undercounts
    by at most ``epsilon · N`` in total, which bounds both the count error and how far a returned
    movie can be from the true top ``k``.
    """
    counters = int(math.ceil(1.0 / epsilon))
    ids = valid_ratings(ratings).select("movie_id")
    partial = ids.mapInPandas(_misra_gries(counters, k), "movie_id bigint, n_estimate bigint")
    merged = partial.groupBy("movie_id").agg(F.sum("n_estimate").alias("n_estimate"))
    top = merged.orderBy(F.desc("n_estimate"), F.asc("movie_id")).limit(k)
    w = Window.orderBy(F.desc("n_estimate"), F.asc("movie_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "movie_id",
                      F.col("n_estimate").cast("bigint").alias("n_estimate"))
