"""Approximate-answer jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import graph, sketches
from starling.sources import tables


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_raters(tables.ratings(spark, tables_dir, "user_id", "movie_id", "rating"))


def approx_popular_movies(spark: SparkSession, tables_dir: str, k: int = 10, epsilon: float = 0.001) -> DataFrame:
    return sketches.approx_popular_movies(tables.ratings(spark, tables_dir, "movie_id", "rating"), k, epsilon)


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_rating_quantiles(tables.ratings(spark, tables_dir, "movie_id", "rating"))


def approx_customer_spend_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_customer_spend_quantiles(
        tables.orders(spark, tables_dir, "customer_id", "item_id", "amount"))


def approx_reach_all_characters(spark: SparkSession, tables_dir: str, k: int = 2) -> DataFrame:
    adjacency = tables.adjacency(spark, tables_dir)
    return graph.approx_reach(graph.to_edges(adjacency), adjacency.select("node_id"), k)
