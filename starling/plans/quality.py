"""Data-quality jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import graph, quality
from starling.sources import tables


def rating_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rating_repeats(tables.ratings(spark, tables_dir, "user_id", "movie_id", "rating", "rated_at"))


def catalog_title_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.catalog_title_conflicts(tables.movie_lines(spark, tables_dir))


def untitled_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.untitled_rated_movies(tables.ratings(spark, tables_dir, "movie_id", "rating"),
                                         tables.movie_lines(spark, tables_dir))


def rejected_catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejected_catalog_lines(tables.movie_lines(spark, tables_dir))


def rejected_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.rejected_order_rows(tables.orders(spark, tables_dir, "customer_id", "item_id", "amount"))


def character_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.character_name_conflicts(tables.name_lines(spark, tables_dir))


def unnamed_characters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.unnamed_characters(tables.adjacency(spark, tables_dir), tables.name_lines(spark, tables_dir))
