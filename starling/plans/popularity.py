"""Top-k popularity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starling.operators import genres, popularity
from starling.sources import tables


def popular_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies that have a title (untitled movies drop before ranking)."""
    return popularity.popular_movies(tables.ratings(spark, tables_dir, "movie_id", "rating"),
                                     tables.movie_lines(spark, tables_dir), k)


def popular_movies_lookup(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most-rated movies, ranked first and then given their one title (or failing)."""
    return popularity.popular_movies_lookup(tables.ratings(spark, tables_dir, "movie_id", "rating"),
                                            tables.movie_lines(spark, tables_dir), k)


def top_connected_characters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` named characters with the highest co-appearance degree."""
    return popularity.top_connected_characters(tables.adjacency(spark, tables_dir),
                                               tables.name_lines(spark, tables_dir), k)


def top_rated_movies_by_genre(spark: SparkSession, tables_dir: str, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """Each genre's ``k`` movies with the highest mean rating among those with enough ratings."""
    return genres.top_rated_movies_by_genre(tables.ratings(spark, tables_dir, "movie_id", "rating"),
                                            tables.movie_lines(spark, tables_dir), k, min_ratings)
