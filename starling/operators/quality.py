"""Data-quality findings: repeats, conflicts, rejects and gaps in the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import parsing
from starling.operators.cleaning import catalog_entries, character_names, parsed_orders, valid_ratings


def rating_repeats(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, n_rows, n_values, first_at, last_at`` for users who rated a movie twice or more."""
    return (valid_ratings(ratings).groupBy("user_id", "movie_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("rating").alias("n_values"),
                 F.min("rated_at").alias("first_at"),
                 F.max("rated_at").alias("last_at"))
            .filter(F.col("n_rows") >= 2))


def catalog_title_conflicts(lines: DataFrame) -> DataFrame:
    """``movie_id, n_lines, n_titles`` for ids whose valid catalog lines carry different titles."""
    return (catalog_entries(lines).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("title").alias("n_titles"))
            .filter(F.col("n_titles") >= 2))


def untitled_rated_movies(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """``movie_id, n``: rated movies with no valid catalog line, with their valid rating counts."""
    counts = valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(catalog_entries(lines).select("movie_id"), "movie_id", "left_anti")


def rejected_catalog_lines(lines: DataFrame) -> DataFrame:
    """``line, reason``: raw catalog lines that do not parse (``bad_id`` or ``no_title``), repeats kept."""
    fields = parsing.catalog_fields("line")
    return (lines.select("line", fields["reason"].alias("reason"))
            .filter(F.col("reason").isNotNull()))


def rejected_order_rows(orders: DataFrame) -> DataFrame:
    """``customer_id, item_id, amount, reason`` for rows whose amount is missing or malformed."""
    parsed = parsed_orders(orders)
    return (parsed.filter(F.col("amount_value").isNull())
            .select("customer_id", "item_id", "amount",
                    parsing.amount_reason("amount", "amount_value").alias("reason")))


def character_name_conflicts(name_lines: DataFrame) -> DataFrame:
    """``node_id, n_lines, n_names`` for ids whose usable name lines carry different names."""
    return (character_names(name_lines).groupBy("node_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("name").alias("n_names"))
            .filter(F.col("n_names") >= 2))


def movie_titles(lines: DataFrame) -> DataFrame:
    """``movie_id, title, n_lines, conflict``: one row per id with a valid line; ``title`` is null
    and ``conflict`` true when the lines disagree."""
    return (catalog_entries(lines).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("title").alias("_n_titles"),
                 F.min("title").alias("_title"))
            .select("movie_id",
                    F.when(F.col("_n_titles") == 1, F.col("_title")).alias("title"),
                    "n_lines",
                    (F.col("_n_titles") >= 2).alias("conflict")))
