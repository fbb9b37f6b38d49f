"""The row-validity rules every analysis shares, applied to the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.functions import parsing


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that name a movie and carry a non-null, non-NaN rating (repeats kept)."""
    return ratings.filter(parsing.valid_rating("movie_id", "rating"))


def parsed_orders(orders: DataFrame, amount: str = "amount") -> DataFrame:
    """Order rows with ``amount_value``, the exact decimal amount, or null when missing or malformed."""
    return orders.withColumn("amount_value", parsing.exact_amount(amount))


def valid_orders(orders: DataFrame) -> DataFrame:
    """``customer_id, item_id, amount`` for the rows whose amount text is a valid exact amount."""
    return (parsed_orders(orders)
            .filter(F.col("amount_value").isNotNull())
            .select("customer_id", "item_id", F.col("amount_value").alias("amount")))


def catalog_entries(lines: DataFrame, line: str = "line") -> DataFrame:
    """``movie_id, title`` for every valid catalog line (one row per line, repeats kept)."""
    f = parsing.catalog_fields(line)
    return (lines.select(f["movie_id"].alias("movie_id"), f["title"].alias("title"), f["reason"].alias("_reason"))
            .filter(F.col("_reason").isNull())
            .drop("_reason"))


def character_names(lines: DataFrame, line: str = "line") -> DataFrame:
    """``node_id, name`` for every usable character name line (one row per line)."""
    f = parsing.name_line_fields(line)
    return (lines.select(f["node_id"].alias("node_id"), f["name"].alias("name"), f["usable"].alias("_usable"))
            .filter("_usable")
            .drop("_usable"))


def usable_readings(readings: DataFrame, value: str = "value") -> DataFrame:
    """Station readings that are not null and not the -9999 missing marker."""
    return readings.filter(~parsing.is_missing_reading(value))
