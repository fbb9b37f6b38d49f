"""Keyed summaries: histograms, totals, truncated means, minimums, extremes and degrees.

Each is one aggregation that Spark runs as a partial (map-side) aggregate followed by a shuffle of
one row per key and partition, so a hot key costs one partial row per task rather than all of its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.parsing import fahrenheit, is_missing_reading
from starling.operators.cleaning import usable_readings, valid_orders, valid_ratings


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """``rating, n``: valid rating rows per distinct rating value, ascending as numbers."""
    return (valid_ratings(ratings)
            .groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("rating"))


def movie_rating_counts(ratings: DataFrame) -> DataFrame:
    """``movie_id, n``: valid rating rows per movie, titled or not."""
    return valid_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def movie_rating_histograms(ratings: DataFrame) -> DataFrame:
    """``movie_id, rating, n``: valid rating rows per movie and rating value."""
    return valid_ratings(ratings).groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))


def customer_totals(orders: DataFrame) -> DataFrame:
    """``customer_id, total``: exact sum of each customer's valid amounts, as ``decimal(28,2)``."""
    return (valid_orders(orders)
            .groupBy("customer_id")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("total")))


def customer_spend(orders: DataFrame) -> DataFrame:
    """``customer_id, total``, largest total first, ties by customer id; no limit."""
    return customer_totals(orders).orderBy(F.desc("total"), F.asc("customer_id"))


def top_spenders(orders: DataFrame, k: int = 10) -> DataFrame:
    """``rank, customer_id, total`` for the ``k`` customers with the largest exact totals."""
    top = customer_totals(orders).orderBy(F.desc("total"), F.asc("customer_id")).limit(k)
    w = Window.orderBy(F.desc("total"), F.asc("customer_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total")


def _truncated_mean(people: DataFrame, key: str, measure: str = "num_friends") -> DataFrame:
    """Sum of ``measure`` over a key's rows divided by its row count, truncated toward zero.

    The sum is taken in ``decimal(38,0)``, so it cannot overflow the way a 64-bit sum could.
    """
    kept = people.filter(F.col(key).isNotNull() & F.col(measure).isNotNull())
    return (kept.groupBy(key)
            .agg(F.sum(F.col(measure).cast("decimal(38,0)")).alias("_sum"), F.count(F.lit(1)).alias("_n"))
            .select(key, F.expr("CAST(_sum div _n AS BIGINT)").alias("avg_friends"))
            .orderBy(key))


def avg_friends_by_name(people: DataFrame) -> DataFrame:
    """``name, avg_friends``: truncated mean friend count per exact name, by name in code point order."""
    return _truncated_mean(people, "name")


def avg_friends_by_age(people: DataFrame) -> DataFrame:
    """``age, avg_friends``: truncated mean friend count per age, ascending."""
    return _truncated_mean(people, "age")


def min_temperature_by_station(readings: DataFrame, element: str = "TMIN") -> DataFrame:
    """``station_id, min_temp_f``: lowest reading of ``element`` per station in °F, exact decimal.

    The element match is exact and case-sensitive; values are tenths of °C, so
    °F = value × 0.18 + 32.
    """
    kept = usable_readings(readings.filter(F.col("element") == F.lit(element)))
    least = kept.groupBy("station_id").agg(F.min("value").alias("_least"))
    return least.select("station_id", fahrenheit(least, "_least").alias("min_temp_f")).orderBy("station_id")


def station_element_extremes(readings: DataFrame) -> DataFrame:
    """``station_id, element, min_value, max_value, n`` over usable readings, keys compared as stored."""
    return (usable_readings(readings)
            .groupBy("station_id", "element")
            .agg(F.min("value").cast("int").alias("min_value"),
                 F.max("value").cast("int").alias("max_value"),
                 F.count(F.lit(1)).alias("n")))


def station_missing_readings(readings: DataFrame) -> DataFrame:
    """``station_id, element, n_rows, n_missing``: rows and null/-9999 readings per station and element."""
    return (readings.groupBy("station_id", "element")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_if(is_missing_reading("value")).alias("n_missing")))


def node_degrees(adjacency: DataFrame) -> DataFrame:
    """``node_id, degree``: total list length over all rows of a node (repeats, self-loops counted)."""
    return adjacency.groupBy("node_id").agg(F.sum(F.size("neighbors")).cast("bigint").alias("degree"))


def degree_histogram(adjacency: DataFrame) -> DataFrame:
    """``degree, n_nodes``: how many nodes with a row of their own have each degree."""
    return node_degrees(adjacency).groupBy("degree").agg(F.count(F.lit(1)).alias("n_nodes"))
