"""Keyed summary jobs over the raw tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.operators import climate, forecast, opinions, revenue, summaries
from starling.session import new_run_dir
from starling.sources import sinks, tables

# Daily lows are forecast from this day on, by the readings before it.
FORECAST_FROM = date(1879, 1, 1)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ratings per distinct rating value, ascending; the suite's default job."""
    return summaries.rating_histogram(tables.ratings(spark, tables_dir, "movie_id", "rating"))


def movie_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.movie_rating_counts(tables.ratings(spark, tables_dir, "movie_id", "rating"))


def movie_rating_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.movie_rating_histograms(tables.ratings(spark, tables_dir, "movie_id", "rating"))


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.customer_spend(tables.orders(spark, tables_dir, "customer_id", "item_id", "amount"))


def top_spenders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return summaries.top_spenders(tables.orders(spark, tables_dir, "customer_id", "item_id", "amount"), k)


def avg_friends_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.avg_friends_by_name(tables.friends(spark, tables_dir, "name", "num_friends"))


def avg_friends_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.avg_friends_by_age(tables.friends(spark, tables_dir, "age", "num_friends"))


def min_temperature_by_station(spark: SparkSession, tables_dir: str, element: str = "TMIN") -> DataFrame:
    return summaries.min_temperature_by_station(
        tables.readings(spark, tables_dir, "station_id", "element", "value"), element)


def station_element_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.station_element_extremes(tables.readings(spark, tables_dir, "station_id", "element", "value"))


def station_missing_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.station_missing_readings(tables.readings(spark, tables_dir, "station_id", "element", "value"))


def character_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.node_degrees(tables.adjacency(spark, tables_dir))


def character_degree_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.degree_histogram(tables.adjacency(spark, tables_dir))


def rating_against_mean_so_far(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating beside the movie's mean until then."""
    return opinions.rating_against_mean_so_far(tables.ratings(spark, tables_dir))


def customer_revenue_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers from the largest spender down, with running totals and classes A, B and C."""
    return revenue.customer_revenue_classes(tables.orders(spark, tables_dir))


def station_daily_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.station_daily_range(tables.readings(spark, tables_dir, "station_id", "obs_date", "element", "value"))


def monthly_station_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.monthly_station_climate(tables.readings(spark, tables_dir, "station_id", "obs_date", "element", "value"))


def forecast_daily_low(spark: SparkSession, tables_dir: str, cutoff: date = FORECAST_FROM,
                       out_dir: str | None = None) -> DataFrame:
    """Learn each station's usual lows from the readings before ``cutoff`` and forecast the year from then on.

    Writes ``usual_lows``, ``forecast`` and ``errors`` (on the readings of that year), and returns the forecast.
    """
    out = out_dir or new_run_dir(spark, "forecast_daily_low")
    lows = forecast.daily_lows(tables.readings(spark, tables_dir, "station_id", "obs_date", "element", "value"))
    training = lows.filter(F.col("day") < F.lit(cutoff))
    usual = sinks.write_table(forecast.usual_lows(training), f"{out}/usual_lows")
    expected = sinks.write_table(
        forecast.forecast_daily_lows(usual, forecast.month_share(training, cutoff), cutoff), f"{out}/forecast")
    later = lows.filter(F.col("day") >= F.lit(cutoff))
    sinks.write_table(forecast.forecast_errors(expected, usual, later), f"{out}/errors")
    return expected
