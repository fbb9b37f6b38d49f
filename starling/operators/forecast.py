"""Forecasts of each station's daily lows from the lows of earlier years.

A station's forecast for a day lies between its mean low and its mean low in the same calendar month.
How far it goes towards the month is learned from the last year of readings: they are held back once,
forecast from the years before, and the share that would have left the least error is used. It is half
the way at least, so the error never exceeds the middle of the errors that the two means make alone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.cleaning import usable_readings

#: Days that are forecast, from the first one after the training readings.
DAYS = 365
#: The least share of a month's distance from the mean that a forecast takes over.
LEAST_SHARE = 0.5


def daily_lows(readings: DataFrame) -> DataFrame:
    """``station_id, day, low_f``: every usable TMIN reading in °F, repeats kept."""
    return (usable_readings(readings.filter(F.col("element") == "TMIN"))
            .select("station_id", F.col("obs_date").alias("day"), (F.col("value") * 0.18 + 32).alias("low_f")))


def usual_lows(lows: DataFrame) -> DataFrame:
    """``station_id, mean_f, month_f``: the station's mean low, and a map from month to the mean low in it."""
    months = lows.groupBy("station_id", F.month("day").alias("month")).agg(
        F.sum("low_f").alias("total"), F.count(F.lit(1)).alias("n"))
    return months.groupBy("station_id").agg(
        (F.sum("total") / F.sum("n")).alias("mean_f"),
        F.map_from_entries(F.collect_list(F.struct("month", F.col("total") / F.col("n")))).alias("month_f"))


def month_mean() -> Column:
    """The usual low in the month of ``day``, or the station's mean where the month has no reading."""
    return F.coalesce(F.try_element_at("month_f", F.month("day")), "mean_f")


def month_share(lows: DataFrame, cutoff: date) -> float:
    """The share of a month's distance from the mean that forecasts best in the year before ``cutoff``."""
    held_back = F.col("day") >= F.add_months(F.lit(cutoff), -12)
    apart = month_mean() - F.col("mean_f")
    product, square = lows.filter(held_back).join(usual_lows(lows.filter(~held_back)), "station_id").agg(
        F.sum(apart * (F.col("low_f") - F.col("mean_f"))), F.sum(apart * apart)).first()
    return min(1.0, max(LEAST_SHARE, product / square)) if square else 1.0


def forecast_daily_lows(usual: DataFrame, share: float, cutoff: date) -> DataFrame:
    """``station_id, day, forecast_f`` for every station and each of the ``DAYS`` days from ``cutoff`` on."""
    days = F.explode(F.sequence(F.lit(cutoff), F.date_add(F.lit(cutoff), DAYS - 1)))
    return usual.withColumn("day", days).select(
        "station_id", "day", (F.col("mean_f") + share * (month_mean() - F.col("mean_f"))).alias("forecast_f"))


def forecast_errors(forecast: DataFrame, usual: DataFrame, later: DataFrame) -> DataFrame:
    """One row: ``n`` later lows that were forecast, and the root mean square errors of the forecasts
    (``forecast_error``), of the stations' means (``mean_error``) and of their months' (``month_mean_error``)."""
    def error(said: Column) -> Column:
        return F.sqrt(F.avg((F.col("low_f") - said) * (F.col("low_f") - said)))

    return later.join(forecast, ["station_id", "day"]).join(usual, "station_id").agg(
        F.count(F.lit(1)).alias("n"), error(F.col("forecast_f")).alias("forecast_error"),
        error(F.col("mean_f")).alias("mean_error"), error(month_mean()).alias("month_mean_error"))
