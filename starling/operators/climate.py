"""Daily and monthly temperatures and precipitation of weather stations.

Element codes and station ids are compared exactly. Readings are tenths of °C or mm; missing ones are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starling.operators.cleaning import usable_readings


def _of(element: str) -> Column:
    return F.when(F.col("element") == element, F.col("value"))


def _days(readings: DataFrame) -> DataFrame:
    """``station_id, obs_date, high, low, wet``: each day's greatest TMAX, least TMIN and greatest PRCP."""
    return (usable_readings(readings.filter(F.col("element").isin("TMAX", "TMIN", "PRCP"))).groupBy("station_id", "obs_date")
            .agg(F.max(_of("TMAX")).alias("high"), F.min(_of("TMIN")).alias("low"), F.max(_of("PRCP")).alias("wet")))


def station_daily_range(readings: DataFrame) -> DataFrame:
    """``station_id, obs_date, range_f``: the day's high less its low in °F, exact, where both exist."""
    spread = F.col("high").cast("decimal(11,0)") - F.col("low")
    return (_days(readings).filter("high IS NOT NULL AND low IS NOT NULL")
            .select("station_id", "obs_date", (spread * F.expr("0.18BD")).cast("decimal(14,2)").alias("range_f")))


def monthly_station_climate(readings: DataFrame) -> DataFrame:
    """``station_id, month, mean_high_f, mean_low_f, precipitation_mm``; null where a month has no such reading."""
    return (_days(readings).groupBy("station_id", F.trunc("obs_date", "month").alias("month"))
            .agg((F.avg("high") * 0.18 + 32).alias("mean_high_f"), (F.avg("low") * 0.18 + 32).alias("mean_low_f"),
                 (F.sum("wet").cast("decimal(13,0)") * F.expr("0.1BD")).cast("decimal(14,1)").alias("precipitation_mm")))
