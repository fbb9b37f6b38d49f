"""Forecasts of daily lows against plain loops over the readings, and the error they may have."""

import random
from collections import defaultdict
from datetime import date, timedelta
from math import cos, pi

import pytest

from starling.operators import forecast
from starling.plans import summaries

CUTOFF = date(1879, 1, 1)


def readings(spark, rows):
    return spark.createDataFrame(rows, "station_id string, obs_date date, element string, value int")


def plain_means(rows):
    """Mean low of each station, and of each station and month."""
    stations, months = defaultdict(list), defaultdict(list)
    for station, day, low in rows:
        stations[station].append(low)
        months[station, day.month].append(low)
    return {k: sum(v) / len(v) for k, v in stations.items()}, {k: sum(v) / len(v) for k, v in months.items()}


def check(spark, tables_dir, out_dir):
    """Compare a forecast with its readings; returns the errors of the mean, the month's mean and the forecast."""
    got = {(r.station_id, r.day): r.forecast_f
           for r in summaries.forecast_daily_low(spark, tables_dir, out_dir=out_dir).collect()}
    lows = [(r.station_id, r.obs_date, r.value * 0.18 + 32) for r in spark.read.parquet(
        f"{tables_dir}/station_readings.parquet").filter("element = 'TMIN' AND value <> -9999").collect()]
    means, months = plain_means([r for r in lows if r[1] < CUTOFF])
    assert got.keys() == {(s, CUTOFF + timedelta(days=d)) for s in means for d in range(365)}
    for (station, day), low in got.items():
        month = months.get((station, day.month), means[station])
        assert min(month, means[station]) - 1e-9 <= low <= max(month, means[station]) + 1e-9
    later = [r for r in lows if r[:2] in got]
    square = [sum((low - said(s, day)) ** 2 for s, day, low in later) / max(1, len(later)) for said in (
        lambda s, day: means[s], lambda s, day: months.get((s, day.month), means[s]), lambda s, day: got[s, day])]
    mean, month, ours = (x ** 0.5 for x in square)
    told = spark.read.parquet(f"{out_dir}/errors").first()
    assert told.n == len(later)
    if later:
        assert (told.mean_error, told.month_mean_error, told.forecast_error) == pytest.approx((mean, month, ours))
    assert ours <= (mean + month) / 2 + 1e-9 or month >= mean
    return mean, month, ours


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_given_readings(spark, data_root, scratch, folder):
    mean, month, ours = check(spark, f"{data_root}/{folder}", f"{scratch}/out")
    assert ours < (mean + month) / 2


@pytest.mark.parametrize("swing", [0, 5, 150])
def test_error_stays_below_the_middle_of_both_means(spark, scratch, swing):
    """Made-up stations with few readings, repeats, months without any, and no more than chance between seasons."""
    rng, rows = random.Random(swing), []
    for station in range(12):
        for _ in range(rng.choice([1, 5, 40, 200])):
            day = date(1876, 1, 1) + timedelta(days=rng.randrange(4 * 365))
            value = int(-swing * cos(2 * pi * day.timetuple().tm_yday / 365) + rng.gauss(20, 40))
            rows += [(f"S{station}", day, "TMIN", value)] * rng.choice([1, 1, 3])
    rows += [("S1", CUTOFF, "TMIN", None), ("S1", CUTOFF, "TMIN", -9999), ("S1", CUTOFF, "TMAX", 9000), ("NEW", CUTOFF, "TMIN", 5)]
    readings(spark, rows).write.parquet(f"{scratch}/station_readings.parquet")
    check(spark, scratch, f"{scratch}/out")


def test_share_follows_the_year_held_back(spark):
    """Months were 10 degrees apart before and are 10, 7 and 2 degrees apart in the last year."""
    for apart, share in ((100, 1.0), (70, 0.7), (20, 0.5)):
        rows = [("A", date(1877, m, 3), "TMIN", s * 100) for m, s in ((1, -1), (7, 1))]
        rows += [("A", date(1878, m, 3), "TMIN", s * apart) for m, s in ((1, -1), (7, 1))]
        assert forecast.month_share(forecast.daily_lows(readings(spark, rows)), CUTOFF) == pytest.approx(share)


def test_no_readings(spark, scratch):
    readings(spark, []).write.parquet(f"{scratch}/station_readings.parquet")
    assert summaries.forecast_daily_low(spark, scratch).count() == 0
