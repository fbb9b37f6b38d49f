"""Results that must hold whatever columns are read and however the input is spread."""

import decimal

import pytest
from pyspark.sql import functions as F

from starling.functions import parsing
from starling.operators import  sketches, summaries
from tests.helpers import lines_df, rows


def test_catalog_id_takes_no_line_break(spark):
    found = lines_df(spark, [b"12\r|T", b"12\n|T", b"12|T"]).select(parsing.catalog_fields()["movie_id"]).collect()
    assert [r[0] for r in found] == [None, None, 12]


def test_fahrenheit_of_decimal_tenths(spark):
    readings = spark.createDataFrame([("S", "TMIN", decimal.Decimal("12.50"))],
                                     "station_id string, element string, value decimal(10, 2)")
    assert rows(summaries.min_temperature_by_station(readings)) == [("S", decimal.Decimal("34.25"))]


def test_equally_popular_movies_fill_the_list(spark):
    ratings = spark.range(30_000).select(F.col("id").alias("user_id"), (F.col("id") % 3000).alias("movie_id"),
                                         F.lit(3.0).alias("rating"))
    top = sketches.approx_popular_movies(ratings).collect()
    assert [r["rank"] for r in top] == list(range(1, 11)) and len({r.movie_id for r in top}) == 10
    assert all(abs(r.n_estimate - 10) <= 30 for r in top)


def test_spend_quantiles_are_totals(spark):
    totals = [f"{9 * 10**14 + i}.{i:02d}" for i in range(11)]
    orders = spark.createDataFrame([(i, 1, t) for i, t in enumerate(totals)], "customer_id bigint, item_id bigint, amount string")
    got = sketches.approx_customer_spend_quantiles(orders).first()
    assert got.customers == 11 and {got.p50, got.p90, got.p99} <= {decimal.Decimal(t) for t in totals}
    assert sketches.approx_customer_spend_quantiles(orders.limit(0)).first().p50 is None
