"""Delimited text readers on the classic file layouts, and round trips of the shared tables."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling.operators import summaries
from starling.sources import text
from tests.helpers import rows


def write_lines(folder, name, raw: bytes):
    path = f"{folder}/{name}"
    with open(path, "wb") as fh:
        fh.write(raw)
    return path


def test_ratings_and_items(spark, scratch):
    path = write_lines(scratch, "u.data", b"1\t10\t3\t0\n1\t20\t4\t0\n2\t10\t4\t0\n5\t30\t10\t0\n")
    assert rows(text.read_ratings(spark, path)) == [(1, 10, 3.0), (1, 20, 4.0), (2, 10, 4.0), (5, 30, 10.0)]
    items = write_lines(scratch, "u.item", b'10|Alpha (1995)|x\n20|"Beta" Two|x\n30|Caf\xe9 Nights|x\n')
    assert rows(text.read_items(spark, items)) == [(10, "Alpha (1995)"), (20, '"Beta" Two'), (30, "Caf� Nights")]


def test_orders_strict_and_lenient(spark, scratch):
    body = b"7,100,10.50\n7,101,0.25\n1234,102,99.99\n2,103,10.75\n9,104,16777216.00\n9,105,1.00\n"
    good = write_lines(scratch, "orders.csv", body)
    spend = summaries.customer_totals(text.read_orders(spark, good).withColumn("item_id", F.lit(None)).select(
        "customer_id", "item_id", F.col("amount").cast("string").alias("amount")))
    assert sorted(rows(spend)) == [(2, Decimal("10.75")), (7, Decimal("10.75")), (9, Decimal("16777217.00")),
                                   (1234, Decimal("99.99"))]
    # Made-up order rows: one short row and one with a non-numeric customer id.
    bad = write_lines(scratch, "bad.csv", body + b"8,106\nx,107,1.00\n")
    with pytest.raises(Exception, match="malformed order line"):
        text.read_orders(spark, bad).collect()
    assert text.read_orders(spark, bad, on_error="drop").count() == 6


def test_people_weather(spark, scratch):
    people = write_lines(scratch, "friends.csv", b"0,Ann,33,2\n1,Ann,40,3\n2,Bob,33,385\n3,Cy,40,0\n")
    df = text.read_people(spark, people)
    assert rows(summaries.avg_friends_by_name(df)) == [("Ann", 2), ("Bob", 385), ("Cy", 0)]
    assert rows(summaries.avg_friends_by_age(df)) == [(33, 193), (40, 1)]
    weather = write_lines(scratch, "1800.csv", b"S1,18000101,TMAX,-75,,,E,\nS1,18000101,TMIN,-148,,,E,\n"
                          b"S1,18000102,TMIN,-125\nS2,18000101,TMIN,0\nS2,18000101,PRCP,-999\nS3,18000101,TMAX,10\n")
    got = rows(summaries.min_temperature_by_station(text.read_weather(spark, weather)))
    assert got == [("S1", Decimal("5.36")), ("S2", Decimal("32.00"))]


def test_adjacency_and_names(spark, scratch):
    adj = write_lines(scratch, "graph.txt", b"1 2 3\t\n1 3 4\n2 1\n3\n9 1 2 3 4 5\n")
    df = text.read_adjacency(spark, adj)
    assert sorted(rows(summaries.node_degrees(df))) == [(1, 4), (2, 1), (3, 0), (9, 5)]
    names = write_lines(scratch, "names.txt", b'1 "ALPHA"\n2 "BETA, "B" JR"\n3 " GAMMA "\n4 ""\nno quotes here\n')
    assert rows(text.read_node_names(spark, names)) == [(1, "ALPHA"), (2, "BETA,"), (3, "GAMMA")]


def test_round_trip_of_shared_ratings(spark, scratch, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.001/movie_ratings.parquet").filter(
        "movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)")
    rendered = table.select(F.concat_ws("\t", F.col("user_id").cast("string"), F.col("movie_id").cast("string"),
                                        F.col("rating").cast("string"), F.lit("0")).alias("value"))
    rendered.write.text(f"{scratch}/ratings")
    back = text.read_ratings(spark, f"{scratch}/ratings")
    original = table.select("user_id", F.col("movie_id").alias("item_id"), "rating")
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_format_report(spark):
    df = spark.createDataFrame([(7, Decimal("10.75")), (1234, Decimal("99.99"))], "customer_id bigint, total decimal(28,2)")
    got = [r.line for r in text.format_report(df, "Customer: %03d,\tAmount: %1.2f", "customer_id", "total").collect()]
    assert got == ["Customer: 007,\tAmount: 10.75", "Customer: 1234,\tAmount: 99.99"]


def test_format_report_prints_decimals_exactly(spark):
    df = spark.sql("SELECT 9007199254740993.12BD AS total, 7L AS id, -0.125BD AS part, 2.5D AS mean")
    got = text.format_report(df, "%03d|%1.2f|%-8.2f|%20.1f|%%|%.1f", "id", "total", "part", "total", "mean").first().line
    assert got == "007|9007199254740993.12|-0.13   |  9007199254740993.1|%|2.5"
