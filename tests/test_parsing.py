from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starling.functions import parsing
from starling.operators.cleaning import catalog_entries, character_names
from starling.operators.quality import rejected_catalog_lines
from tests.helpers import lines_df


@pytest.mark.parametrize("text,expected", [
    ("10.50", Decimal("10.50")), (" 3.17 ", Decimal("3.17")), ("68.800", Decimal("68.80")),
    ("82.3", Decimal("82.30")), ("1e3", Decimal("1000.00")), ("-4.25", Decimal("-4.25")),
    ("16777216.00", Decimal("16777216.00")), ("1.2345e2", Decimal("123.45")), ("1230e-3", Decimal("1.23")),
    ("0e-50", Decimal("0.00")), ("+5", Decimal("5.00")), ("\t7.00\n", Decimal("7.00")),
    ("", None), ("N/A", None), ("USD 12.00", None), ("15.77,", None), ("12.345", None),
    ("1234e-3", None), ("1e-5", None), ("1e30", None), ("99999999999999999", None), (".", None),
    ("1.0000000000000000001", None), ("1e99999999999", None), (None, None),
])
def test_exact_amount(spark, text, expected):
    df = spark.createDataFrame([(text,)], "a string")
    assert df.select(parsing.exact_amount("a")).first()[0] == expected


def test_amount_reason(spark):
    df = spark.createDataFrame([(None,), ("x",), ("1.00",)], "a string")
    got = df.select(parsing.amount_reason("a", parsing.exact_amount("a"))).collect()
    assert [r[0] for r in got] == ["null_amount", "bad_amount", None]


def test_catalog_lines_decode_and_split(spark):
    # Made-up catalog lines for this test, including deliberately broken ones (invalid UTF-8,
    # missing ids or titles, a header line).
    raw = [b"10|Alpha (1995)|x", b'20|"Beta" Two|x', b"30|Caf\xe9 Nights|x", b"40|", b"", b"  ",
           b"movie id|title", b"x12|T", b"55", b" 7|lead space", b"8| spaced |", b"9|ok\xe9\x80"]
    got = sorted(tuple(r) for r in catalog_entries(lines_df(spark, raw)).collect())
    assert got == [(8, " spaced "), (9, "ok�"), (10, "Alpha (1995)"), (20, '"Beta" Two'),
                   (30, "Caf� Nights"), (40, "")]
    rejected = sorted((bytes(r[0]), r[1]) for r in rejected_catalog_lines(lines_df(spark, raw)).collect())
    assert rejected == [(b"", "bad_id"), (b"  ", "bad_id"), (b" 7|lead space", "bad_id"), (b"55", "no_title"),
                        (b"movie id|title", "bad_id"), (b"x12|T", "bad_id")]


def test_name_lines(spark):
    lines = ['1 "ALPHA"', '2 "BETA, "B" JR"', '3 " GAMMA "', '4 ""', "no quotes here", '5 "ÉLAN', '\t6\t"X Y"',
             'x "BAD ID"', '7 "   "', '', '# comment line']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = sorted(tuple(r) for r in character_names(df).collect())
    assert got == [(1, "ALPHA"), (2, "BETA,"), (3, "GAMMA"), (5, "ÉLAN"), (6, "X Y"), (7, "")]


def test_trim_low_removes_tabs(spark):
    df = spark.createDataFrame([("\t a \x01",)], "s string")
    assert df.select(parsing.trim_low("s")).first()[0] == "a"


def test_valid_rating_rejects_nan_and_null(spark):
    df = spark.createDataFrame([(1, 1.0), (None, 2.0), (2, None), (3, float("nan")), (4, 10.0)],
                               "movie_id bigint, rating double")
    assert df.filter(parsing.valid_rating()).count() == 2
