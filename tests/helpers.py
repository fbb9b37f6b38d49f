"""Small builders for test inputs."""

import decimal
import math


def rows(df):
    return [tuple(r) for r in df.collect()]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalized(records):
    return [tuple(norm(x) for x in r) for r in records]


def ratings_df(spark, triples, with_time=False):
    """Rating rows (user, movie, rating[, rated_at])."""
    if with_time:
        return spark.createDataFrame(triples, "user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    return spark.createDataFrame(triples, "user_id bigint, movie_id bigint, rating double")


def lines_df(spark, raw_lines):
    """Catalog lines given as bytes."""
    return spark.createDataFrame([(bytearray(b),) for b in raw_lines], "line binary")


def adjacency_df(spark, text):
    """Adjacency rows from 'a b c / d e' text: the first id of each group is the node."""
    out = []
    for part in text.split("/"):
        ids = [int(x) for x in part.split()]
        if ids:
            out.append((ids[0], ids[1:]))
    return spark.createDataFrame(out, "node_id bigint, neighbors array<bigint>")
