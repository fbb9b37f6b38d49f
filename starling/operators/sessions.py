"""Rating sessions: runs of a user's ratings without a long pause.

Ratings in one stretch of time as long as the pause belong together whatever lies around them, so
each task first shrinks a user's ratings to one span per stretch. Even a user with very many ratings
then has few spans to be ordered and joined, and spans of different batches can be joined later.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.spreading import spread
from starling.operators.cleaning import valid_ratings

#: A pause of this length or more ends a session.
GAP = timedelta(days=30)


def _micros(gap: timedelta) -> int:
    return gap // timedelta(microseconds=1)


def spans(ratings: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """``user_id, first_at, last_at, n``: valid ratings with a time, one row per user and stretch of time."""
    stretch = F.floor(F.unix_micros("rated_at") / F.lit(_micros(gap)))
    rows = valid_ratings(ratings).filter("rated_at IS NOT NULL").select("user_id", "rated_at", stretch.alias("stretch"))
    return (spread(rows, ratings.count(), "user_id", "stretch").groupBy("user_id", "stretch")
            .agg(F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"), F.count(F.lit(1)).alias("n"))
            .drop("stretch"))


def joined(spans: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """Join spans of one user that lie less than ``gap`` apart or overlap; the result has the same columns."""
    in_order = Window.partitionBy("user_id").orderBy("first_at", "last_at")
    before = F.max("last_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = before.isNull() | (F.unix_micros("first_at") - F.unix_micros(before) >= _micros(gap))
    return (spans.withColumn("begins", begins.cast("long"))
            .withColumn("session", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "session")
            .agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"))
            .drop("session"))


def rating_sessions(ratings: DataFrame, gap: timedelta = GAP) -> DataFrame:
    """``user_id, first_at, last_at, n``: every user's sessions, one row each."""
    return joined(spans(ratings, gap), gap)
