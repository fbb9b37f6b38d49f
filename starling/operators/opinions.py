"""Each rating beside what others had said until then."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.spreading import spread
from starling.operators.recommender import usable_ratings


def rating_against_mean_so_far(ratings: DataFrame) -> DataFrame:
    """``user_id, movie_id, rated_at, rating, n_before, mean_before`` for every usable rating.

    ``n_before`` and ``mean_before`` (null for none) are over the movie's ratings with an earlier time;
    those of the same moment do not count for each other.

    Running sums are taken within each day of a movie and over its days. So a movie with very many
    ratings is shared by as many tasks as it has days, and the window over a whole movie sees one row
    a day. The number of tasks follows the number of ratings.
    """
    size = ratings.count()
    at = F.unix_micros("rated_at")
    rows = spread(usable_ratings(ratings.select("user_id", "movie_id", "rated_at", "rating"))
                  .withColumns({"at": at, "day": F.floor(at / F.lit(86_400_000_000))}), size, "movie_id", "day")
    days = spread(rows.groupBy("movie_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars")),
                  size, "movie_id")
    earlier_days = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier_today = Window.partitionBy("movie_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days = days.select("movie_id", "day", *[F.coalesce(F.sum(c).over(earlier_days), F.lit(0)).alias(f"{c}_days")
                                            for c in ("n", "stars")])
    today = rows.withColumns({"n_today": F.count(F.lit(1)).over(earlier_today),
                              "stars_today": F.coalesce(F.sum("rating").over(earlier_today), F.lit(0))})
    n_before = F.col("n_days") + F.col("n_today")
    return today.join(days, ["movie_id", "day"]).select(
        "user_id", "movie_id", "rated_at", "rating", n_before.alias("n_before"),
        F.when(n_before > 0, (F.col("stars_days") + F.col("stars_today")) / n_before).alias("mean_before"))
