"""The best-rated movies of every genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions import parsing
from starling.operators.cleaning import catalog_entries, valid_ratings
from starling.operators.popularity import title_summary

#: Catalog fields 5 to 23 hold the flags of genres 0 to 18.
FIRST_FLAG, GENRES = 5, 19


def movie_genres(lines: DataFrame) -> DataFrame:
    """``movie_id, genre``: once for each genre that any valid catalog line of a movie flags with ``1``."""
    fields = parsing.catalog_fields("line")
    flags = F.slice(F.split(parsing.decode_lenient("line"), "\\|"), FIRST_FLAG + 1, GENRES)
    return (lines.filter(fields["reason"].isNull()).select(fields["movie_id"].alias("movie_id"), F.posexplode(flags).alias("genre", "flag"))
            .filter("flag = '1'").select("movie_id", "genre").distinct())


def top_rated_movies_by_genre(ratings: DataFrame, lines: DataFrame, k: int = 10, min_ratings: int = 50) -> DataFrame:
    """``genre, rank, movie_id, title, mean_rating, n``: the ``k`` movies with the highest mean per genre.

    Only movies with more than ``min_ratings`` finite ratings count; equal means are ordered by more
    ratings, then by id. ``title`` is null when a movie's lines disagree.
    """
    rated = (valid_ratings(ratings).filter("abs(rating) < double('Infinity')").groupBy("movie_id")
             .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > min_ratings))
    order = Window.partitionBy("genre").orderBy(F.desc("mean_rating"), F.desc("n"), F.asc("movie_id"))
    best = rated.join(movie_genres(lines), "movie_id").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    titles = title_summary(catalog_entries(lines).join(best.select("movie_id").distinct(), "movie_id", "left_semi"))
    return best.join(titles, "movie_id", "left").select("genre", "rank", "movie_id", "title", "mean_rating", "n")
