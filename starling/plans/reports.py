"""Text reports: each renders an analysis as ``pos, line`` rows, stores them as a table and writes
them as a text file, one line per row in ``pos`` order (see :func:`starling.sources.sinks.write_report`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starling.functions.formatting import fixed2, plain_number, shortest_decimal, zero_pad
from starling.functions.positions import with_position
from starling.operators import graph, popularity, similarity, summaries
from starling.plans.graph import shared_edge_index
from starling.session import new_run_dir
from starling.sources import sinks, tables


def render(df: DataFrame, line: Column, order: list[Column]) -> DataFrame:
    """``pos, line`` rows for an ordered result of any size (positions are assigned distributedly)."""
    return with_position(df.select(*[c for c in df.columns], line.alias("line")), order).select("pos", "line")


def render_small(df: DataFrame, line: Column, order: list[Column], first_pos: int = 1) -> DataFrame:
    """``pos, line`` rows for a result already cut to a few rows (a top-k)."""
    w = Window.orderBy(*order)
    return df.select((F.row_number().over(w) + F.lit(first_pos - 1)).cast("int").alias("pos"), line.alias("line"))


def publish(spark: SparkSession, name: str, lines: DataFrame, out_dir: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, name)
    return sinks.write_report(lines, f"{out}/lines", f"{out}/text")


def rating_histogram_lines(ratings: DataFrame) -> DataFrame:
    """``(R,N)`` per rating value; whole ratings are written without a fraction."""
    hist = summaries.rating_histogram(ratings)
    line = F.concat(F.lit("("), plain_number("rating"), F.lit(","), F.col("n").cast("string"), F.lit(")"))
    return render(hist, line, [F.asc("rating")])


def customer_spend_lines(orders: DataFrame) -> DataFrame:
    """``Customer: C,<TAB>Amount: A``, largest total first."""
    spend = summaries.customer_totals(orders)
    line = F.concat(F.lit("Customer: "), zero_pad("customer_id", 3), F.lit(",\tAmount: "), fixed2("total"))
    return render(spend, line, [F.desc("total"), F.asc("customer_id")])


def friends_by_name_lines(people: DataFrame) -> DataFrame:
    means = summaries.avg_friends_by_name(people)
    line = F.concat(F.lit("("), F.col("name"), F.lit(","), F.col("avg_friends").cast("string"), F.lit(")"))
    return render(means, line, [F.asc("name")])


def friends_by_age_lines(people: DataFrame) -> DataFrame:
    means = summaries.avg_friends_by_age(people)
    line = F.concat(F.lit("("), F.col("age").cast("string"), F.lit(","), F.col("avg_friends").cast("string"),
                    F.lit(")"))
    return render(means, line, [F.asc("age")])


def min_temperature_lines(readings: DataFrame) -> DataFrame:
    mins = summaries.min_temperature_by_station(readings)
    line = F.concat(F.col("station_id"), F.lit(" minimum temperature: "), fixed2("min_temp_f"), F.lit(" F"))
    return render(mins, line, [F.asc("station_id")])


def top_characters_lines(adjacency: DataFrame, name_lines: DataFrame, k: int = 10) -> DataFrame:
    top = popularity.top_connected_characters(adjacency, name_lines, k)
    line = F.concat(F.lit("Hero: "), F.col("name"), F.lit(", Rating: "), F.col("degree").cast("string"))
    return render_small(top, line, [F.desc("degree"), F.asc("node_id"), F.asc("name")])


def popular_movies_lines(ratings: DataFrame, lines: DataFrame, k: int = 10) -> DataFrame:
    top = popularity.popular_movies(ratings, lines, k)
    line = F.concat(F.lit("{movieId: "), F.col("title"), F.lit(", rating: "), F.col("n").cast("string"), F.lit("}"))
    return render_small(top, line, [F.desc("n"), F.asc("movie_id"), F.asc("title")])


def similar_movies_lines(ratings: DataFrame, lines: DataFrame, target: int, min_score: float = 0.97,
                         min_strength: int = 50, k: int = 10) -> DataFrame:
    """A heading with the target's title, then ``TITLE<TAB>score: S<TAB>strength: N`` per neighbour."""
    title = similarity.target_title(lines, target)
    best = similarity.similar_movies(ratings, lines, target, min_score, min_strength, k)
    spark = ratings.sparkSession
    heading = spark.createDataFrame([(1, f"Top {k} similar movies for {title}")], "pos int, line string")
    line = F.concat(F.col("title"), F.lit("\tscore: "), shortest_decimal("score"), F.lit("\tstrength: "),
                    F.col("strength").cast("string"))
    body = render_small(best, line, [F.desc("score"), F.desc("strength"), F.asc("movie_id")], first_pos=2)
    return heading.unionByName(body)


# Jobs over a folder of raw tables.

def rating_histogram_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, "rating_histogram_report",
                   rating_histogram_lines(tables.ratings(spark, tables_dir, "movie_id", "rating")))


def customer_spend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, "customer_spend_report",
                   customer_spend_lines(tables.orders(spark, tables_dir, "customer_id", "item_id", "amount")))


def friends_by_name_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, "friends_by_name_report",
                   friends_by_name_lines(tables.friends(spark, tables_dir, "name", "num_friends")))


def friends_by_age_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, "friends_by_age_report",
                   friends_by_age_lines(tables.friends(spark, tables_dir, "age", "num_friends")))


def min_temperature_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish(spark, "min_temperature_report",
                   min_temperature_lines(tables.readings(spark, tables_dir, "station_id", "element", "value")))


def top_characters_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return publish(spark, "top_characters_report",
                   top_characters_lines(tables.adjacency(spark, tables_dir), tables.name_lines(spark, tables_dir), k))


def popular_movies_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return publish(spark, "popular_movies_report",
                   popular_movies_lines(tables.ratings(spark, tables_dir, "movie_id", "rating"),
                                        tables.movie_lines(spark, tables_dir), k))


def similar_movies_report(spark: SparkSession, tables_dir: str, target: int = 1, k: int = 10) -> DataFrame:
    return publish(spark, "similar_movies_report",
                   similar_movies_lines(tables.ratings(spark, tables_dir, "user_id", "movie_id", "rating"),
                                        tables.movie_lines(spark, tables_dir), target, k=k))


def separation_report(spark: SparkSession, tables_dir: str, source: int = 5306, target: int = 14,
                      max_depth: int = 10) -> DataFrame:
    edges = graph.to_edges(tables.adjacency(spark, tables_dir))
    return publish(spark, "separation_report", graph.separation_report(edges, source, target, max_depth,
                                                                        shared_edge_index(spark, tables_dir)))
