"""The seven raw input tables, one Parquet file (or folder) each under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "movie_ratings",         # user_id, movie_id, rating, rated_at
    "movie_lines",           # line (binary): id|title|release|video|url|genre flags
    "customer_orders",       # customer_id, item_id, amount (text)
    "friend_profiles",       # person_id, name, age, num_friends
    "station_readings",      # station_id, obs_date, element, value, m_flag, q_flag, s_flag, obs_time
    "appearance_lists",      # node_id, neighbors array<long>
    "character_name_lines",  # line: id "NAME"
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one raw table; naming ``columns`` keeps the Parquet scan to those columns."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings", *columns)


def movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_lines", "line")


def orders(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_orders", *columns)


def friends(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "friend_profiles", *columns)


def readings(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, "station_readings", *columns)


def adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "appearance_lists", "node_id", "neighbors")


def name_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "character_name_lines", "line")
