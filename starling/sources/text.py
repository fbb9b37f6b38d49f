"""Readers for the classic delimited text files, one record per line, no header and no quoting.

Each reader scans the file with ``spark.read.text`` (one row per line, split across tasks),
decodes invalid UTF-8 leniently and parses the fields with built-in expressions. Extra trailing
fields are ignored. With ``on_error="fail"`` a line that does not parse fails the job, naming the
line; with ``"drop"`` such lines are skipped.

==============  =========  ===================================================  ===========================
reader          delimiter  fields read (0-based)                                 output
==============  =========  ===================================================  ===========================
read_ratings    tab        0 user, 1 item, 2 rating                              user_id, item_id, rating
read_items      pipe       0 item, 1 title                                       item_id, title
read_orders     comma      0 customer, 2 amount                                  customer_id, amount
read_people     comma      1 name, 2 age, 3 friend count                         name, age, num_friends
read_weather    comma      0 station, 2 element, 3 value                         station_id, element, value
read_adjacency  spaces     0 vertex, then neighbours                             node_id, neighbors
read_node_names quote      id before the first quote, name up to the next one    node_id, name
==============  =========  ===================================================  ===========================
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.functions import parsing

ON_ERROR = ("fail", "drop")


def lines(spark: SparkSession, path: str) -> DataFrame:
    """``value``: one row per line of the text file(s) at ``path``, decoded leniently as UTF-8."""
    return spark.read.text(path).select(parsing.decode_lenient("value").alias("value"))


def _finish(parsed: DataFrame, fields: dict[str, Column], on_error: str, what: str) -> DataFrame:
    """Keep the lines whose every field parsed; fail or drop the others."""
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    staged = parsed.select(F.col("value").alias("_line"), *[c.alias(n) for n, c in fields.items()])
    ok = F.lit(True)
    for name in fields:
        ok = ok & F.col(name).isNotNull()
    ok = F.coalesce(ok, F.lit(False))
    if on_error == "drop":
        return staged.filter(ok).select(*fields)
    # The check reads every parsed field, so none of them can be pruned away from it.
    message = F.concat(F.lit(f"malformed {what} line: "), F.col("_line"))
    return staged.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message))).select(*fields)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _int_field(text: Column, type_name: str) -> Column:
    trimmed = parsing.trim_low(text)
    return F.when(trimmed.rlike("^[+-]?[0-9]+$"), trimmed.try_cast(type_name))


def read_ratings(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    df = lines(spark, path)
    parts = F.split("value", "\t")
    return _finish(df, {"user_id": _int_field(_field(parts, 0), "bigint"),
                        "item_id": _int_field(_field(parts, 1), "bigint"),
                        "rating": parsing.trim_low(_field(parts, 2)).try_cast("double")}, on_error, "rating")


def read_items(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """``item_id, title``: quotes in titles are literal text; invalid bytes become U+FFFD."""
    df = lines(spark, path)
    f = parsing.catalog_fields("value")
    return _finish(df, {"item_id": f["movie_id"], "title": f["title"]}, on_error, "item")


def read_orders(spark: SparkSession, path: str, on_error: str = "fail", scale: int = 2) -> DataFrame:
    """``customer_id, amount``: the amount as an exact ``decimal(18, scale)``."""
    df = lines(spark, path)
    parts = F.split("value", ",")
    return _finish(df, {"customer_id": _int_field(_field(parts, 0), "bigint"),
                        "amount": parsing.exact_amount(_field(parts, 2), 18, scale)}, on_error, "order")


def read_people(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    df = lines(spark, path)
    parts = F.split("value", ",")
    return _finish(df, {"name": _field(parts, 1),
                        "age": _int_field(_field(parts, 2), "int"),
                        "num_friends": _int_field(_field(parts, 3), "bigint")}, on_error, "person")


def read_weather(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """``station_id, element, value``: the value in tenths as an exact ``decimal(18,2)``."""
    df = lines(spark, path)
    parts = F.split("value", ",")
    return _finish(df, {"station_id": _field(parts, 0),
                        "element": _field(parts, 2),
                        "value": parsing.exact_amount(_field(parts, 3))}, on_error, "weather")


def read_adjacency(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """``node_id, neighbors``: whitespace-separated ids; trailing white space adds nothing."""
    df = lines(spark, path)
    tokens = F.regexp_extract_all("value", F.lit("\\S+"), 0)
    ids = F.transform(tokens, lambda t: F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("bigint")))
    all_ids_ok = F.forall(ids, lambda x: x.isNotNull())
    node = F.when((F.size(ids) > 0) & all_ids_ok, F.get(ids, 0))
    return _finish(df, {"node_id": node, "neighbors": F.when(node.isNotNull(), F.slice(ids, 2, 2147483647))},
                   on_error, "adjacency")


def read_node_names(spark: SparkSession, path: str) -> DataFrame:
    """``node_id, name``; lines without a usable quoted name are skipped, as the format allows."""
    df = lines(spark, path)
    f = parsing.name_line_fields("value")
    return df.filter(f["usable"]).select(f["node_id"].alias("node_id"), f["name"].alias("name"))


_DIRECTIVE = re.compile(r"%%|%([-+ 0,#(]*)(\d*)(?:\.(\d+))?([a-zA-Z])")


def format_report(df: DataFrame, template: str, *columns: str) -> DataFrame:
    """``line``: each row rendered with a ``format_string`` template, one directive per column in order.

    A decimal under ``%f`` is rounded to the wanted places and written exactly, at any size. Other flags
    than ``-`` are not supported for decimals.
    """
    types, left, args = dict(df.dtypes), list(columns), []

    def directive(match: re.Match) -> str:
        if match[0] == "%%":
            return match[0]
        column = left.pop(0)
        if not types[column].startswith("decimal"):
            args.append(F.col(column))
            return match[0]
        if match[4] == "f":
            if match[1].strip("-"):
                raise ValueError(f"{match[0]} is not supported for the decimal column {column}")
            places = int(match[3] or 6)
            args.append(F.col(column).cast(f"decimal(38,{places})").cast("string"))
        else:
            args.append(F.col(column).cast("string"))
        return f"%{match[1]}{match[2]}s"

    rendered = _DIRECTIVE.sub(directive, template)
    return df.select(F.format_string(rendered, *args).alias("line"))
