"""Writers: plain tables, versioned tables replaced as a whole, and text reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starling.sources import files

VERSION_PREFIX = "version="


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return a reader of what was written.

    Reading back the written table also cuts the lineage, so later steps start from files in the
    shared folder rather than recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def versions(spark: SparkSession, root: str) -> list[int]:
    """All versions of a versioned table, in order, those whose write did not finish included."""
    return sorted(int(name[len(VERSION_PREFIX):]) for name in files.list_children(spark, root)
                  if name.startswith(VERSION_PREFIX) and name[len(VERSION_PREFIX):].isdigit())


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None when it has none yet."""
    for version in reversed(versions(spark, root)):
        if files.exists(spark, f"{root}/{VERSION_PREFIX}{version}/_SUCCESS"):
            return spark.read.parquet(f"{root}/{VERSION_PREFIX}{version}")
    return None


def write_next_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version of the table at ``root`` and return a reader of it.

    Versions are never overwritten; readers always take the newest committed one, so a write that
    dies half-way leaves the table as it was.
    """
    spark = df.sparkSession
    target = f"{root}/{VERSION_PREFIX}{max(versions(spark, root), default=0) + 1}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_report(lines: DataFrame, table_path: str, text_path: str) -> DataFrame:
    """Persist a report given as ``(pos, line)`` rows.

    The rows are stored as a table, and the text is written as one line per row in ``pos`` order:
    a distributed sort writes ordered part files, so reading the parts in name order gives the
    report. Returns a reader of the ``(pos, line)`` table.
    """
    stored = write_table(lines.select(F.col("pos").cast("int"), "line"), table_path)
    stored.orderBy("pos").select("line").write.mode("errorifexists").text(text_path)
    return stored


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint folder and return a reader of it.

    This cuts the lineage like a reliable checkpoint, but computes ``df`` in a single job (a
    checkpoint of an uncached plan computes it twice: once to count, once to write), and the
    files live in the shared folder, so losing an executor loses nothing.
    """
    from starling.session import checkpoint_dir

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/starling-tables/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
