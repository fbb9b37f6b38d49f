"""Who links two characters: everyone on a shortest chain of appearances between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.graph import EdgeIndex, breadth_first, edge_index
from starling.sources import sinks

SCHEMA = "node_id bigint, distance int, n_chains decimal(38,0)"


def separation_connectors(edges: DataFrame, source: int = 5306, target: int = 14, max_depth: int = 10,
                          index: EdgeIndex | None = None) -> DataFrame:
    """``node_id, distance, n_chains`` for every vertex on a shortest path of at most ``max_depth`` edges.

    ``distance`` is from ``source``; ``n_chains`` is the exact number of shortest paths through the vertex,
    repeated edges counting once. After the search, only edges that lead one level on are kept. They are
    followed back from the target, level by level, and then forward among what was reached.
    """
    spark = edges.sparkSession
    if source == target:
        return spark.sql(f"SELECT {int(source)}L AS node_id, 0 AS distance, CAST(0 AS decimal(38,0)) AS n_chains")
    used = index or edge_index(edges)
    wanted = spark.createDataFrame([(source, target)], "source bigint, target bigint")
    search = breadth_first(used, wanted, max_depth, wanted)
    levels = sinks.materialize(search.distances().select("node_id", "distance"), "levels")
    search.release()
    if index is None:
        used.release()
    hit = levels.filter(F.col("node_id") == target).first()
    if hit is None:
        return spark.createDataFrame([], SCHEMA)
    begins = levels.select(F.col("node_id").alias("src"), F.col("distance").alias("from"))
    ends = levels.select(F.col("node_id").alias("dst"), F.col("distance").alias("level"))
    onward = sinks.materialize(edges.join(begins, "src").join(ends, "dst").filter(F.col("level") == F.col("from") + 1)
                               .select("level", "src", "dst").distinct(), "onward-edges")

    def start(vertex: int) -> DataFrame:
        return spark.sql(f"SELECT {int(vertex)}L AS node_id, CAST(1 AS decimal(38,0)) AS n")

    def followed(level: int, counts: DataFrame, known: str, reached: str) -> DataFrame:
        return (onward.filter(F.col("level") == level).join(counts, F.col(known) == F.col("node_id"))
                .groupBy(F.col(reached).alias("node_id")).agg(F.sum("n").alias("n")))

    after = {hit.distance: start(target)}
    for level in range(hit.distance, 0, -1):
        after[level - 1] = sinks.materialize(followed(level, after[level], "dst", "src"), "chains-after")
    before, out = start(source), None
    for level in range(hit.distance + 1):
        if level:
            reached = followed(level, before, "src", "dst")
            before = sinks.materialize(reached.join(after[level].select("node_id"), "node_id", "left_semi"), "chains-before")
        row = before.join(after[level].withColumnRenamed("n", "onward"), "node_id").select(
            "node_id", F.lit(level).alias("distance"), (F.col("n") * F.col("onward")).cast("decimal(38,0)").alias("n_chains"))
        out = row if out is None else out.unionByName(row)
    return out
