"""Distances from and to a few well-connected characters, which bound the separation of any two.

A path through a landmark is an upper bound. The triangle inequality gives lower bounds, and a
landmark that reaches one character and not the other can rule a path out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.operators.graph import breadth_first, edge_index, out_degrees
from starling.sources import sinks

LANDMARKS = 10
NO_LIMIT = 2**31 - 1


def landmark_distances(edges: DataFrame, k: int = LANDMARKS) -> DataFrame:
    """``landmark, node_id, from_landmark, to_landmark`` for the ``k`` vertices that most edges leave.

    One row for each vertex joined to the landmark by a directed path; a distance is null where there
    is no path that way. All landmarks are searched from together, once along the edges and once against them.
    """
    chosen = sinks.materialize(out_degrees(edges).orderBy(F.desc("out_degree"), "src").limit(k)
                               .select(F.col("src").alias("source")), "landmarks")
    found = []
    for way, name in ((edges, "from_landmark"), (edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), "to_landmark")):
        index = edge_index(way)
        search = breadth_first(index, chosen, NO_LIMIT)
        found.append(sinks.materialize(search.distances().select(
            F.col("source").alias("landmark"), "node_id", F.col("distance").alias(name)), "landmark-distances"))
        search.release()
        index.release()
    return found[0].join(found[1], ["landmark", "node_id"], "full")


def separation_bounds(distances: DataFrame, pairs: DataFrame) -> DataFrame:
    """``source, target, least, most, apart`` for distinct ``source, target`` rows, from stored distances alone.

    The separation is at least ``least`` and at most ``most`` (null when no landmark joins the two).
    ``apart`` says that there is certainly no path, and ``least`` is null then. A vertex that no landmark
    knows leaves the bounds open: 1 (0 to itself) and null.
    """
    ends = [pairs.join(distances.select("landmark", F.col("node_id").alias(end), F.col("from_landmark").alias(f"{end}_from"),
                                        F.col("to_landmark").alias(f"{end}_to")), end) for end in ("source", "target")]
    rows = ends[0].join(ends[1], ["source", "target", "landmark"], "full")
    least = F.greatest(F.col("target_from") - F.col("source_from"), F.col("source_to") - F.col("target_to"))
    apart = (F.col("source_from").isNotNull() & F.col("target_from").isNull()) | (
        F.col("target_to").isNotNull() & F.col("source_to").isNull())
    bounds = rows.groupBy("source", "target").agg(
        F.max(least).alias("least"), F.min(F.col("source_to") + F.col("target_from")).alias("most"), F.bool_or(apart).alias("apart"))
    same = F.col("source") == F.col("target")
    open_least = F.greatest(F.coalesce("least", F.lit(1)), F.lit(1))
    is_apart = ~same & F.coalesce("apart", F.lit(False))
    return pairs.join(bounds, ["source", "target"], "left").select(
        "source", "target", F.when(same, 0).when(~is_apart, open_least).alias("least"),
        F.when(same, 0).otherwise(F.col("most")).alias("most"), is_apart.alias("apart"))
