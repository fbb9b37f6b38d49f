"""Groups of vertices that can all reach each other along directed edges.

In each phase every vertex gets a random rank and learns the lowest-ranked vertex that reaches it, and
the lowest-ranked one that it reaches. Where both are the same, the vertex is in that one's group.
Members of one group always learn the same two, so edges between vertices that learned different ones
lie in no group and go. New ranks then split what is left, until no edge is left.

The lowest rank travels along the edges and also jumps: who is reached by x is reached by whatever
reaches x. So even a long cycle takes few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starling.sources import sinks


def _lowest_reaching(links: DataFrame, phase: int) -> DataFrame:
    """``node_id, lowest``: for each vertex of ``links`` the one with the lowest rank among those that reach it."""
    own = F.struct(F.xxhash64("node_id", F.lit(phase)).alias("rank"), F.col("node_id").alias("id"))
    state = sinks.materialize(links.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()
                              .select("node_id", own.alias("lowest")), "reaching")
    step, changed = 0, 1
    while changed:
        step += 1
        along = links.join(state, F.col("src") == F.col("node_id")).select(F.col("dst").alias("node_id"), "lowest")
        further = state.select(F.col("node_id").alias("through"), F.col("lowest").alias("beyond"))
        jumped = (state.filter("lowest.id != node_id").join(further, F.col("lowest.id") == F.col("through"))
                  .select("node_id", F.col("beyond").alias("lowest")))
        before = state.select("node_id", "lowest", F.col("lowest").alias("before"))
        seen = Observation(f"reaching-{phase}-{step}")
        state = sinks.materialize(
            before.unionByName(along.unionByName(jumped), allowMissingColumns=True).groupBy("node_id")
            .agg(F.min("lowest").alias("lowest"), F.min("before").alias("before"))
            .observe(seen, F.count_if(F.col("lowest") < F.col("before")).alias("changed"))
            .select("node_id", "lowest"), "reaching")
        changed = seen.get["changed"]
    return state.select("node_id", F.col("lowest.id").alias("lowest"))


def mutually_reachable(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``node_id, group_id`` (the group's smallest member) for the vertices of ``edges`` (``src, dst``) and ``nodes``.

    A vertex that shares paths both ways with no other is a group of its own.
    """
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("node_id"))
    vertices = (vertices if nodes is None else vertices.union(nodes.select("node_id"))).distinct()
    links = sinks.materialize(edges.filter("src != dst").select("src", "dst").distinct(), "directed-links")
    found, phase = None, 0
    while not links.isEmpty():
        phase += 1
        turned = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        learned = sinks.materialize(
            _lowest_reaching(links, phase).withColumnRenamed("lowest", "before")
            .join(_lowest_reaching(turned, phase).withColumnRenamed("lowest", "after"), "node_id"), "learned")
        settled = learned.filter("before = after").select("node_id", F.lit(phase).alias("phase"), F.col("before").alias("of"))
        found = settled if found is None else found.unionByName(settled)
        open_ends = learned.filter("before != after")
        ends = [open_ends.select(F.col("node_id").alias(end), F.struct("before", "after").alias(f"{end}_learned"))
                for end in ("src", "dst")]
        links = sinks.materialize(links.join(ends[0], "src").join(ends[1], "dst")
                                  .filter("src_learned = dst_learned").select("src", "dst"), "directed-links")
    if found is None:
        return vertices.withColumn("group_id", F.col("node_id"))
    names = found.groupBy("of").agg(F.min("node_id").alias("group_id"))
    grouped = found.join(names, "of").select("node_id", "group_id")
    return vertices.join(grouped, "node_id", "left").select("node_id", F.coalesce("group_id", "node_id").alias("group_id"))
