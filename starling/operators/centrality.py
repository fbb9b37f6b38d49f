"""Importance of characters: the share of an endless random walk that each one gets.

The walk follows a random edge with probability ``FOLLOW`` and otherwise, or where no edge leaves,
jumps to a random vertex. The scores are proportional to ``y = 1 + FOLLOW * (what edges bring)``: the
jumps give every vertex the same, so they need no sums of their own, and a last division makes the
scores add up to 1.

``y`` is a series of ever smaller terms, one step along the edges each. When every vertex's terms
shrink by factors between ``least`` and ``most`` over two steps, they do so for good, and the sum of
all terms to come lies between two geometric series. (Over one step the factors need not settle: in
a star, weight swings between the hub and the rest.) The search ends when these two bounds agree
closely enough for every vertex.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starling.operators.graph import EdgeIndex, edge_index, leaving
from starling.sources import sinks

FOLLOW = 0.85
TOLERANCE = 1e-4


def character_importance(edges: DataFrame, nodes: DataFrame | None = None, index: EdgeIndex | None = None,
                         tolerance: float = TOLERANCE) -> DataFrame:
    """``node_id, score`` for every vertex of ``edges`` (``src, dst``; repeats are separate edges) and
    of ``nodes`` (``node_id``), where vertices without edges can be named.

    Each score is exact up to about twice the relative ``tolerance``. Each step shuffles one partial sum for
    each vertex and task, and stores one row for each vertex; a vertex with very many edges is spread
    over tasks by the edge index.
    """
    used = index or edge_index(edges)
    out_degrees = edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("out"))
    named = edges.select(F.col("dst").alias("node_id"))
    named = named if nodes is None else named.union(nodes.select("node_id"))
    vertices = out_degrees.unionByName(named.withColumn("out", F.lit(0).cast("long")))
    state = sinks.materialize(vertices.groupBy("node_id").agg(F.max("out").alias("out")).select(
        "node_id", "out", *[F.lit(1.0).alias(c) for c in ("total", "term", "before")]), "importance")
    step, rest = 0, 0.0
    while not state.isEmpty():
        brought = leaving(state.filter("out > 0").select("node_id", (F.col("term") * FOLLOW / F.col("out")).alias("share")), used)
        zero = F.lit(0.0)
        moved = (state.withColumn("brought", zero)
                 .unionByName(brought.select(F.col("dst").alias("node_id"), F.lit(0).cast("long").alias("out"),
                                             *[zero.alias(c) for c in ("total", "term", "before")],
                                             F.col("share").alias("brought")))
                 .groupBy("node_id").agg(*[F.sum(c).alias(c) for c in ("out", "total", "term", "before", "brought")]))
        step += 1
        seen = Observation(f"importance-{step}")
        shrunk = F.col("brought") / F.when(F.col("before") > 0, F.col("before"))  # a term stays 0 once it is 0
        state = sinks.materialize(
            moved.withColumn("total", F.col("total") + F.col("brought"))
            .observe(seen, F.min(shrunk).alias("least"), F.max(shrunk).alias("most"),
                     F.max((F.col("brought") + F.col("term")) / F.col("total")).alias("largest"))
            .select("node_id", "out", "total", F.col("brought").alias("term"), F.col("term").alias("before")), "importance")
        least, most, largest = (seen.get[k] or 0.0 for k in ("least", "most", "largest"))
        if most < 1 and step > 1:
            low, high = least / (1 - least), most / (1 - most)
            if largest * (high - low) / 2 <= tolerance:
                rest = (low + high) / 2
                break
    if index is None:
        used.release()
    weight = F.col("total") + (F.col("term") + F.col("before")) * rest
    whole = state.agg(F.sum(weight)).first()[0] or 1.0
    return state.select("node_id", (weight / whole).alias("score"))
