"""Communities: groups of characters who appear with each other more than chance would have it.

The measure is modularity, the share of appearances inside communities less the share expected if
everyone kept their number of appearances but met at random. Characters start alone. Step by step
half of them, picked by a hash so that neighbours don't swap places, move to the neighbouring
community that gains most. When moves no longer help, each community becomes one vertex and the
search goes on with those, until merging them does not help either.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starling.sources import sinks

#: A level ends when two half steps raise the modularity by less than this.
LEAST_GAIN = 1e-3
MOST_STEPS = 20
#: Tables of more vertices are never broadcast: each step would send them through the driver again, about 26 bytes a vertex.
MOST_BROADCAST = 400_000


@dataclass
class Communities:
    """``members`` (``node_id, community_id``, the smallest member's id) and the ``modularity`` of the division."""

    members: DataFrame
    modularity: float


def appearance_links(edges: DataFrame) -> DataFrame:
    """``a, b, w``: how often two different vertices are listed together, once in each direction."""
    both = edges.filter("src != dst").select(F.explode(F.array(
        F.struct(F.col("src").alias("a"), F.col("dst").alias("b")),
        F.struct(F.col("dst").alias("a"), F.col("src").alias("b")))).alias("link"))
    return both.groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("w"))


def _moved(links: DataFrame, state: DataFrame, twice_all: int, step: int, seen: Observation,
           large: bool = False) -> DataFrame:
    """``state`` (``node, community, strength``) after half of its vertices moved where they gain most.

    ``seen`` gets ``inside``, the weight of links within communities, and ``squares``, the sum of each
    vertex's strength times its community's, both before the move. With ``large`` no table is broadcast.
    """
    def looked_up(table: DataFrame) -> DataFrame:
        return table.hint("merge") if large else table

    totals = state.groupBy("community").agg(F.sum("strength").alias("total"))
    near = (links.join(looked_up(state.select(F.col("node").alias("b"), "community")), "b")
            .select(F.col("a").alias("node"), "community", "w")
            .unionByName(state.select("node", "community", F.lit(0).cast("long").alias("w")))
            .groupBy("node", "community").agg(F.sum("w").alias("w")))
    own = state.select("node", F.col("community").alias("own"), "strength")
    choice = near.join(looked_up(totals), "community").join(looked_up(own), "node")
    stays = F.col("community") == F.col("own")
    others = F.col("total") - F.when(stays, F.col("strength")).otherwise(0)
    gain = F.col("w") - F.col("strength") * others.cast("double") / twice_all
    best = choice.withColumn("gain", gain).groupBy("node").agg(
        F.max(F.struct("gain", stays.alias("stays"), (-F.col("community")).alias("less"))).alias("best"),
        F.first("own").alias("own"), F.first("strength").alias("strength"),
        F.max(F.when(stays, F.col("w"))).alias("inside"),
        F.max(F.when(stays, F.col("total").cast("double") * F.col("strength"))).alias("square"))
    moves = F.pmod(F.xxhash64("node", F.lit(step // 2)), F.lit(2)) == step % 2
    return (best.observe(seen, F.sum("inside").alias("inside"), F.sum("square").alias("squares"))
            .select("node", F.when(moves, -F.col("best.less")).otherwise(F.col("own")).alias("community"), "strength"))


def _level(links: DataFrame, state: DataFrame, twice_all: int, loops: int) -> tuple[DataFrame, float]:
    """The best division that moving single vertices finds, and its modularity."""
    best, highest, earlier = state, float("-inf"), float("-inf")
    large = state.count() > MOST_BROADCAST
    for step in range(MOST_STEPS):
        seen = Observation(f"communities-{step}")
        after = sinks.materialize(_moved(links, state, twice_all, step, seen, large), "communities")
        found = seen.get
        modularity = (found["inside"] + loops) / twice_all - found["squares"] / twice_all**2
        if modularity > highest:
            best, highest = state, modularity
        if step % 2 == 0:
            if step and highest < earlier + LEAST_GAIN:
                break
            earlier = highest
        state = after
    return best, highest


def character_communities(edges: DataFrame) -> Communities:
    """Divide the vertices of ``edges`` (``src, dst``) into communities; direction does not matter.

    Weights are whole numbers and ties go to the smaller id, so every run gives the same division. A
    vertex linked with no other is a community of its own. Without any link the modularity is 0.
    """
    links = sinks.materialize(appearance_links(edges), "appearance-links")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("node_id")).distinct()
    twice_all = links.agg(F.sum("w")).first()[0]
    members = sinks.materialize(vertices.withColumn("community", F.col("node_id")), "community-members")
    if not twice_all:
        return Communities(members.withColumnRenamed("community", "community_id"), 0.0)
    state = sinks.materialize(links.groupBy(F.col("a").alias("node")).agg(F.sum("w").alias("strength"))
                              .select("node", F.col("node").alias("community"), "strength"), "communities")
    modularity, loops = float("-inf"), 0
    while True:
        state, reached = _level(links, state, twice_all, loops)
        if reached < modularity + LEAST_GAIN:
            break
        modularity = reached
        moved = state.select(F.col("node").alias("community"), F.col("community").alias("to"))
        members = sinks.materialize(members.join(moved, "community", "left").select(
            "node_id", F.coalesce("to", "community").alias("community")), "community-members")
        ends = [state.select(F.col("node").alias(end), F.col("community").alias(f"of_{end}")) for end in "ab"]
        merged = sinks.materialize(links.join(ends[0], "a").join(ends[1], "b").groupBy(
            F.col("of_a").alias("a"), F.col("of_b").alias("b")).agg(F.sum("w").alias("w")), "appearance-links")
        loops += merged.filter("a = b").agg(F.coalesce(F.sum("w"), F.lit(0))).first()[0]
        links = merged.filter("a != b")
        state = sinks.materialize(state.groupBy("community").agg(F.sum("strength").alias("strength"))
                                  .select(F.col("community").alias("node"), "community", "strength"), "communities")
    names = members.groupBy("community").agg(F.min("node_id").alias("community_id"))
    return Communities(members.join(names, "community").select("node_id", "community_id"), modularity)
