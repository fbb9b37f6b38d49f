"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starling.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node that ``links`` (two long columns) joins to another.

    The component is the smallest node that can be reached. Alternating large-star and small-star
    steps turn every component into a star around that node in about as many rounds as the
    logarithm of its size. Each round is a stored table, and only its size and checksum come to the
    driver. Links of a node to itself and repeated links change nothing.
    """
    a, b = links.columns
    high, low = F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    edges = stored(links.filter(F.col(a) != F.col(b)).select(high, low).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38, 0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("to")).select(
            F.col("high").alias("of"), F.least("high", "to").alias("to"))
        large = (both.join(least, F.col("high") == F.col("of")).filter("low > high")
                 .select(F.col("low").alias("high"), F.col("to").alias("low")).distinct())
        roots = large.groupBy("high").agg(F.min("low").alias("to"))
        small = (large.join(roots, "high").filter("low != to")
                 .select(F.col("low").alias("high"), F.col("to").alias("low")))
        edges = stored(small.unionByName(roots.select("high", F.col("to").alias("low"))).distinct(), "links")
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))
