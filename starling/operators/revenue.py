"""Which customers bring in most of the revenue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starling.functions.positions import with_position
from starling.operators.summaries import customer_totals
from starling.sources import sinks

#: Customers that one task adds up in a row.
BLOCK = 100_000


def customer_revenue_classes(orders: DataFrame, block: int = BLOCK) -> DataFrame:
    """``rank, customer_id, total, running_total, class``, from the largest spender down.

    Class A is everyone before whom less than 80% of all revenue was reached, B less than 95%, C the
    rest; without revenue everyone is C. Running totals are taken within blocks of ranks and over the
    sums of the blocks, so no task reads all customers.
    """
    ranked = sinks.materialize(with_position(customer_totals(orders), [F.desc("total"), F.asc("customer_id")], "rank")
                               .withColumn("block", F.floor((F.col("rank") - 1) / block)), "ranked-customers")
    blocks = ranked.groupBy("block").agg(F.sum("total").alias("sum"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("sum").over(earlier), F.lit(Decimal(0))).alias("before"))
    inside = Window.partitionBy("block").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    revenue = ranked.agg(F.sum("total")).first()[0] or Decimal(0)
    running = (F.col("before") + F.sum("total").over(inside)).cast("decimal(38,2)")
    reached = F.col("running_total") - F.col("total")
    kind = F.when(F.lit(revenue <= 0), "C").when(reached < F.lit(revenue * Decimal("0.8")), "A").when(
        reached < F.lit(revenue * Decimal("0.95")), "B").otherwise("C")
    return (ranked.join(blocks, "block").withColumn("running_total", running)
            .select(F.col("rank").cast("long").alias("rank"), "customer_id", "total", "running_total", kind.alias("class")))
