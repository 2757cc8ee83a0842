"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframes.llm.work import store


def _mark(links: DataFrame) -> tuple:
    """Row count and an order-free checksum: equal exactly when no link has moved."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """One row ``(node, component)`` per linked node; the component is its smallest reachable node.

    Large and small stars alternate: every node hangs its larger, then its
    smaller neighbours under the smallest neighbour it knows, until nothing
    moves (a few rounds, logarithmic in the longest chain). Each round is two
    joins against one row per node, which Spark can split when a node has very
    many links; nothing is collected. Nulls and links of a node to itself are
    ignored; an empty table gives an empty result.
    """
    pairs = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(F.col(a).isNotNull() & F.col(b).isNotNull())
    now = store(pairs.where("high > low").distinct(), "links")
    mark = _mark(now)
    while mark[0]:
        around = now.union(now.select("low", "high")).toDF("low", "near")
        smallest = around.groupBy("low").agg(F.min("near").alias("least")).withColumn("least", F.least("least", "low"))
        large = now.join(smallest, "low").select("high", F.col("least").alias("low")).where("high > low").distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(lowest, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low")
        after = store(moved.union(lowest.toDF("high", "low")).distinct(), "links")
        last, mark, now = mark, _mark(after), after
        if mark == last:
            break
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(now.select("low", "low").distinct())
