"""Exact ranks over a whole table, without bringing it into one task.

Amounts are counted per value and spread over ranges of values. Only the totals of
the ranges, one row each, are added up in one place; a running total within its
range then gives each value its place in the whole.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_ranges(rows: DataFrame, value: str) -> DataFrame:
    """``(value, rows, amount, part)``: every different value, how many rows hold it, their exact sum and its range.

    Values are cents. Store the result before :func:`ranked` reads it, so that
    every value keeps its range.
    """
    counted = rows.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col(value).cast("decimal(38,2)")).alias("amount"))
    return counted.repartitionByRange("value").withColumn("part", F.spark_partition_id())


def ranked(ranges: DataFrame) -> DataFrame:
    """``(value, size_rank, percentile, cumulative_share_pct)`` for every value of stored ranges, the largest first in rank.

    ``percentile`` is the share of the other rows that are smaller, and
    ``cumulative_share_pct`` what all rows at least as large hold of the total
    (null if the total is 0).
    """
    totals = ranges.groupBy("part").agg(F.sum("rows").alias("rows"), F.sum("amount").alias("amount")).orderBy("part").collect()  # one row per range
    before, count, amount = [], 0, Decimal(0)
    for part in totals:
        before.append((part["part"], count, amount))
        count, amount = count + part["rows"], amount + part["amount"]
    starts = ranges.sparkSession.createDataFrame(before, "part int, rows_before long, amount_before decimal(38,2)")
    smaller = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    placed = ranges.join(F.broadcast(starts), "part").select(
        "value",
        "rows",
        (F.col("rows_before") + F.coalesce(F.sum("rows").over(smaller), F.lit(0))).alias("smaller"),
        (F.col("amount_before") + F.coalesce(F.sum("amount").over(smaller), F.lit(0))).cast("decimal(38,2)").alias("amount_smaller"),
    )
    at_least = (F.lit(amount).cast("decimal(38,2)") - F.col("amount_smaller")).cast("double")
    return placed.select(
        "value",
        (F.lit(count) - F.col("smaller") - F.col("rows") + 1).alias("size_rank"),
        (F.col("smaller") / F.lit(float(max(count - 1, 1)))).alias("percentile"),
        F.when(F.lit(amount != 0), 100 * at_least / F.lit(float(amount or 1))).alias("cumulative_share_pct"),
    )


def contract_percentiles(impacts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Where each contract stands in the whole book by notional; equal notionals share their figures."""
    ranks = ranked(ranges).withColumnRenamed("value", "notional_usd")
    return impacts.select("contract_id", "notional_usd").join(ranks, "notional_usd").select("contract_id", "notional_usd", "size_rank", "percentile", "cumulative_share_pct")
