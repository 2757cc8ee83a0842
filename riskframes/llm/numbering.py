"""Gapless row numbers over any number of rows, without one global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 1024


def number_rows(df: DataFrame, name: str, order_by: Sequence[str], within: Sequence[str] = (), lanes: int = LANES) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps, separately for each value of ``within``.

    Rows are dealt to ``lanes`` by a hash of ``order_by`` and numbered within
    their lane; a lane then starts where the lanes before it end. Only the
    lanes' row counts meet in one place (at most ``lanes`` per group), so a
    group may hold any share of the rows. The numbers depend on the rows alone,
    not on how they are partitioned; rows equal in ``order_by`` should be equal
    altogether. ``df`` is read twice: pass a stored table.
    """
    keys = [*within, "_lane"]
    laned = df.withColumn("_lane", F.pmod(F.xxhash64(*order_by), F.lit(lanes)))
    before = Window.partitionBy(*within).orderBy("_lane").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        laned.groupBy(*keys)
        .agg(F.count("*").alias("_rows"))
        .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    in_lane: Column = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1
    return laned.withColumn("_at", in_lane).join(starts, keys).withColumn(name, F.col("_start") + F.col("_at")).drop("_lane", "_at", "_start")
