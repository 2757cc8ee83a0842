"""Append newly arrived quotes to a bronze table, dropping re-sent copies.

A row is dropped when a kept row with the same id arrived at most ``window``
earlier, or at the same instant; a copy sent later than that is kept as a
further row. The table itself is the memory: every micro-batch is held against
the rows already kept around its own arrival times. So files may come in any
order, however late, and nothing is lost; and rows that are read again, after a
failure or with a new checkpoint, find themselves in the table and are dropped.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

FILES_PER_BATCH = 256


def _kept_times(arrivals: Column, window: timedelta) -> Column:
    """Of one id's sorted ``(time, kept)`` arrivals, the times of the new rows to keep."""
    start = F.struct(F.lit(None).cast("timestamp").alias("last"), F.array().cast("array<timestamp>").alias("new"))

    def step(state: Column, row: Column) -> Column:
        late_enough = state["last"].isNull() | (row["time"] > state["last"] + F.lit(window))
        return (
            F.when(row["kept"], F.struct(row["time"].alias("last"), state["new"].alias("new")))
            .when(late_enough, F.struct(row["time"].alias("last"), F.array_append(state["new"], row["time"]).alias("new")))
            .otherwise(state)
        )

    return F.aggregate(arrivals, start, step, lambda state: state["new"])


def new_rows(batch: DataFrame, table: DataFrame, key: str, ts_col: str = "ingestion_ts", window: timedelta = timedelta(hours=24)) -> DataFrame:
    """The rows of ``batch`` to append to ``table``, by the rule above.

    Of several rows with one id and arrival time, one is kept. Only ids and
    times are grouped: equal times of an id count once.
    """
    seen = batch.agg(F.min(ts_col).alias("first"), F.max(ts_col).alias("last")).first()
    if seen["first"] is None:
        return batch.limit(0)
    near = table.where(F.col(ts_col).between(seen["first"] - window, seen["last"]))
    # kept rows sort before new ones of the same time
    fresh = batch.select(F.col(key).alias("_id"), F.col(ts_col).alias("time"), F.lit(False).alias("kept")).distinct()
    stored = near.select(F.col(key).alias("_id"), F.col(ts_col).alias("time"), F.lit(True).alias("kept")).join(fresh.select("_id").distinct(), "_id", "left_semi")
    arrivals = fresh.union(stored).groupBy("_id").agg(F.collect_list(F.struct("time", (~F.col("kept")).alias("new"), "kept")).alias("rows"))
    keep = arrivals.select("_id", F.explode(_kept_times(F.sort_array("rows"), window)).alias("_time"))
    return batch.dropDuplicates([key, ts_col]).join(keep, (F.col(key) == F.col("_id")) & (F.col(ts_col) == F.col("_time")), "left_semi")


def incremental_ingest(
    spark: SparkSession,
    source: str,
    schema: StructType,
    key: str,
    table_path: str,
    checkpoint: str,
    window: timedelta = timedelta(hours=24),
    max_files_per_trigger: int = FILES_PER_BATCH,
    file_glob: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Stream files under ``source`` into the bronze table at ``table_path``."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    spark.createDataFrame([], schema).write.mode("append").parquet(table_path)  # so that there is a table to look at

    def append(batch: DataFrame, epoch_id: int) -> None:
        table = batch.sparkSession.read.schema(schema).parquet(table_path)
        new_rows(batch, table, key, window=window).write.mode("append").parquet(table_path)

    writer = reader.parquet(source).writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 minutes")
    return writer.start()
