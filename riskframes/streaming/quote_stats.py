"""Hourly statistics of the price feed as it arrives, with late quotes set apart.

Every micro-batch is reduced to partial statistics per hour, source and commodity
and stored under its number. Partial statistics merge in any order, so no state is
held between batches, and files may arrive in any order. A batch that is repeated
after a failure replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframes.operators.validate import check_prices
from riskframes.schemas import COMMODITY_QUOTES
from riskframes.sources.lake import Lake

LATE_AFTER_HOURS = 48  # from the start of the quote's own day
STATS = "hour_start timestamp, source string, commodity string, quotes long, total_usd double, min_price_usd double, max_price_usd double, batch long"
LATE_COLUMNS = ["price_id", "commodity", "price_date", "price_usd", "source", "ingestion_ts"]


def is_late() -> Column:
    return F.col("ingestion_ts") >= F.col("price_date").cast("timestamp") + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")


def hourly(quotes: DataFrame) -> DataFrame:
    """Partial statistics of valid quotes per hour of arrival, source and commodity."""
    return quotes.groupBy(F.window("ingestion_ts", "1 hour").start.alias("hour_start"), "source", "commodity").agg(
        F.count(F.lit(1)).alias("quotes"), F.sum("price_usd").alias("total_usd"), F.min("price_usd").alias("min_price_usd"), F.max("price_usd").alias("max_price_usd")
    )


def quote_stats_stream(spark: SparkSession, source: str, lake: Lake, name: str, max_files_per_trigger: int = 256, file_glob: str | None = None) -> StreamingQuery:
    """Keep tables ``{name}/hours`` and ``{name}/late`` current with the quote files under ``source``.

    The stream's progress lies in the same folder, so it can't part from its tables.
    """
    reader = spark.readStream.schema(COMMODITY_QUOTES).option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    valid = check_prices(reader.parquet(source)).where("is_valid").select(*LATE_COLUMNS)

    def add(batch: DataFrame, number: int) -> None:
        batch = batch.withColumn("batch", F.lit(number).cast("long")).persist()
        lake.write(batch.where(is_late()), f"{name}/late", partition_by=["batch"])
        lake.write(hourly(batch.where(~is_late())).withColumn("batch", F.lit(number).cast("long")), f"{name}/hours", partition_by=["batch"])
        batch.unpersist()

    return valid.writeStream.foreachBatch(add).option("checkpointLocation", f"{lake.path(name)}/progress").trigger(availableNow=True).start()


def quote_stats(lake: Lake, name: str) -> DataFrame:
    """The statistics of all batches so far, merged."""
    parts = lake.read(f"{name}/hours", schema=STATS)
    merged = parts.groupBy("hour_start", "source", "commodity").agg(
        F.sum("quotes").alias("quotes"), F.sum("total_usd").alias("_total"), F.min("min_price_usd").alias("min_price_usd"), F.max("max_price_usd").alias("max_price_usd")
    )
    return merged.select("hour_start", "source", "commodity", "quotes", (F.col("_total") / F.col("quotes")).alias("avg_price_usd"), "min_price_usd", "max_price_usd")
