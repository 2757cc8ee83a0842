"""Commodity prices in each quoted currency, joined as price and FX quotes arrive.

Both feeds run in one stream, which keeps the first arrival of every commodity or
currency and day. That state is bounded by the calendar, not by the feeds, and it
can't be changed by copies, corrections or rows that are read twice. After each
batch, prices and rates that arrived close enough to each other are joined, and
the small result is published whole. So it doesn't matter how far one feed is
read ahead of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframes.operators.validate import check_fx, check_prices
from riskframes.schemas import COMMODITY_QUOTES, FX_QUOTES
from riskframes.sources.lake import Lake

HOURS_APART = 24


def first_arrivals(prices: DataFrame, rates: DataFrame) -> DataFrame:
    """The clean value of every commodity and currency per day: the one that arrived first."""

    def slim(checked: DataFrame, kind: str, code: str, value: str, quote_id: str) -> DataFrame:
        return checked.where("is_valid").select(F.lit(kind).alias("kind"), F.col(code).alias("code"), "price_date", F.struct("ingestion_ts", F.col(quote_id).alias("id"), F.col(value).alias("value")).alias("quote"))

    both = slim(check_prices(prices), "price", "commodity", "price_usd", "price_id").union(slim(check_fx(rates), "rate", "currency", "rate_to_usd", "fx_id"))
    return both.groupBy("kind", "code", "price_date").agg(F.min("quote").alias("first"))


def local_prices(arrivals: DataFrame, hours: int = HOURS_APART) -> DataFrame:
    """Every price in every currency whose rate for the same day arrived within ``hours`` of it, before or after."""

    def side(kind: str, code: str, value: str) -> DataFrame:
        return arrivals.where(F.col("kind") == kind).select("price_date", F.col("code").alias(code), F.col("first.value").alias(value), F.unix_micros("first.ingestion_ts").alias(f"_{kind}"))

    near = F.abs(F.col("_price") - F.col("_rate")) <= hours * 3_600_000_000
    joined = side("price", "commodity", "price_usd").join(side("rate", "currency", "rate_to_usd"), "price_date").where(near)
    return joined.select("commodity", "price_date", "currency", "price_usd", "rate_to_usd", (F.col("price_usd") / F.col("rate_to_usd")).alias("price_local"))


def local_price_stream(
    spark: SparkSession, price_source: str, rate_source: str, lake: Lake, name: str, max_files_per_trigger: int = 256, price_glob: str | None = None, rate_glob: str | None = None
) -> StreamingQuery:
    """Keep table ``{name}/table`` current with the quote files under both sources; its folder also holds the stream's progress."""

    def read(source, schema, glob):
        reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
        return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(source)

    arrivals = first_arrivals(read(price_source, COMMODITY_QUOTES, price_glob), read(rate_source, FX_QUOTES, rate_glob))

    def publish(state: DataFrame, number: int) -> None:
        state.persist()
        lake.write(local_prices(state), f"{name}/table")
        state.unpersist()

    return arrivals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", f"{lake.path(name)}/progress").trigger(availableNow=True).start()
