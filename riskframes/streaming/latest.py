"""A live table of each commodity's latest clean price.

Quotes are validated as in the batch cleaner; a streaming aggregate keeps,
per commodity, the minimum of ``(-day(price_date), ingestion_ts, price_id,
price_usd)``: the newest date, and within it the first arrival. That is the
clean row at the commodity's latest date, so a late quote for an older date
never wins and a late quote for a newer date does. The state is one row per
commodity; each trigger rewrites the (six-row) result table whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframes.operators.validate import check_prices
from riskframes.schemas import COMMODITY_QUOTES

LATEST_COLUMNS = ["commodity", "price_date", "price_usd", "price_id"]


def latest_prices(quotes: DataFrame) -> DataFrame:
    """Latest clean price per commodity (stream or batch input)."""
    valid = check_prices(quotes).filter("is_valid")
    best = F.min(
        F.struct(
            (-F.unix_date("price_date")).alias("_neg_day"),
            F.col("ingestion_ts"),
            F.col("price_id"),
            F.col("price_usd"),
            F.col("price_date"),
        )
    )
    return valid.groupBy("commodity").agg(best.alias("_b")).select(
        "commodity", "_b.price_date", "_b.price_usd", "_b.price_id"
    )


def latest_price_stream(
    spark: SparkSession, source: str, table_path: str, checkpoint: str, max_files_per_trigger: int | None = None,
    file_glob: str | None = None
) -> StreamingQuery:
    """Keep ``table_path`` equal to the latest clean price per commodity."""
    reader = spark.readStream.schema(COMMODITY_QUOTES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    agg = latest_prices(reader.parquet(source))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.select(*LATEST_COLUMNS).write.mode("overwrite").parquet(table_path)

    return (
        agg.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
