"""Keep the contract table current from the contract feed read as a stream.

Each micro-batch's valid rows are merged into a :class:`ContractTable`, which
records the files they came from. Files that are read again, after a failure or
with a new checkpoint, are recognised and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframes.operators.upsert import ContractTable
from riskframes.operators.validate import CONTRACT_COLUMNS, check_contracts
from riskframes.schemas import CONTRACTS


def contract_upsert_stream(
    spark: SparkSession, source: str, table: ContractTable, checkpoint: str, max_files_per_trigger: int | None = None,
    file_glob: str | None = None
) -> StreamingQuery:
    reader = spark.readStream.schema(CONTRACTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    valid = check_contracts(reader.parquet(source).withColumn("_file", F.col("_metadata.file_path"))).filter("is_valid").select(*CONTRACT_COLUMNS, "_file")

    def merge(batch: DataFrame, epoch_id: int) -> None:
        table.merge_files(batch, "_file")

    return (
        valid.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(merge)
        .trigger(availableNow=True)
        .start()
    )
