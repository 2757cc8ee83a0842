"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from riskframes.session import checkpoint_root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder path under the shared checkpoint folder, for one run's files."""
    return f"{checkpoint_root(spark)}/corpus-work/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet and return a scan of it.

    Later stages then read the stored rows: nothing is computed twice, and the
    loss of an executor costs no more than the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
