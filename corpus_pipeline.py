"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; ``run``
writes every stage's result as Parquet in the shared checkpoint folder and hands
a scan of it to the next one. All stages but the last keep the documents'
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframes.llm import near_text, packing, quality, toxicity
from riskframes.llm.work import store


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, alone and by their host."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are unlike the labelled toxic ones."""
    return toxicity.keep_civil(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 or more."""
    return near_text.keep_one_of_each(docs, percent=80)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of the remaining documents lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [("quality", drop_low_quality), ("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name)
    return docs
