"""Corpus jobs: each runs one operator over a table of a data folder and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframes.llm import bpe, licenses, mixing, near_text, near_vectors, packing, quality, sharding, token_counts, toxicity, warc, whitening
from riskframes.llm.work import work_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, encoded and decoded again."""
    return bpe.encoding_digests(_table(spark, data_dir, "documents"))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality.quality_report(_table(spark, data_dir, "documents"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 40 shards."""
    placed = sharding.shuffle_into_shards(_table(spark, data_dir, "documents"), shards=40)
    return placed.selectExpr("doc_id", "size", "text_crc32", "'rows' AS law", "shard", "slot", "CAST(NULL AS INT) AS grown_shard")


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in each document, with the sentences that gave them away."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives in the shared folder, and report what reading them back gives."""
    path = work_dir(spark, "warc")
    warc.write_archive(_table(spark, data_dir, "pages"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(name, r"^urn:page:(-?\d+)$", 1).cast("long")

    read = warc.reassemble(warc.read_records(spark, path))
    return read.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), page("refers_to").alias("refers_to"), "intact")


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, linked by a similarity of 0.85 or more."""
    return near_text.near_duplicates(_table(spark, data_dir, "documents"), percent=85)


def group_near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group and number of links of every embedding."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples behind it."""
    return toxicity.toxicity_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


GRID = 64  # steps per unit
GRID_OFFSET = 1_000_000
GRID_LIMIT = 2.0**40  # larger entries count as this


def whiten_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 main components of every embedding, whitened, on a grid of whole numbers.

    Embeddings that are null or hold null or non-finite entries are left out.
    """
    rows = _table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    finite = rows.where(F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))))
    grid = F.transform("vector", lambda x: F.floor(F.least(F.greatest(x * GRID, F.lit(-GRID_LIMIT)), F.lit(GRID_LIMIT))) + GRID_OFFSET)
    return whitening.whiten(finite.select("vec_id", grid.alias("vector")))


MIX_WEIGHTS = (3, 1, 2)  # of the sources in order, over and over


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    docs = _table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).alias("size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # one row per source
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, MIX_WEIGHTS)), (place % len(MIX_WEIGHTS) + 1).cast("int")).alias("weight"))
    mixed = mixing.mix(sized, weights)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
