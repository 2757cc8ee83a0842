"""Scan a raw feed with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskframes.schemas import FEEDS


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_pattern(data_dir: str, name: str) -> str:
    """A pattern that matches the feed's path only, as source of a stream.

    A feed may be one file or a folder of files. Streams take a folder or a
    pattern, but not the path of a file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read feed ``name`` (``commodity_quotes``, ``contracts`` ...) from ``data_dir``.

    The declared schema is imposed, so a type drift in the files fails the scan
    instead of silently changing column types; column pruning and filter
    pushdown reach the Parquet reader as usual.
    """
    if name not in FEEDS:
        raise KeyError(f"unknown feed {name!r}; expected one of {sorted(FEEDS)}")
    return spark.read.schema(FEEDS[name]).parquet(feed_path(data_dir, name))
