"""Headed CSV files of the feeds.

Layout: one header line; strings quoted where they need it, with embedded quotes doubled; NULL
as an empty unquoted field and the empty string as ``""``; ISO dates;
ISO timestamps with microseconds and a UTC offset. Reading never infers
types: the declared schema of the feed is imposed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframes.schemas import COMMODITY_QUOTES, CONTRACTS, FX_QUOTES
from riskframes.sources.lake import Lake

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
CORRUPT_COLUMN = "_corrupt_record"

def _until(schema: T.StructType, last: str) -> T.StructType:
    """The schema's columns up to and including ``last``."""
    return T.StructType(schema.fields[: schema.names.index(last) + 1])


# What market desks send as files: the feeds without the columns that loading adds.
LAYOUTS = {
    "prices": _until(COMMODITY_QUOTES, "source"),
    "contracts": _until(CONTRACTS, "status"),
    "fx_rates": _until(FX_QUOTES, "source"),
}

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": TIMESTAMP_FORMAT,
    "multiLine": "true",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` in the headed CSV layout (strings quoted where they need it)."""
    (
        df.write.mode("overwrite")
        .options(**_COMMON)
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("escapeQuotes", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_feed_csv(
    spark: SparkSession, path: str, schema: T.StructType = CONTRACTS, on_malformed: str = "fail"
) -> DataFrame | tuple[DataFrame, DataFrame]:
    """Read CSV files of one feed under ``path`` with its declared schema.

    The header says which columns the files hold and in what order; columns of
    the schema that they lack are null. A column that the schema doesn't know
    is an error, since its values would be lost.

    ``on_malformed="fail"`` (default) fails the read on the first malformed
    line. ``on_malformed="reject"`` returns ``(rows, rejects)`` where
    ``rejects`` holds the raw text of every malformed line, so none is lost
    silently.
    """
    # The parser yields NULL for an unquoted empty field by itself; a NUL sentinel as
    # ``nullValue`` keeps a quoted empty field as the empty string instead of NULL.
    reader = (
        spark.read.options(**_COMMON)
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
    )
    header = spark.read.options(**_COMMON).csv(path).columns
    if unknown := [c for c in header if c not in schema.names]:
        raise ValueError(f"columns that the feed doesn't have: {', '.join(unknown)}")
    held = T.StructType([schema[c] for c in header])
    columns = [F.col(f.name) if f.name in header else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
    if on_malformed == "fail":
        return reader.schema(held).option("mode", "FAILFAST").csv(path).select(*columns)
    if on_malformed != "reject":
        raise ValueError("on_malformed must be 'fail' or 'reject'")
    with_corrupt = T.StructType(held.fields + [T.StructField(CORRUPT_COLUMN, T.StringType(), True)])
    raw = (
        reader.schema(with_corrupt)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT_COLUMN)
        .csv(path)
        .cache()
    )
    good = raw.filter(raw[CORRUPT_COLUMN].isNull()).select(*columns)
    rejects = raw.filter(raw[CORRUPT_COLUMN].isNotNull()).select(CORRUPT_COLUMN)
    return good, rejects


def ingest_csv(spark: SparkSession, paths: dict[str, str], lake: Lake) -> DataFrame:
    """Load files of each layout in ``paths`` into a bronze table of its own, and return all records.

    Records carry the name of their ``layout``; columns that it lacks are null.
    Repeated records all stay. A malformed record fails the load.
    """
    loaded = [
        lake.write(read_feed_csv(spark, path, LAYOUTS[layout]), f"bronze/csv_{layout}").select(F.lit(layout).alias("layout"), "*")
        for layout, path in paths.items()
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded)
