"""Published tables: bronze, silver and gold layers as Parquet folders.

Every write goes to a folder of its own, and readers take the newest one that is
complete. So a table can be replaced while others read it, a failed write is never
seen, and the frame that a write returns keeps its rows. Tables stored by date (or
other columns) take each date from the newest write that holds it, so a run
replaces only the dates that it computes.

Folders of earlier writes stay. Remove them once no job reads them any more.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN = "run"


@dataclass(frozen=True)
class Lake:
    """A folder of named Parquet tables, e.g. ``Lake(spark, "s3://bucket/risk")``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def new_run(self, name: str) -> str:
        """A new folder for the next write of ``name``; later folders sort after earlier ones."""
        return f"{self.path(name)}/{RUN}={time.time_ns():019d}-{uuid.uuid4().hex[:8]}"

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, gather: bool = False) -> DataFrame:
        """Write ``df`` as table ``name`` and return a scan of exactly these rows.

        The table is replaced whole, or with ``partition_by`` only in the
        partitions present in ``df``. Returning the scan cuts the lineage, so later
        stages read the stored rows instead of computing them again.

        With ``gather``, the rows of a partition first meet in one task, so a
        table of many partitions gets a file for each instead of one per task
        and partition. Adaptive execution splits a partition that is too large
        for one task.
        """
        if partition_by and gather:
            df = df.hint("rebalance", *(F.col(c) for c in partition_by))
        path = self.new_run(name)
        df.write.partitionBy(*(partition_by or [])).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _matches(self, pattern: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return sorted(f.getPath().toString() for f in found or [])

    def _runs(self, name: str) -> list[str]:
        """Folders of complete writes, oldest first."""
        return [path.rpartition("/")[0] for path in self._matches(f"{self.path(name)}/{RUN}=*/_SUCCESS")]

    def read(self, name: str, schema=None) -> DataFrame:
        """Scan table ``name``; with ``schema`` an empty table reads as zero rows."""
        runs = self._runs(name)
        if not runs:
            raise FileNotFoundError(f"no table {self.path(name)}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        newest: dict[str, str] = {}
        for run in runs:
            partitions, below = [], "/*=*"
            while found := self._matches(run + below):
                partitions, below = found, below + "/*=*"
            newest |= {path.removeprefix(run): path for path in partitions}
        if not newest:
            return reader.parquet(runs[-1])
        return reader.option("basePath", self.path(name)).parquet(*newest.values()).drop(RUN)

    def exists(self, name: str) -> bool:
        """Whether a write of ``name`` is complete."""
        return bool(self._runs(name))
