"""Keyed upsert of contract versions into the contract table.

Merging is associative: the table holds, per ``contract_id``, the best
version seen so far (latest ``ingestion_ts``; ties to the larger volume, then
the larger margin rate with NULL preferred) and the number of valid versions.
Merging a set of pending batches at once therefore equals applying them one
by one in ``batch_id`` order, and every merge is one union + partial
aggregate keyed by ``contract_id``.

Each merge writes a new version folder and then appends a commit row naming
the version and the highest ``batch_id`` (or stream epoch) it includes. A
merge whose commit id is not above the last commit is a no-op, which makes
re-applying a batch idempotent; a run stopped before its commit row leaves
no visible change and the next run resumes from the last commit.

Rows that come from a stream are committed by the files they were read from
instead: a file that the log names is never merged again, whatever checkpoint
the stream has, and a new file always is.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframes.operators.validate import CONTRACT_COLUMNS

COMMIT_SCHEMA = "version int, commit_id long, file string"
UPSERT_COLUMNS = CONTRACT_COLUMNS + ["versions"]


def best_versions(valid: DataFrame) -> DataFrame:
    """Aggregate valid contract rows to ``(contract_id, _best struct, versions)``."""
    order = [
        F.col("ingestion_ts").alias("_o0"),
        F.col("notional_volume_tonnes").alias("_o1"),
        F.col("margin_pct").isNull().alias("_o2"),
        F.col("margin_pct").alias("_o3"),
    ]
    payload = [F.col(c) for c in CONTRACT_COLUMNS if c != "contract_id"]
    return valid.groupBy("contract_id").agg(
        F.max(F.struct(*order, *payload)).alias("_best"), F.count(F.lit(1)).alias("versions")
    )


def flatten(best: DataFrame) -> DataFrame:
    return best.select(
        "contract_id", *[F.col(f"_best.{c}").alias(c) for c in CONTRACT_COLUMNS if c != "contract_id"], "versions"
    )


def latest_valid_versions(valid: DataFrame) -> DataFrame:
    """One-shot form of the upsert: the final table for a set of valid rows."""
    return flatten(best_versions(valid)).select(*UPSERT_COLUMNS)


@dataclass(frozen=True)
class ContractTable:
    """A versioned contract table at ``path`` with a commit log."""

    spark: SparkSession
    path: str

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return jvm, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def last_commit(self) -> tuple[int, int] | None:
        """``(version, commit_id)`` of the newest commit, or None for an empty table."""
        jvm, fs = self._fs()
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(self._commits)):
            return None
        row = (
            self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits)
            .agg(F.max(F.struct("version", "commit_id")).alias("c"))
            .first()["c"]
        )
        return None if row is None else (int(row["version"]), int(row["commit_id"]))

    def _state(self) -> tuple[DataFrame | None, int, int]:
        last = self.last_commit()
        if last is None:
            return None, 0, -1
        version, commit_id = last
        return self.spark.read.parquet(f"{self.path}/version={version}"), version, commit_id

    def read(self) -> DataFrame:
        state, _, _ = self._state()
        if state is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return flatten(state).select(*UPSERT_COLUMNS)

    def merge(self, valid_rows: DataFrame, commit_id: int) -> bool:
        """Merge valid contract rows tagged with ``commit_id``; False if already merged."""
        state, version, last_id = self._state()
        if commit_id <= last_id:
            return False
        self._write(valid_rows, state, version + 1)
        self._commit(self.spark.createDataFrame([(version + 1, commit_id, None)], COMMIT_SCHEMA))
        return True

    def _write(self, valid_rows: DataFrame, state: DataFrame | None, version: int) -> None:
        incoming = best_versions(valid_rows)
        if state is not None:
            incoming = state.unionByName(incoming).groupBy("contract_id").agg(
                F.max("_best").alias("_best"), F.sum("versions").alias("versions")
            )
        incoming.write.mode("overwrite").parquet(f"{self.path}/version={version}")

    def _commit(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self._commits)

    def merge_files(self, valid_rows: DataFrame, file: str) -> bool:
        """Merge rows of files not merged before, named by column ``file``; False if there are none."""
        state, version, last_id = self._state()
        if state is not None:
            merged = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits).select(F.col("file").alias(file))
            valid_rows = valid_rows.join(merged, file, "left_anti")
        files = valid_rows.select(F.lit(version + 1).alias("version"), F.lit(last_id).cast("long").alias("commit_id"), F.col(file).alias("file")).distinct()
        if files.isEmpty():
            return False
        self._write(valid_rows, state, version + 1)
        self._commit(files.coalesce(1))
        return True

    def merge_batches(self, validated: DataFrame, through_batch: int | None = None) -> int | None:
        """Merge every valid row whose ``batch_id`` is above the last commit.

        ``validated`` carries ``batch_id`` and ``is_valid``. With
        ``through_batch`` only batches up to that id are merged (a partial
        run). Returns the new commit id, or None when nothing was pending.
        """
        last = self.last_commit()
        done = -1 if last is None else last[1]
        pending = validated.filter(F.col("batch_id") > done)
        if through_batch is not None:
            pending = pending.filter(F.col("batch_id") <= through_batch)
        top = pending.agg(F.max("batch_id")).first()[0]
        if top is None:
            return None
        self.merge(pending.filter("is_valid").select(*CONTRACT_COLUMNS), int(top))
        return int(top)
