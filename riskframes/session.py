"""Session settings and shared storage locations.

Jobs never invent storage on a cluster: the checkpoint folder comes from
``spark.checkpoint.dir`` and published tables go under ``spark.riskframes.lake.dir``
(or the warehouse folder, or the checkpoint folder if neither is set). Only a local-mode session without those settings
gets a private scratch folder, which is what tests use.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

LAKE_CONF = "spark.riskframes.lake.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings a risk job expects; AQE re-plans joins and coalesces shuffle output at runtime.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "riskframes", **conf: str) -> SparkSession:
    """Create (or return) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    When unset on a local session a private scratch folder is created and
    registered; on a cluster the setting is required, since a machine-local
    folder would not survive the loss of an executor.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running riskframes jobs")
    path = tempfile.mkdtemp(prefix="riskframes-ckpt-")
    spark.sparkContext.setCheckpointDir(path)
    spark.conf.set(CHECKPOINT_CONF, path)
    return path


def _is_default_warehouse(folder: str) -> bool:
    """Whether ``folder`` is ``spark-warehouse`` on a plain disk, as Spark sets it where nothing else is named."""
    return os.path.basename(folder) == "spark-warehouse" and (folder.startswith("file:") or "://" not in folder)


def lake_root(spark: SparkSession) -> str:
    """Folder under which published tables live: the one named for them, or one in the warehouse folder.

    The default warehouse folder is on the driver's machine only. So where tasks
    run in other processes, tables go to the shared checkpoint folder in its place.
    """
    configured = spark.conf.get(LAKE_CONF, None)
    if configured:
        return configured.rstrip("/")
    warehouse = (spark.conf.get("spark.sql.warehouse.dir", None) or os.path.join(os.getcwd(), "spark-warehouse")).rstrip("/")
    one_process = _is_local(spark) and not spark.sparkContext.master.startswith("local-cluster")
    if _is_default_warehouse(warehouse) and not one_process:
        return checkpoint_root(spark) + "/riskframes-tables"
    return warehouse + "/riskframes"


def dataset_tag(data_dir: str) -> str:
    """Stable short name for an input folder, so outputs of different inputs never mix."""
    norm = os.path.normpath(data_dir)
    digest = hashlib.sha1(norm.encode()).hexdigest()[:10]
    return f"{os.path.basename(norm) or 'data'}-{digest}"
