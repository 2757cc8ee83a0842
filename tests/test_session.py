import os
from types import SimpleNamespace

import pytest

from riskframes.plans import context, jobs
from riskframes.session import lake_root
from tests.conftest import data_root


def session(master, **conf):
    """As much of a session as the choice of folders reads."""
    return SimpleNamespace(sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None), conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)))


def test_tables_need_a_shared_folder_on_a_cluster():
    default = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"}
    shared = {"spark.checkpoint.dir": "hdfs://store/checkpoints/"}
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        lake_root(session("spark://host:7077", **default))
    for master in ("spark://host:7077", "yarn", "local-cluster[2,1,1024]"):
        assert lake_root(session(master, **default, **shared)) == "hdfs://store/checkpoints/riskframes-tables"
    assert lake_root(session("local[2]", **default)).endswith("/spark-warehouse/riskframes")
    assert lake_root(session("yarn", **{"spark.sql.warehouse.dir": "hdfs://store/warehouse/"})) == "hdfs://store/warehouse/riskframes"
    assert lake_root(session("yarn", **default, **{"spark.riskframes.lake.dir": "s3a://bucket/risk"})) == "s3a://bucket/risk"


PUBLISHERS = [
    "book_var",
    "bronze_ingest",
    "clean_prices",
    "clean_contracts",
    "contract_margins",
    "clean_fx_rates",
    "contract_percentiles",
    "commodity_var",
    "contract_upsert",
    "counterparties_by_period",
    "daily_returns",
    "daily_refresh",
    "enrich_contracts",
    "dashboard_reports",
    "exposure_summary",
    "fit_margin_model",
    "gold_risk_metrics",
    "incremental_quote_ingest",
    "incremental_fx_ingest",
    "ingest_contracts",
    "margin_history",
    "live_quote_stats",
    "margin_model_training",
]


@pytest.mark.parametrize("name", PUBLISHERS)
def test_jobs_publish_on_a_cluster_that_names_only_the_checkpoint_folder(spark, tmp_path, monkeypatch, name):
    cluster = session("yarn", **{"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse", "spark.checkpoint.dir": f"file://{tmp_path}"})
    monkeypatch.setattr(context, "lake_root", lambda _: lake_root(cluster))
    assert getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")).count() > 0
    assert list(tmp_path.glob("riskframes-tables/sf0.001-*/*"))
