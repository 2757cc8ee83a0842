"""Published tables while other jobs replace them."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from riskframes.plans import jobs
from riskframes.sources.lake import Lake
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def test_frames_outlive_the_next_write(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    assert not lake.exists("a/b")
    with pytest.raises(FileNotFoundError):
        lake.read("a/b")
    first = lake.write(spark.range(3), "a/b")
    early = lake.read("a/b")
    assert lake.write(spark.range(5), "a/b").count() == lake.read("a/b").count() == 5
    assert first.count() == early.count() == 3
    assert lake.write(spark.range(0), "a/b").count() == lake.read("a/b").count() == 0


def test_unfinished_writes_are_not_read(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lake.new_run("t"))
    assert not lake.exists("t")
    lake.write(spark.range(2), "t")
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lake.new_run("t"))
    assert lake.read("t").count() == 2


def test_each_date_comes_from_its_newest_write(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    kind = "id int, scope string, day date"

    def put(*rows):
        return lake.write(spark.createDataFrame(list(rows), kind), "t", partition_by=["scope", "day"])

    old, new = date(2026, 1, 1), date(2026, 1, 2)
    first = put((1, "x", old), (2, "x", new), (3, "y", new))
    assert {tuple(r) for r in put((4, "x", new), (5, "x", new)).collect()} == {(4, "x", new), (5, "x", new)}
    assert put().count() == 0
    assert {tuple(r) for r in lake.read("t").select("id", "scope", "day").collect()} == {(1, "x", old), (4, "x", new), (5, "x", new), (3, "y", new)}
    assert first.count() == 3


def test_jobs_run_at_the_same_time(spark):
    """Jobs that publish the same tables, all at once, twice."""
    names = ["dashboard_reports", "enrich_contracts", "fit_margin_model", "margin_model_training", "silver_transform"]
    alone = {name: getattr(jobs, name)(spark, SMALL).count() for name in names}
    with ThreadPoolExecutor(len(names)) as pool:
        frames = list(pool.map(lambda name: (name, getattr(jobs, name)(spark, SMALL)), names * 2))
    assert [(name, df.count()) for name, df in frames] == [(name, alone[name]) for name in names * 2]


def test_silver_tables_say_when_they_were_made(spark):
    for job, table in ((jobs.clean_prices, "prices_cleaned"), (jobs.clean_fx_rates, "fx_rates"), (jobs.enrich_contracts, "contracts_cleaned")):
        assert "silver_ts" not in job(spark, SMALL).columns
        assert "silver_ts" in jobs._ctx(spark, SMALL).lake.read(f"silver/{table}").columns


def test_the_refresh_stores_portfolio_results(spark):
    log = {(r.stage, r.table_name): r.row_count for r in jobs.daily_refresh(spark, SMALL).collect()}
    assert {stage for stage, _ in log} == {"bronze", "silver", "gold", "model", "reports", "risk"}
    assert log["risk", "var_results"] > 0 and log["risk", "margin_impacts"] > 0 and log["risk", "top_contracts"] == 10
