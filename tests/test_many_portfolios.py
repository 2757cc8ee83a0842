"""Portfolio measures that make no sorted row per portfolio and day equal those that do."""

import os
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframes.operators import portfolio, var
from riskframes.plans import jobs
from tests.builders import series, weights
from tests.conftest import data_root
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def given(spark):
    """Portfolios of one to three commodities, one of which has fewer returns; "short" holds one without any."""
    rng = np.random.default_rng(5)
    returns = series(spark, {"Ni": list(rng.normal(0, 0.01, 40)), "Co": list(rng.normal(0, 0.02, 40)), "Fe": list(rng.normal(0, 0.03, 25))})
    held = [("a", "Ni", 1.0), ("b", "Ni", 0.5), ("b", "Co", -0.7), ("c", "Ni", 2.0), ("c", "Co", 0.1), ("c", "Fe", 3.0), ("short", "Li", 1.0)]
    return weights(spark, held), returns


def same(got, expected):
    assert expected.count() > 0
    assert_same_rows([tuple(r) for r in got.select(*expected.columns).collect()], [tuple(r) for r in expected.collect()])


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("horizon", [1, 3, 30])
def test_var_of_all_portfolios(given, horizon):
    held, returns = given
    got = var.all_var_results(held, returns, 0.9, horizon)
    assert "Window" not in plan(got).split("MapInArrow")[0]
    flat = [c for c in var.VAR_RESULT_COLUMNS if c != "component_var"]
    expected = var.var_results(held, portfolio.return_panel(held, returns), 0.9, horizon)
    same(got.select(*flat), expected.select(*flat))
    parts = [{(r.portfolio_id, r.method): r.component_var for r in df.collect()} for df in (got, expected)]
    assert parts[0] == parts[1]


@pytest.mark.parametrize("name", ["var_summary", "equal_weight_var", "var_by_portfolio_size"])
def test_reports_work_out_each_portfolio_within_its_task(spark, name):
    assert "MapInArrow" in plan(getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001")))


def test_backtest_counts_the_trailing_var_rows(given):
    held, returns = given
    rows = var.trailing_parametric(portfolio.return_panel(held, returns), 10, 0.8).where("next_return IS NOT NULL")
    expected = rows.groupBy("portfolio_id").agg({"*": "count"}).withColumnRenamed("count(1)", "n_tests")
    got = var.var_backtest(held, returns, 10, 0.8)
    assert "Window" not in plan(got)
    same(got, expected)
    missed = rows.where("next_return * 1000000 < -var_usd").groupBy("portfolio_id").count().withColumnRenamed("count", "exceptions")
    same(got.where("exceptions > 0"), missed)


def test_horizon_returns_are_summed_per_commodity_set(given):
    held, returns = given
    got = portfolio.horizon_returns(portfolio.return_panel(held, returns, horizon=5), 1)
    assert "Window" not in plan(got).split("BroadcastExchange")[0]
    same(got, portfolio.horizon_returns(portfolio.return_panel(held, returns), 5))


@pytest.mark.parametrize("windows", [(10, 15, 1), (15, 10, 3), (30, 2, 2)])
def test_trailing_var_is_made_in_blocks_of_dates(given, monkeypatch, windows):
    """Blocks start at any date, and windows reach back over several of them."""
    held, returns = given
    monkeypatch.setattr(portfolio, "BLOCK_DATES", 7)
    monkeypatch.setattr(portfolio, "BLOCK_PORTFOLIOS", 2)
    parametric, historical, horizon = windows
    got = var.all_trailing_var(held, returns, parametric, historical, 0.8, horizon)
    for step in ("Window", "FlatMapGroupsInPandas"):
        assert step not in plan(got)
    panel = portfolio.return_panel(held, returns)
    expected = var.trailing_var(panel, portfolio.horizon_returns(panel, horizon), parametric, historical, 0.8, horizon)
    same(got, expected)
    first, last = date(2026, 1, 20), date(2026, 1, 30)
    some = expected.where(expected.calculation_date.between(first, last))
    same(var.all_trailing_var(held, returns, parametric, historical, 0.8, horizon, between=(first, last)), some)
    assert var.all_trailing_var(held, returns, parametric, historical, 0.8, horizon, between=(date(1999, 1, 1),) * 2).isEmpty()


def test_all_rows_of_a_date_come_from_one_task(given):
    """So they are stored by date without being shuffled."""
    rows = var.all_trailing_var(*given, 10, 15, 0.8).select("calculation_date", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(rows) == len({r.calculation_date for r in rows}) > 0
