"""Stored results and the reports built on them."""

import os

import pytest

from riskframes.plans import jobs
from riskframes.session import lake_root
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def test_both_margin_jobs_keep_their_rows(spark):
    book = jobs.contract_margins(spark, SMALL).count()
    live = jobs.margin_history(spark, SMALL).count()
    stored = {r.scope: r["count"] for r in jobs._ctx(spark, SMALL).lake.read("gold/margin_impacts").groupBy("scope").count().collect()}
    assert stored == {"book": book, "live": live}


def test_currency_exposure_adds_up_to_the_margined_book(spark):
    rows = {r.currency: r for r in jobs.contract_exposure_fx(spark, SMALL).collect()}
    margins = jobs.contract_margins(spark, SMALL).selectExpr("count(*) AS n", "sum(CAST(notional_usd AS DECIMAL(28, 2))) AS notional").first()
    assert sum(r.contracts for r in rows.values()) == margins.n
    assert sum(r.notional_usd for r in rows.values()) == pytest.approx(float(margins.notional), abs=0.01)
    assert rows["USD"].rate_missing == 0 and rows["CHF"].rate_missing == rows["CHF"].contracts  # CHF is never quoted


def test_sizes_cover_every_portfolio(spark):
    rows = jobs.var_by_portfolio_size(spark, SMALL).collect()
    results = {r.method: r["count"] for r in jobs.portfolio_var(spark, SMALL).groupBy("method").count().collect()}
    for method, count in results.items():
        assert sum(r.portfolios for r in rows if r.method == method) == count
    assert all(r.measured <= r.portfolios and 0 <= r.n_commodities <= 6 for r in rows)


def test_the_risk_refresh_can_be_repeated(spark):
    first = {r.table_name: r.row_count for r in jobs.risk_reports_refresh(spark, SMALL).collect()}
    assert len(first) == 9 and first["top_contracts"] == 10
    assert {r.table_name: r.row_count for r in jobs.risk_reports_refresh(spark, SMALL).collect()} == first


def test_joint_var_results_equal_the_single_measures(spark):
    joint = {(r.portfolio_id, r.method): r for r in jobs.portfolio_var(spark, SMALL).collect()}
    single = [*jobs.parametric_var(spark, SMALL).collect(), *jobs.historical_var(spark, SMALL).collect()]
    assert len(joint) == len(single)
    for r in single:
        both = joint[r.portfolio_id, r.method]
        assert (both.n_obs, both.var_usd, both.cvar_usd, both.breaches_last_year) == (r.n_obs, r.var_usd, r.cvar_usd, r.breaches_last_year)
    for r in jobs.component_var(spark, SMALL).collect():
        assert joint[r.portfolio_id, "parametric"].component_var[r.commodity] == r.component_var_usd


def test_model_scores_are_recorded(spark):
    scores = jobs.score_margin_model(spark, SMALL).first()
    runs = jobs._ctx(spark, SMALL).lake.read("model/margin_model_runs").collect()
    assert any(r.rmse == pytest.approx(scores.rmse) for r in runs)


def test_published_tables_need_a_named_folder_on_a_cluster():
    class Conf:
        def get(self, key, default=None):
            return default

    class Cluster:
        conf = Conf()
        sparkContext = type("Context", (), {"master": "spark://host:7077", "getCheckpointDir": staticmethod(lambda: None)})

    with pytest.raises(RuntimeError):
        lake_root(Cluster())
