"""Plan properties every job keeps: no row-at-a-time Python UDF, no cartesian
product or nested-loop join, and only the two documented pandas steps."""

import inspect
import os

import pytest

from riskframes.plans import jobs
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")
JOBS = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and not n.startswith("_"))
PANDAS_STEPS = {"trailing_var", "var_breach_history"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_cross_product_or_row_udf(spark, name):
    plan = physical_plan(getattr(jobs, name)(spark, SMALL))
    for operator in ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, f"{name} plans {operator}"
    if name not in PANDAS_STEPS:
        assert "FlatMapGroupsInPandas" not in plan


def test_feed_scans_prune_columns_and_push_filters(spark):
    plan = physical_plan(jobs.fx_summary(spark, SMALL))
    assert "ReadSchema: struct<fx_id:string,currency:string,price_date:string,rate_to_usd:double" in plan
    assert all(c not in scan.split(">")[0] for scan in plan.split("ReadSchema:")[1:] for c in ("bid", "ask", "source"))
    margins = physical_plan(jobs.book_by_commodity(spark, SMALL))
    assert "quantity_mt" in margins and "batch_id" not in margins.split("ReadSchema:")[1].split(">")[0]


def test_portfolio_steps_reuse_the_weights_partitioning(spark):
    """After the one shuffle of weights by portfolio, panel windows and
    aggregates must not re-shuffle by portfolio."""
    from riskframes.operators import portfolio, var
    from riskframes.plans.context import RiskContext

    ctx = RiskContext(spark, SMALL)
    hz = portfolio.horizon_returns(ctx.panel, 1)
    for df in (var.historical_var(ctx.weights, hz), var.trailing_parametric(ctx.panel, window=20)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(portfolio_id" in line]
        assert exchanges and all("REPARTITION_BY_NUM" in line for line in exchanges), exchanges
