"""Book VaR, price shocks, equal weights, portfolio risk metrics, price units and predicted margins."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from riskframes.operators import margin, portfolio, series, var
from riskframes.plans.context import RiskContext

DAY = date(2026, 12, 31)


@pytest.fixture(scope="module")
def ctx(spark, data_dir):
    return RiskContext(spark, data_dir)


def returns_of(spark, **by_code):
    """Made-up daily returns per commodity code, from the first of June on."""
    rows = [(code, date(2026, 6, 1) + timedelta(n), r) for code, values in by_code.items() for n, r in enumerate(values)]
    return spark.createDataFrame(rows, "commodity string, price_date date, daily_return double")


def test_no_shock_gives_the_margin_history_and_losses_grow_as_prices_fall(ctx):
    rows = margin.margin_stress(ctx.book, ctx.snapshot, DAY).collect()
    history = margin.margin_summary(margin.margin_history(ctx.book, ctx.prices, ctx.fx_rates, DAY, DAY)).collect()
    now = {r.portfolio_id: (r.contracts, r.margin_calls, r.total_notional_usd, r.total_unrealized_pnl_usd, r.total_margin_required_usd) for r in rows if r.price_shock_pct == 0}
    assert now == {r.portfolio_id: (r.contract_count, r.margin_calls, r.total_notional_usd, r.total_unrealized_pnl_usd, r.total_margin_required_usd) for r in history}
    assert len(rows) == 5 * len(now)
    by_book = {}
    for r in sorted(rows, key=lambda r: r.price_shock_pct):
        by_book.setdefault(r.portfolio_id, []).append(r.total_unrealized_pnl_usd)
    assert all(pnl == sorted(pnl) for pnl in by_book.values())


def test_book_var_is_that_of_its_positions(spark):
    returns = returns_of(spark, Ni=[0.01, -0.02, 0.03, 0.0], Cu=[0.0, 0.01, -0.01, 0.02])
    contracts = spark.createDataFrame(
        [("A", "Ni", 100.0), ("A", "Ni", 200.0), ("A", "Cu", 100.0), (None, "Cu", 500.0), (None, "Ni", 0.0), ("Z", "Fe", 0.0)],
        "portfolio_id string, commodity string, notional_usd double",
    )
    got = {(r.portfolio_id, r.method): r for r in var.book_var(var.book_positions(contracts), returns).collect()}
    weights = spark.createDataFrame([("A", "Ni", 0.75), ("A", "Cu", 0.25)], "portfolio_id string, commodity string, weight double")
    for r in var.var_results(weights, portfolio.return_panel(weights, returns), value=400.0).collect():
        mine = got["A", r.method]
        assert (mine.contracts, mine.portfolio_value_usd, mine.n_obs) == (3, 400.0, 4)
        assert (mine.var_usd, mine.var_pct, mine.cvar_usd) == (r.var_usd, r.var_pct, r.cvar_usd)
    # All copper: the worst of four returns is a loss of 1 percent.
    assert (got[None, var.HISTORICAL].contracts, got[None, var.HISTORICAL].loss_usd) == (2, 5.0)
    for method in (var.PARAMETRIC, var.HISTORICAL):
        empty = got["Z", method]
        assert (empty.contracts, empty.portfolio_value_usd, empty.n_obs, empty.var_usd, empty.loss_usd) == (1, 0.0, 0, None, None)
    assert len(got) == 6


def test_equal_weights_ignore_the_given_ones(spark):
    returns = returns_of(spark, Ni=[0.01, -0.02, 0.03, 0.0], Cu=[0.0, 0.01, -0.01, 0.02])

    def run(weight):
        rows = [("one", "Nickel", 1.0), ("two", "Ni", weight), ("two", " cu", None), ("none", "gold", 1.0)]
        feed = spark.createDataFrame([(*r, None) for r in rows], "portfolio_id string, commodity string, weight double, updated_at timestamp")
        used = feed.where("weight IS NOT NULL AND portfolio_id <> 'none'").withColumn("commodity", F.lit("Ni"))
        given = var.var_results(used, portfolio.return_panel(used, returns))
        return {(r.portfolio_id, r.method): r for r in var.equal_weight_var(feed, returns, given).collect()}

    low, high = run(0.1), run(7.0)
    assert low.keys() == high.keys() == {(p, m) for p in ("one", "two") for m in (var.PARAMETRIC, var.HISTORICAL)}
    for key, r in low.items():
        assert (r.n_assets, r.n_obs, r.var_usd) == (high[key].n_assets, high[key].n_obs, high[key].var_usd)
    assert all(low["one", m].var_usd == low["one", m].given_var_usd == 20_000.0 for m in (var.HISTORICAL,))
    # Half nickel, half copper: the worst day loses half a percent.
    assert low["two", var.HISTORICAL].var_usd == 5_000.0


def test_a_portfolio_of_one_commodity_has_its_risk_metrics(spark, ctx):
    weights = spark.createDataFrame([("P", "Cu", 1.0)], "portfolio_id string, commodity string, weight double")
    got = series.portfolio_risk_metrics(portfolio.return_panel(weights, ctx.returns), DAY).first()
    want = series.risk_metrics(ctx.returns, DAY).where("commodity = 'Cu'").first()
    assert got.n_obs == want.n_obs == 252
    for name in ("daily_volatility", "mean_return", "skewness", "kurtosis", "max_drawdown_pct"):
        assert got[name] == pytest.approx(want[name], rel=1e-9)


def test_a_lost_portfolio_stays_lost(spark):
    panel = returns_of(spark, P=[9.0, 0.5, -1.5, -3.0, 0.1]).toDF("portfolio_id", "price_date", "portfolio_return")
    assert series.portfolio_risk_metrics(panel, DAY).first().max_drawdown_pct == 100.0
    assert series.portfolio_risk_metrics(panel, date(2026, 6, 2)).first().max_drawdown_pct == 0.0


def test_prices_per_kilogram_are_put_right(spark):
    rows = [("Cu", date(2026, 1, 1), 8000.0, "USD/t"), ("Cu", date(2026, 1, 2), 4.0, " usd/KG"), ("Cu", date(2026, 1, 3), 6000.0, None), ("Fe", date(2026, 1, 1), 100.0, "odd")]
    prices = series.with_price_per_tonne(spark.createDataFrame(rows, "commodity string, price_date date, price_usd double, unit string"))
    got = {r.commodity: r for r in series.price_unit_audit(prices).collect()}
    cu, fe = got["Cu"], got["Fe"]
    assert (cu.n_prices, cu.n_per_kg, cu.max_drawdown, cu.max_drawdown_per_tonne) == (3, 1, 0.9995, 0.5)
    # Per tonne the returns are -1/2 and 1/2, whose deviation is the root of 1/2.
    assert cu.annualized_vol_per_tonne == pytest.approx((252 / 2) ** 0.5)
    assert (fe.n_prices, fe.n_per_kg, fe.annualized_vol, fe.max_drawdown, fe.max_drawdown_per_tonne) == (1, 0, None, 0.0, 0.0)
