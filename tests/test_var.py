"""Portfolio VaR on small hand-made series with known answers."""

import math
from datetime import date

import numpy as np
import pytest

from riskframes.operators import portfolio, var
from tests.builders import series, weights

A = [0.01, -0.02, 0.015, -0.005, 0.0]
B = [0.02, -0.01, 0.0, 0.01, -0.02]


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def panel_for(spark, by_code, w):
    return portfolio.return_panel(weights(spark, w), series(spark, by_code))


def parametric(spark, by_code, w, **kw):
    return one(var.parametric_var(weights(spark, w), panel_for(spark, by_code, w), **kw))


def test_parametric_closed_form(spark):
    r = parametric(spark, {"Ni": A}, [("P", "Ni", 1.0)])
    assert r.var_usd == 31854.83
    assert r.var_pct == 3.1855
    assert r.cvar_usd == 36494.95
    assert r.n_obs == 5
    assert r.method == "parametric"
    assert r.calculation_date == date(2026, 12, 31)
    assert r.breaches_last_year is None
    assert r.expected_breaches == 2.5


def test_higher_confidence_gives_higher_var(spark):
    rets = {"Ni": A + [0.03, -0.01]}
    v99 = parametric(spark, rets, [("P", "Ni", 1.0)], confidence=0.99).var_usd
    v95 = parametric(spark, rets, [("P", "Ni", 1.0)], confidence=0.95).var_usd
    assert v99 > v95 > 0


def test_zero_volatility_gives_zero_var(spark):
    assert parametric(spark, {"Ni": [0.0] * 6}, [("P", "Ni", 1.0)]).var_usd == 0.0


def test_pure_drift_reports_absolute_loss(spark):
    r = parametric(spark, {"Ni": [0.01] * 5}, [("P", "Ni", 1.0)])
    assert r.var_usd == 10000.0
    assert r.loss_usd == -10000.0  # the signed form shows the sure gain


def test_square_root_of_time_scaling(spark):
    rets = {"Ni": [0.01, -0.01, 0.02, -0.02, 0.015, -0.015]}
    v1 = parametric(spark, rets, [("P", "Ni", 1.0)], horizon=1).var_usd
    v4 = parametric(spark, rets, [("P", "Ni", 1.0)], horizon=4).var_usd
    assert v4 == pytest.approx(2 * v1, rel=0.02)


def test_two_assets_components_and_euler(spark):
    w = [("P", "Ni", 0.5), ("P", "Co", 0.5)]
    r = parametric(spark, {"Ni": A, "Co": B}, w)
    assert r.var_usd == 28787.09
    assert r.cvar_usd == 32980.34
    comps = {
        c.commodity: c
        for c in var.component_var(weights(spark, w), panel_for(spark, {"Ni": A, "Co": B}, w)).collect()
    }
    assert comps["Ni"].component_var_usd == 159.94
    assert comps["Co"].component_var_usd == 196.29
    assert comps["Ni"].euler_var_usd == 12924.81
    assert comps["Co"].euler_var_usd == 15862.27
    # Euler parts add up to z * sigma * sqrt(h) * V (up to cent rounding).
    total = comps["Ni"].euler_var_usd + comps["Co"].euler_var_usd
    sigma = float(np.std(0.5 * np.array(A) + 0.5 * np.array(B), ddof=1))
    assert total == pytest.approx(2.3263478740408408 * sigma * 1_000_000, abs=0.02)


def test_one_observation_gives_null_measures(spark):
    r = parametric(spark, {"Ni": [0.01]}, [("P", "Ni", 1.0)])
    assert r.n_obs == 1 and r.var_usd is None and r.cvar_usd is None


def test_portfolio_without_complete_dates_still_reported(spark):
    # Co has no return on the dates where Ni has one: no complete date at all.
    rets = series(spark, {"Ni": [0.01, 0.02]}).unionByName(
        series(spark, {"Co": [0.0, 0.0, 0.01, 0.02]}).filter("price_date >= date'2026-01-03'")
    )
    w = weights(spark, [("P", "Ni", 0.5), ("P", "Co", 0.5)])
    r = one(var.parametric_var(w, portfolio.return_panel(w, rets)))
    assert r.n_obs == 0 and r.var_usd is None


def test_confidence_one_is_rejected(spark):
    with pytest.raises(ValueError):
        var.parametric_var(weights(spark, [("P", "Ni", 1.0)]), panel_for(spark, {"Ni": A}, [("P", "Ni", 1.0)]), confidence=1.0)


def historical(spark, values, confidence=0.99, horizon=1):
    w = [("P", "Ni", 1.0)]
    panel = panel_for(spark, {"Ni": values}, w)
    hz = portfolio.horizon_returns(panel, horizon)
    return one(var.historical_var(weights(spark, w), hz, confidence=confidence, horizon=horizon))


def test_historical_known_quantile(spark):
    values = [round(-0.10 + 0.02 * i, 2) for i in range(10)] * 20
    r = historical(spark, values)
    assert r.var_usd == 100000.0
    assert r.method == "historical_simulation"


def test_historical_distinct_tail_rank(spark):
    # c = 0.9, n = 10: (1 - c) * n is just below 1 in double precision, so k = 0.
    values = [-0.05, -0.04, -0.03, -0.02, -0.01, 0.01, 0.02, 0.03, 0.04, 0.05]
    r = historical(spark, values, confidence=0.9)
    assert r.var_usd == 50000.0
    assert r.cvar_usd == 50000.0
    assert r.breaches_last_year == 0
    # c = 0.8: (1 - c) * 10 is 1.9999999999999996 in double precision, so k = 1:
    # the second-lowest return, the mean of the two lowest, one return below it.
    r = historical(spark, values, confidence=0.8)
    assert r.var_usd == 40000.0 and r.cvar_usd == 45000.0 and r.breaches_last_year == 1


def test_historical_cvar_at_least_var(spark):
    values = list(np.random.default_rng(42).normal(0.0, 0.02, 1000))
    r = historical(spark, values)
    assert r.cvar_usd >= r.var_usd > 0


def test_historical_multi_day_horizon(spark):
    values = [0.01, -0.02, 0.03, -0.04, 0.05, -0.06]
    r = historical(spark, values, confidence=0.9, horizon=2)
    sums = sorted(values[i] + values[i + 1] for i in range(5))
    k = min(max(math.floor((1 - 0.9) * 5), 0), 4)
    assert r.n_obs == 5
    assert r.var_usd == round(abs(sums[k]) * 1_000_000, 2)


def test_horizon_one_is_portfolio_returns(spark):
    w = [("P", "Ni", 1.0)]
    panel = panel_for(spark, {"Ni": A}, w)
    hz = sorted(r.horizon_return for r in portfolio.horizon_returns(panel, 1).collect())
    assert hz == sorted(A)
    assert portfolio.horizon_returns(panel, 6).count() == 0


def test_covariance_is_symmetric_and_matches_portfolio_variance(spark):
    w = [("P", "Ni", 0.7), ("P", "Co", -0.3)]
    ww = weights(spark, w)
    panel = portfolio.return_panel(ww, series(spark, {"Ni": A, "Co": B}))
    cov = {(r.commodity_a, r.commodity_b): r.covariance for r in portfolio.return_covariance(ww, panel).collect()}
    assert cov[("Ni", "Co")] == pytest.approx(cov[("Co", "Ni")])
    quad = sum(wa * wb * cov[(a, b)] for _, a, wa in w for _, b, wb in w)
    rp = 0.7 * np.array(A) - 0.3 * np.array(B)
    assert quad == pytest.approx(float(np.var(rp, ddof=1)))


def test_trailing_parametric_matches_full_window(spark):
    values = list(np.random.default_rng(7).normal(0.0, 0.01, 30))
    w = [("P", "Ni", 1.0)]
    panel = panel_for(spark, {"Ni": values}, w)
    rows = {r.calculation_date: r for r in var.trailing_parametric(panel, window=10).collect()}
    assert len(rows) == 21
    last = max(rows)
    sub = np.array(values[-10:])
    loss = 2.3263478740408408 * sub.std(ddof=1) - sub.mean()
    assert rows[last].var_usd == pytest.approx(abs(loss) * 1_000_000, abs=0.011)


def test_trailing_historical_matches_brute_force(spark):
    values = list(np.random.default_rng(11).normal(0.0, 0.01, 40))
    w = [("P", "Ni", 1.0)]
    panel = panel_for(spark, {"Ni": values}, w)
    hz = portfolio.horizon_returns(panel, 1)
    out = sorted(var.trailing_historical(hz, window=20, confidence=0.9).collect(), key=lambda r: r.calculation_date)
    assert len(out) == 21
    for i, row in enumerate(out):
        window = sorted(values[i : i + 20])
        k = min(max(math.floor((1.0 - 0.9) * 20), 0), 19)
        assert row.var_usd == pytest.approx(abs(window[k]) * 1_000_000, abs=0.011)
        assert row.breaches_last_year == sum(1 for x in window if x < window[k])


def test_trailing_var_of_one_date_equals_the_full_run(spark):
    rng = np.random.default_rng(3)
    returns = series(spark, {code: list(rng.normal(0, 0.01, 40)) for code in ("Ni", "Co")})
    held = weights(spark, [("a", "Ni", 1.0), ("b", "Ni", 5e6), ("b", "Co", -2.0)])  # weights may be of any size
    day = date(2026, 1, 31)

    def run(between=None):
        panel = portfolio.return_panel(held, returns, between, look_back=16)
        rows = var.trailing_var(panel, portfolio.horizon_returns(panel, 1), parametric_window=10, historical_window=15)
        return {(r.portfolio_id, r.method): r for r in rows.where(rows.calculation_date == day).collect()}

    full = run()
    assert len(full) == 4 and run((day, day)) == full
