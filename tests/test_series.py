"""Volatility and drawdown on small series with known answers, per commodity and per portfolio."""

import math

import pytest

from riskframes.operators import portfolio
from riskframes.operators import series as ops
from tests.builders import prices, series, weights


def test_volatility_by_hand(spark):
    rows = {r.commodity: r for r in ops.volatility(series(spark, {"Ni": [0.01, -0.01, 0.01, -0.01], "Co": [0.02] * 3, "Cu": [0.05]})).collect()}
    assert rows["Ni"].daily_vol == pytest.approx(math.sqrt(4e-4 / 3))
    assert rows["Ni"].annualized_vol == pytest.approx(math.sqrt(4e-4 / 3 * 252))
    assert rows["Co"].daily_vol == pytest.approx(0.0, abs=1e-15)
    assert rows["Cu"].n_returns == 1 and rows["Cu"].daily_vol is None


def test_drawdown_by_hand(spark):
    found = {r.commodity: r.max_drawdown for r in ops.max_drawdown(prices(spark, {"Ni": [100, 120, 90, 110, 80], "Co": [1, 2, 3], "Cu": [5]})).collect()}
    assert found == {"Ni": pytest.approx(1 / 3), "Co": 0.0, "Cu": 0.0}


def test_portfolio_swings_by_hand(spark):
    held = weights(spark, [("one", "Ni", 1.0), ("both", "Ni", 0.5), ("both", "Co", 0.5), ("rising", "Co", 1.0)])
    returns = series(spark, {"Ni": [-0.5, 1.0, -0.25], "Co": [0.5, 0.0, 0.25]})
    found = {r.portfolio_id: r for r in ops.portfolio_swings(portfolio.return_panel(held, returns)).collect()}
    assert found["one"].max_drawdown == pytest.approx(0.5)  # the first loss counts from the starting value
    assert found["both"].max_drawdown == 0.0 and found["rising"].max_drawdown == 0.0
    assert found["one"].daily_vol == pytest.approx(math.sqrt(((-0.5 - 1 / 12) ** 2 + (1 - 1 / 12) ** 2 + (-0.25 - 1 / 12) ** 2) / 2))
