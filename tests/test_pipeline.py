"""The table pipeline on the desk's three-day sample: six commodities, ten desk
contracts, full commodity names in the feed and the join done on codes. The
expected values were worked out by hand from the formulas."""

import pytest

from riskframes.operators import clean, series, var
from tests.builders import desk, quotes

DAYS = ["2025-01-15", "2025-01-16", "2025-01-17"]
PRICES = {
    "Nickel": [15850, 16200, 15900],
    "Cobalt": [28500, 28200, 27800],
    "Lithium Carbonate": [7500, 7420, 7350],
    "MHP": [420, 415, 425],
    "Copper": [9250, 9380, 9180],
    "Iron Ore": [105.5, 108.2, 103.8],
}
EXPECTED_VAR = {
    "Nickel": (2.8709, 757.13, 1069.16),
    "Cobalt": (0.2587, 120.23, 169.78),
    "Lithium Carbonate": (0.0872, 10.68, 15.08),
    "MHP": (2.5457, 17.64, 24.91),
    "Copper": (2.5015, 382.62, 540.30),
    "Iron Ore": (4.6851, 8.18, 11.55),
}
CODES = {"Nickel": "Ni", "Cobalt": "Co", "Lithium Carbonate": "Li", "MHP": "MHP", "Copper": "Cu", "Iron Ore": "Fe"}
DESK = [
    ("CTR001", "Nickel", 500.0, 15850.0, 8.5, "Customer 1", "2025-01-01"),
    ("CTR002", "Cobalt", 100.0, 28500.0, 6.2, "Customer 2", "2025-01-01"),
    ("CTR003", "Lithium Carbonate", 200.0, 7500.0, 5.8, "Customer 3", "2025-01-01"),
    ("CTR004", "MHP", 1000.0, 420.0, 7.5, "Customer 4", "2025-01-01"),
    ("CTR005", "Copper", 1000.0, 9250.0, 4.2, "Customer 5", "2025-01-01"),
    ("CTR006", "Iron Ore", 50000.0, 105.5, 3.8, "Customer 6", "2025-01-01"),
    ("CTR007", "Nickel", 300.0, 15850.0, 7.8, "Customer 7", "2025-01-01"),
    ("CTR008", "Cobalt", 50.0, 28500.0, 8.0, "Customer 8", "2025-01-01"),
    ("CTR009", "Copper", 2000.0, 9250.0, 5.5, "Customer 9", "2025-01-01"),
    ("CTR010", "Nickel", 800.0, 15850.0, 6.0, "Customer 10", "2025-01-01"),
]
EXPECTED_RISK = {
    "CTR001": (7925000.0, 673625.0, 378565.0, "Medium"),
    "CTR002": (2850000.0, 176700.0, 12023.0, "Low"),
    "CTR003": (1500000.0, 87000.0, 2136.0, "Low"),
    "CTR004": (420000.0, 31500.0, 17640.0, "Low"),
    "CTR005": (9250000.0, 388500.0, 382620.0, "Medium"),
    "CTR006": (5275000.0, 200450.0, 409000.0, "Medium"),
    "CTR007": (4755000.0, 370890.0, 227139.0, "Medium"),
    "CTR008": (1425000.0, 114000.0, 6011.5, "Low"),
    "CTR009": (18500000.0, 1017500.0, 765240.0, "Medium"),
    "CTR010": (12680000.0, 760800.0, 605704.0, "Medium"),
}


@pytest.fixture(scope="module")
def sample(spark):
    rows = [{"commodity": name, "price_date": d, "price_usd": float(p)} for name, ps in PRICES.items() for d, p in zip(DAYS, ps)]
    prices = clean.clean_prices(quotes(spark, rows))
    cvar = var.commodity_var(series.rolling_volatility(series.daily_returns(prices)))
    enriched = clean.enrich_contracts(desk(spark, DESK))
    return cvar, enriched


def test_commodity_var(sample):
    cvar, _ = sample
    got = {r.commodity: r for r in cvar.collect()}
    for name, (vol, v95, v99) in EXPECTED_VAR.items():
        r = got[CODES[name]]
        assert r.avg_vol_pct == pytest.approx(vol, abs=5e-5)
        assert (r.var_95_pct, r.cvar_99_pct) == (v95, v99)


def test_contract_risk(sample):
    cvar, enriched = sample
    got = {r.contract_id: r for r in var.contract_risk(enriched, cvar).collect()}
    assert set(got) == set(EXPECTED_RISK)
    for cid, (notional, margin_usd, worst, level) in EXPECTED_RISK.items():
        r = got[cid]
        assert (r.notional_usd, r.margin_usd, r.worst_case_usd, r.risk_level) == (notional, margin_usd, worst, level)
