"""Validation and de-duplication of raw feeds, with deliberately malformed rows."""

from datetime import date, datetime

import pytest

from riskframes.operators import clean, validate
from tests.builders import TS0, contracts, desk, quotes

LATER = datetime(2026, 1, 3, 9, 0)


def test_price_errors_in_order(spark):
    rows = quotes(
        spark,
        [
            {"commodity": " ni\t", "price_date": "2026-01-02", "price_usd": 100.0},
            {"commodity": None, "price_date": "2023-02-30", "price_usd": 0.0},
            {"commodity": "Zinc", "price_date": None, "price_usd": None},
            {"commodity": "LITHIUM CARBONATE", "price_date": "20240115", "price_usd": float("nan")},
            {"commodity": "Cu", "price_date": "2024/01/15", "price_usd": -5.0},
            {"commodity": "mhp", "price_date": "2026-01-03", "price_usd": 420.0, "unit": "USD/kg", "source": "DESK"},
        ],
    )
    got = {r.price_id: r for r in validate.validate_prices(rows).collect()}
    assert got["Q0000"].commodity == "Ni" and got["Q0000"].errors == [] and got["Q0000"].is_valid
    assert (got["Q0000"].unit, got["Q0000"].source) == ("USD/t", "LME")
    assert got["Q0001"].errors == ["missing_commodity", "invalid_date", "non_positive_price"]
    assert got["Q0002"].errors == ["unknown_commodity", "missing_date", "missing_price"]
    assert got["Q0003"].commodity == "Li" and got["Q0003"].errors == ["invalid_date", "non_positive_price"]
    assert got["Q0004"].errors == ["invalid_date", "non_positive_price"]
    assert (got["Q0005"].commodity, got["Q0005"].unit, got["Q0005"].source) == ("MHP", "USD/kg", "DESK")


def test_clean_prices_keeps_earliest_arrival(spark):
    rows = quotes(
        spark,
        [
            {"price_id": "B", "commodity": "Ni", "price_date": "2026-01-02", "price_usd": 101.0},
            {"price_id": "A", "commodity": "nickel", "price_date": "2026-01-02", "price_usd": 102.0},
            {"price_id": "A", "commodity": "Ni", "price_date": "2026-01-02", "price_usd": 99.0, "ingestion_ts": LATER},
            {"price_id": "C", "commodity": "Ni", "price_date": "2026-01-02", "price_usd": 98.0, "ingestion_ts": LATER},
            {"price_id": "D", "commodity": "Zn", "price_date": "2026-01-02", "price_usd": 5.0},
        ],
    )
    out = clean.clean_prices(rows).collect()
    assert len(out) == 1
    # Earliest refresh wins; within it the smallest price_id; the later correction loses.
    assert (out[0].price_id, out[0].price_usd, out[0].quality_score) == ("A", 102.0, 0.95)


def test_contract_errors_and_defaults(spark):
    rows = contracts(
        spark,
        [
            {"contract_type": " Forward ", "currency": " usd", "status": None, "counterparty": "  Kōgane Metals  "},
            {"contract_type": "spot", "commodity": None, "notional_volume_tonnes": 0.0, "counterparty": " "},
            {"contract_date": None, "maturity_date": None, "currency": "SGD"},
            {"currency": None, "fx_rate": None, "status": "Active"},
        ],
    )
    got = {r.contract_id: r for r in validate.validate_contracts(rows).collect()}
    ok = got["C0000"]
    assert ok.is_valid and (ok.contract_type, ok.currency, ok.status, ok.counterparty) == (
        "forward",
        "USD",
        "active",
        "Kōgane Metals",
    )
    assert got["C0001"].errors == [
        "unknown_contract_type",
        "unknown_commodity",
        "non_positive_volume",
        "missing_counterparty",
    ]
    assert got["C0002"].errors == ["missing_contract_date", "missing_maturity_date", "unknown_currency"]
    assert (got["C0003"].currency, got["C0003"].fx_rate, got["C0003"].status) == ("USD", 1.0, "active")


def test_clean_contracts_versions(spark):
    rows = contracts(
        spark,
        [
            {"contract_id": "X", "notional_volume_tonnes": 20.0, "margin_pct": None},
            {"contract_id": "X", "notional_volume_tonnes": 10.0, "margin_pct": None},
            {"contract_id": "X", "notional_volume_tonnes": 10.0, "margin_pct": 0.1},
            {"contract_id": "Y", "notional_volume_tonnes": -1.0},
            {"contract_id": "Y", "notional_volume_tonnes": 5.0, "ingestion_ts": LATER},
            {"contract_id": "Z", "commodity": "Pb"},
        ],
    )
    got = {r.contract_id: r for r in clean.clean_contracts(rows).collect()}
    assert set(got) == {"X", "Y"}
    assert (got["X"].notional_volume_tonnes, got["X"].margin_pct) == (10.0, 0.1)
    assert got["Y"].notional_volume_tonnes == 5.0  # only the later version is valid


def test_enrich_contracts_rounding_and_nulls(spark):
    rows = desk(
        spark,
        [
            ("D1", " Copper ", 3.0, 0.335, 10.0, " Acme ", "2026-02-30"),
            ("D1", "Copper", 4.0, 1.0, 10.0, "Acme", "2026-01-01"),
            ("D2", "Nickel", None, 15850.0, 8.5, "Beta", "2026-01-02"),
            ("D3", "Tin", 2.0, 10.0, None, "Gamma", "N/A"),
        ],
    )
    got = {r.contract_id: r for r in clean.enrich_contracts(rows).collect()}
    d1 = got["D1"]
    # 3 * 0.335 = 1.0050000000000001 rounds half away from zero to 1.01.
    assert (d1.commodity, d1.counterparty, d1.contract_date, d1.notional_usd, d1.margin_usd) == ("Cu", "Acme", None, 1.01, 0.1)
    assert got["D2"].notional_usd is None and got["D2"].margin_usd is None
    assert got["D3"].commodity is None and got["D3"].margin_usd is None


def test_ingest_contracts_keeps_every_row(spark):
    rows = desk(spark, [("D1", "nickel", 10.0, 100.0, 8.5, " Acme ", "2026-01-01")] * 2)
    out = clean.ingest_contracts(rows).collect()
    assert len(out) == 2
    assert out[0].margin_rate == pytest.approx(0.085)
    assert (out[0].commodity, out[0].counterparty, out[0].contract_date) == ("Ni", "Acme", date(2026, 1, 1))


def test_weights_restated_and_unknown_dropped(spark):
    w = spark.createDataFrame(
        [
            ("P", " ni ", 0.5, TS0),
            ("P", "Ni", 0.7, LATER),
            ("P", "Zn", 0.3, LATER),
            ("P", "Co", None, LATER),
            ("P", "Co", 0.2, TS0),
            ("P", "Co", 0.4, TS0),
        ],
        "portfolio_id string, commodity string, weight double, updated_at timestamp",
    )
    got = {r.commodity: r.weight for r in clean.latest_weights(w).collect()}
    assert got == {"Ni": 0.7, "Co": 0.4}


def test_a_repeated_fx_quote_keeps_the_row_with_its_bid(spark):
    quote = lambda bid: ("F1", "EUR", "2026-01-05", 1.1, bid, 1.2, "W", TS0)
    kind = "fx_id string, currency string, price_date string, rate_to_usd double, bid double, ask double, source string, ingestion_ts timestamp"
    for pair in ([quote(None), quote(1.0)], [quote(1.0), quote(None)]):
        assert [r.bid for r in clean.clean_fx_rates(spark.createDataFrame(pair, kind)).collect()] == [1.0]
