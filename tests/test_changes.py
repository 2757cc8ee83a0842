"""Month-to-month P&L and restated margins of hand-made books."""

from datetime import date, datetime

from riskframes.operators.changes import margin_restatements, pnl_attribution
from tests import builders

FIRST, LAST = date(2026, 1, 31), date(2026, 3, 31)


def market(spark, prices, rates):
    """Clean prices and FX rates from (code, day, value, day of arrival)."""
    at = lambda rows: [(c, d, float(v), datetime(a.year, a.month, a.day, 23, 59)) for c, d, v, a in rows]
    return (
        spark.createDataFrame(at(prices), "commodity string, price_date date, price_usd double, ingestion_ts timestamp"),
        spark.createDataFrame(at(rates), "currency string, price_date date, rate_to_usd double, ingestion_ts timestamp"),
    )


def test_pnl_is_split_by_cause(spark):
    jan, feb, mar = date(2026, 1, 10), date(2026, 2, 10), date(2026, 3, 10)
    prices, rates = market(spark, [("Ni", jan, 110, jan), ("Ni", feb, 120, feb), ("Ni", mar, 90, mar)], [("EUR", jan, 1, jan), ("EUR", feb, 2, feb)])
    life = lambda start, end, **more: {"notional_volume_tonnes": 1.0, "strike_price_usd": 100.0, "contract_date": start, "maturity_date": end, "portfolio_id": "P", **more}
    book = builders.contracts(
        spark,
        [
            life(jan, date(2026, 12, 31), currency="EUR"),  # 10, then 20 x 2, then -10 x 2
            life(jan, date(2026, 2, 27)),  # gone by the end of February
            life(date(2026, 2, 28), date(2026, 2, 28)),  # live at one month-end only
            life(date(2026, 2, 1), date(2026, 2, 27)),  # live at none
            life(jan, jan, portfolio_id=None),
            life(mar, date(2026, 3, 31), portfolio_id=None, strike_price_usd=None),
        ],
    )
    got = sorted((tuple(r) for r in pnl_attribution(book, prices, rates, FIRST, LAST).collect()), key=str)
    # opening, matured, new, price, FX, closing
    assert got == [
        ("P", date(2026, 2, 28), 20.0, -10.0, 20.0, 10.0, 20.0, 60.0),
        ("P", date(2026, 3, 31), 60.0, -20.0, 0.0, -60.0, 0.0, -20.0),
        (None, date(2026, 3, 31), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_late_rows_change_only_what_is_known_now(spark):
    end, late = date(2026, 1, 31), date(2026, 2, 1)
    prices, rates = market(spark, [("Ni", date(2026, 1, 5), 100, end), ("Ni", date(2026, 1, 30), 50, late)], [("USD", end, 1, end)])
    row = {"notional_volume_tonnes": 10.0, "strike_price_usd": 100.0, "margin_pct": 0.15, "portfolio_id": "P"}
    book = builders.contracts(spark, [{**row, "ingestion_ts": datetime(2026, 1, 31, 23, 59, 59)}, {**row, "ingestion_ts": datetime(2026, 2, 1)}])
    got = sorted(tuple(r) for r in margin_restatements(book, prices, rates, FIRST, date(2026, 2, 28)).collect())
    # Own rate of 15 percent and a buffer of 5; at 50 both contracts are called.
    assert got == [("P", end, 1, 2, 200.0, 200.0, 0, 2), ("P", date(2026, 2, 28), 2, 2, 200.0, 200.0, 2, 2)]


def test_empty_book(spark):
    prices, rates = market(spark, [], [])
    book = builders.contracts(spark, [])
    assert pnl_attribution(book, prices, rates, FIRST, LAST).count() == margin_restatements(book, prices, rates, FIRST, LAST).count() == 0
