"""Margin impacts, summaries and the as-of lookups on small books."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from riskframes.operators import margin
from riskframes.operators.clean import clean_contracts
from tests.builders import contracts

AS_OF = date(2026, 6, 13)


def snapshot(spark, prices=None, rates=None):
    rows = [("commodity", c, v) for c, v in (prices or {"Ni": 20000.0}).items()]
    rows += [("currency", c, v) for c, v in (rates or {}).items()]
    return spark.createDataFrame(rows, "kind string, code string, value double")


def impacts(spark, rows, prices=None, rates=None):
    book = clean_contracts(contracts(spark, rows))
    out = margin.margin_impacts(book, snapshot(spark, prices, rates), AS_OF)
    return {r.contract_id: r for r in out.collect()}


BASE = {"strike_price_usd": 18000.0}


def test_base_case(spark):
    r = impacts(spark, [BASE])["C0000"]
    assert r.notional_usd == 2_000_000.0
    assert r.mark_to_market_usd == 200_000.0
    assert r.unrealized_pnl_usd == 200_000.0
    assert r.margin_required_usd == 340_000.0
    assert r.margin_buffer_usd == 100_000.0
    assert r.margin_call_triggered is False
    assert r.exposure_contribution_pct == 100.0
    assert r.calculation_date == AS_OF
    assert (r.price_missing, r.fx_missing) == (False, True)


def test_fx_multiplies_pnl(spark):
    r = impacts(spark, [{**BASE, "currency": "EUR"}], rates={"EUR": 1.5})["C0000"]
    assert r.unrealized_pnl_usd == 300_000.0
    assert r.fx_missing is False


def test_loss_beyond_threshold_calls(spark):
    r = impacts(spark, [{"strike_price_usd": 30000.0}])["C0000"]
    assert r.unrealized_pnl_usd == -1_000_000.0
    assert r.margin_call_triggered is True


def test_small_loss_does_not_call(spark):
    r = impacts(spark, [{"strike_price_usd": 20100.0}])["C0000"]
    assert r.unrealized_pnl_usd == -10_000.0
    assert r.margin_call_triggered is False  # threshold is 0.05 * 340,000 = 17,000


def test_contract_rate_overrides_schedule(spark):
    assert impacts(spark, [{**BASE, "margin_pct": 0.20}])["C0000"].margin_required_usd == 500_000.0


def test_zero_rate_and_missing_strike_fall_back(spark):
    r = impacts(spark, [{"margin_pct": 0.0}, {"strike_price_usd": 0.0}])
    assert r["C0000"].margin_required_usd == 340_000.0
    assert r["C0000"].mark_to_market_usd == 0.0
    assert r["C0001"].unrealized_pnl_usd == 0.0


def test_missing_price_counts_as_zero_and_flags(spark):
    r = impacts(spark, [{"commodity": "Co", "strike_price_usd": 100.0}])["C0000"]
    assert r.price_missing is True
    assert r.notional_usd == 0.0
    assert r.unrealized_pnl_usd == -10_000.0
    assert r.margin_call_triggered is True


def test_exposure_shares_within_book(spark):
    rows = [
        {"notional_volume_tonnes": 100.0, "portfolio_id": "B1"},
        {"commodity": "Co", "notional_volume_tonnes": 50.0, "portfolio_id": "B1"},
        {"notional_volume_tonnes": 1.0},
        {"notional_volume_tonnes": 3.0},
    ]
    r = impacts(spark, rows, prices={"Ni": 20000.0, "Co": 40000.0})
    assert r["C0000"].exposure_contribution_pct == 50.0
    assert r["C0001"].exposure_contribution_pct == 50.0
    # NULL portfolio ids form one book of their own.
    assert r["C0002"].exposure_contribution_pct == 25.0
    assert r["C0003"].exposure_contribution_pct == 75.0


def test_largest_notional_first(spark):
    book = clean_contracts(contracts(spark, [{"notional_volume_tonnes": 1.0}, {"notional_volume_tonnes": 1000.0}]))
    ordered = margin.contract_margins(book, snapshot(spark), AS_OF).collect()
    assert [r.contract_id for r in ordered] == ["C0001", "C0000"]


def test_summary_totals_equal_row_sums(spark):
    book = clean_contracts(contracts(spark, [BASE, {"notional_volume_tonnes": 200.0, "strike_price_usd": 30000.0}]))
    rows = margin.margin_impacts(book, snapshot(spark), AS_OF)
    s = margin.margin_summary(rows).collect()[0]
    assert s.contract_count == 2 and s.margin_calls == 1
    detail = rows.collect()
    assert s.total_notional_usd == pytest.approx(sum(r.notional_usd for r in detail))
    assert s.total_unrealized_pnl_usd == pytest.approx(sum(r.unrealized_pnl_usd for r in detail))
    assert s.avg_margin_pct == round(s.total_margin_required_usd / s.total_notional_usd * 100, 4)


def test_empty_book_has_no_summary_rows(spark):
    book = clean_contracts(contracts(spark, [BASE])).filter(F.lit(False))
    rows = margin.margin_impacts(book, snapshot(spark), AS_OF)
    assert margin.margin_summary(rows).count() == 0


def test_month_end_liveness(spark):
    book = clean_contracts(
        contracts(
            spark,
            [
                {"contract_date": date(2025, 1, 31), "maturity_date": date(2025, 3, 30)},
                {"contract_date": date(2025, 2, 1), "maturity_date": date(2025, 2, 28)},
                {"contract_date": date(2025, 5, 2), "maturity_date": date(2025, 4, 1)},
            ],
        )
    )
    live = margin.live_at_month_ends(book, date(2025, 1, 31), date(2026, 12, 31))
    got = sorted((r.contract_id, r.calculation_date) for r in live.collect())
    assert got == [
        ("C0000", date(2025, 1, 31)),
        ("C0000", date(2025, 2, 28)),
        ("C0001", date(2025, 2, 28)),
    ]


def test_schedule_is_replaceable(spark):
    book = clean_contracts(contracts(spark, [BASE]))
    out = margin.margin_impacts(book, snapshot(spark), AS_OF, schedule={"Ni": (0.30, 0.10)}).collect()[0]
    assert out.margin_buffer_usd == 200_000.0 and out.margin_required_usd == 800_000.0
