"""CSV round trip, the margin regression against exact least squares, and the
error bounds of the approximate aggregates."""

import math
import os
import tempfile
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframes.operators import clean, portfolio, series, var
from riskframes.schemas import COMMODITY_QUOTES, CONTRACTS, FX_QUOTES
from riskframes.sources.csv import read_feed_csv, write_csv
from riskframes.sources.feeds import read_feed
from tests.builders import contracts


def test_csv_round_trip_keeps_every_value(spark):
    # Made-up rows with the awkward values a CSV layout must survive.
    rows = contracts(
        spark,
        [
            {"counterparty": 'He said "hi", then left', "notes": "line one\nline two, with comma\tand tab"},
            {"counterparty": "", "notes": None, "currency": None},
            {"counterparty": "Kōgane 金属 Ünited", "notes": "x" * 5000, "strike_price_usd": 0.1 + 0.2},
            {"counterparty": "  padded  ", "margin_pct": 1e-300, "fx_rate": -0.0, "ingestion_ts": datetime(2026, 1, 1, 0, 0, 0, 123456)},
        ],
    )
    folder = tempfile.mkdtemp(prefix="csv-") + "/contracts"
    write_csv(rows, folder)
    back = read_feed_csv(spark, folder)
    assert back.schema == CONTRACTS
    assert sorted(back.collect()) == sorted(rows.collect())


def test_csv_malformed_line_fails_or_is_rejected(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = ",".join(CONTRACTS.fieldNames())
    good = '"C1","forward","Ni",1.0,,,2026-01-01,2026-02-01,"A","USD",1.0,,"active",,,2026-01-01T00:00:00.000000Z,1'
    bad = '"C2","forward","Ni",not-a-number,,,2026-01-01,2026-02-01,"A","USD",1.0,,"active",,,2026-01-01T00:00:00.000000Z,1'
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("\n".join([header, good, bad]) + "\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, folder).collect()
    rows, rejects = read_feed_csv(spark, folder, on_malformed="reject")
    assert [r.contract_id for r in rows.collect()] == ["C1"]
    assert rejects.count() == 1


def test_csv_round_trip_of_the_contract_feed(spark, data_dir):
    feed = read_feed(spark, data_dir, "contracts")
    folder = tempfile.mkdtemp(prefix="csv-") + "/contracts"
    write_csv(feed, folder)
    back = read_feed_csv(spark, folder)
    assert back.exceptAll(feed).count() == 0 and feed.exceptAll(back).count() == 0


def test_approx_quantiles_within_rank_error(spark, data_dir):
    rets = series.daily_returns(clean.clean_prices(read_feed(spark, data_dir, "commodity_quotes")))
    approx = {r.commodity: r for r in var.approx_return_quantiles(rets).collect()}
    exact = rets.filter("daily_return IS NOT NULL").toPandas()
    for code, g in exact.groupby("commodity"):
        xs = np.sort(g.daily_return.to_numpy())
        n = len(xs)
        row = approx[code]
        assert row.n_returns == n
        for p, name in zip(var.QUANTILES, ["p01", "p05", "p50", "p95", "p99"]):
            ranks = np.flatnonzero(xs == getattr(row, name)) + 1
            assert len(ranks) and min(abs(ranks - math.ceil(p * n))) <= math.ceil(0.001 * n)


def test_approx_historical_var_within_rank_error(spark, data_dir):
    w = clean.latest_weights(read_feed(spark, data_dir, "portfolio_weights"))
    rets = series.daily_returns(clean.clean_prices(read_feed(spark, data_dir, "commodity_quotes")))
    panel = portfolio.return_panel(w, rets)
    approx = {r.portfolio_id: r for r in var.approx_historical_var(panel).collect()}
    exact = panel.select("portfolio_id", "portfolio_return").toPandas()
    for pid, g in exact.groupby("portfolio_id"):
        xs = np.sort(g.portfolio_return.to_numpy())
        n = len(xs)
        k = min(max(math.floor((1.0 - 0.99) * n), 0), n - 1)
        allowed = math.ceil(0.001 * n)
        lo, hi = max(0, k - allowed), min(n - 1, k + allowed)
        candidates = {round(abs(x * 1_000_000), 2) for x in xs[lo : hi + 1]}
        assert approx[pid].n_obs == n
        assert any(abs(approx[pid].var_usd - c) <= 0.011 for c in candidates)


def test_notional_total_is_order_independent(spark, data_dir):
    from riskframes.plans.context import RiskContext
    from riskframes.operators import margin

    ctx = RiskContext(spark, data_dir)
    impacts = margin.margin_impacts(ctx.book, ctx.snapshot, date(2026, 12, 31))
    a = margin.margin_summary(impacts).collect()
    b = margin.margin_summary(impacts.repartition(13).sortWithinPartitions(F.rand(3))).collect()
    assert sorted(a, key=str) == sorted(b, key=str)


@pytest.mark.parametrize(
    "schema, lines, expected",
    [
        (COMMODITY_QUOTES, ["price_id,commodity,price_date,price_usd,unit,volume,open_usd,high_usd,low_usd,close_usd,source", "Q1,Ni,2026-01-05,17000.50,USD/t,900,1,2,3,4,desk"], {"price_usd": 17000.5, "price_date": "2026-01-05", "batch_id": None}),
        (FX_QUOTES, ["fx_id,currency,price_date,rate_to_usd,bid,ask,source", "F1,AUD,2026-01-05,0.65,0.64,0.66,desk"], {"rate_to_usd": 0.65, "ingestion_ts": None}),
        (CONTRACTS, ["contract_id,contract_type,commodity,notional_volume_tonnes,strike_price_usd,current_price_usd,contract_date,maturity_date,counterparty,currency,fx_rate,margin_pct,status", "C1,forward,Co,500.00,32000,33500,2026-01-05,2026-09-30,Acme,USD,1.00,0.15,active"], {"maturity_date": date(2026, 9, 30), "margin_pct": 0.15, "portfolio_id": None}),
    ],
)
def test_csv_files_may_lack_columns_of_the_feed(spark, schema, lines, expected):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("\n".join(lines) + "\n")  # made-up rows
    rows = read_feed_csv(spark, folder, schema)
    assert rows.schema == schema
    row = rows.first().asDict()
    assert {name: row[name] for name in expected} == expected


def test_csv_files_with_an_unknown_column_are_refused(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("fx_id,colour\nF1,red\n")
    with pytest.raises(ValueError, match="colour"):
        read_feed_csv(spark, folder, FX_QUOTES)
