"""Small input frames built by the tests themselves."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from riskframes.schemas import COMMODITY_QUOTES, CONTRACTS, DESK_TRADES

DAY0 = date(2026, 1, 1)
TS0 = datetime(2026, 1, 1, 17, 15)


def series(spark: SparkSession, by_code: dict[str, list[float]]) -> DataFrame:
    """Daily-return rows ``(commodity, price_date, daily_return)``: array position becomes a date."""
    rows = [(code, DAY0 + timedelta(days=i), float(r)) for code, values in by_code.items() for i, r in enumerate(values)]
    return spark.createDataFrame(rows, "commodity string, price_date date, daily_return double")


def weights(spark: SparkSession, rows: list[tuple[str, str, float]]) -> DataFrame:
    """Usable weights ``(portfolio_id, commodity, weight)``, partitioned as the cleaner leaves them."""
    return spark.createDataFrame(rows, "portfolio_id string, commodity string, weight double").repartition(4, "portfolio_id")


def prices(spark: SparkSession, by_code: dict[str, list[float]]) -> DataFrame:
    rows = [(code, DAY0 + timedelta(days=i), float(p)) for code, values in by_code.items() for i, p in enumerate(values)]
    return spark.createDataFrame(rows, "commodity string, price_date date, price_usd double")


def quotes(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw price quotes; unspecified fields are NULL (ingestion time defaults to one refresh)."""
    names = COMMODITY_QUOTES.fieldNames()
    full = []
    for i, r in enumerate(rows):
        base = {n: None for n in names}
        base.update({"price_id": f"Q{i:04d}", "ingestion_ts": TS0, "batch_id": 1})
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, COMMODITY_QUOTES)


def contracts(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Raw contract rows: a valid USD forward on Ni unless a field says otherwise."""
    names = CONTRACTS.fieldNames()
    full = []
    for i, r in enumerate(rows):
        base = {n: None for n in names}
        base.update(
            {
                "contract_id": f"C{i:04d}",
                "contract_type": "forward",
                "commodity": "Ni",
                "notional_volume_tonnes": 100.0,
                "contract_date": date(2026, 1, 5),
                "maturity_date": date(2026, 7, 5),
                "counterparty": "Acme Metals",
                "currency": "USD",
                "ingestion_ts": TS0,
                "batch_id": 1,
            }
        )
        base.update(r)
        full.append(tuple(base[n] for n in names))
    return spark.createDataFrame(full, CONTRACTS)


def desk(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Desk trades ``(contract_id, commodity, quantity_mt, contract_price, margin_pct, customer, start_date)``."""
    full = [(*r, TS0, 1) for r in rows]
    return spark.createDataFrame(full, DESK_TRADES)
