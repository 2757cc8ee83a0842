"""Declared schemas of the raw feeds.

Feeds are always read with these schemas; nothing is inferred. Timestamps are
UTC instants (``TimestampType``) and the session time zone is expected to be UTC.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, DT, TS, L = T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMMODITY_QUOTES = _schema(
    ("price_id", S),
    ("commodity", S),
    ("price_date", S),
    ("price_usd", D),
    ("unit", S),
    ("volume", D),
    ("open_usd", D),
    ("high_usd", D),
    ("low_usd", D),
    ("close_usd", D),
    ("source", S),
    ("ingestion_ts", TS),
    ("batch_id", L),
)

FX_QUOTES = _schema(
    ("fx_id", S),
    ("currency", S),
    ("price_date", S),
    ("rate_to_usd", D),
    ("bid", D),
    ("ask", D),
    ("source", S),
    ("ingestion_ts", TS),
    ("batch_id", L),
)

CONTRACTS = _schema(
    ("contract_id", S),
    ("contract_type", S),
    ("commodity", S),
    ("notional_volume_tonnes", D),
    ("strike_price_usd", D),
    ("current_price_usd", D),
    ("contract_date", DT),
    ("maturity_date", DT),
    ("counterparty", S),
    ("currency", S),
    ("fx_rate", D),
    ("margin_pct", D),
    ("status", S),
    ("portfolio_id", S),
    ("notes", S),
    ("ingestion_ts", TS),
    ("batch_id", L),
)

DESK_TRADES = _schema(
    ("contract_id", S),
    ("commodity", S),
    ("quantity_mt", D),
    ("contract_price", D),
    ("margin_pct", D),
    ("customer", S),
    ("start_date", S),
    ("ingestion_ts", TS),
    ("batch_id", L),
)

PORTFOLIO_WEIGHTS = _schema(
    ("portfolio_id", S),
    ("commodity", S),
    ("weight", D),
    ("updated_at", TS),
)

FEEDS: dict[str, T.StructType] = {
    "commodity_quotes": COMMODITY_QUOTES,
    "fx_quotes": FX_QUOTES,
    "contracts": CONTRACTS,
    "desk_trades": DESK_TRADES,
    "portfolio_weights": PORTFOLIO_WEIGHTS,
}
