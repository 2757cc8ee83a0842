"""Shared inputs of the risk jobs: raw feeds, derived frames and run parameters.

A :class:`RiskContext` builds each derived frame once per job (lazily) so a
job composed of several operators plans them over one scan of each feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riskframes.operators import clean, margin, portfolio, series
from riskframes.session import dataset_tag, lake_root
from riskframes.sources.feeds import read_feed
from riskframes.sources.lake import Lake


@dataclass(frozen=True)
class RiskParams:
    """Run parameters; the defaults are the desk's standard settings."""

    as_of: date = date(2026, 12, 31)
    calculation_date: date = date(2026, 12, 31)
    confidence: float = 0.99
    horizon: int = 1
    portfolio_value: float = 1_000_000.0
    horizon_returns_days: int = 5
    parametric_window: int = 252
    historical_window: int = 500
    risk_window_days: int = 252
    history_first: date = date(2025, 1, 31)
    history_last: date = date(2026, 12, 31)
    first_month: date = date(2018, 1, 1)
    last_month: date = date(2026, 12, 1)
    top_k: int = 10
    fx_lookback_days: int = 30


@dataclass
class RiskContext:
    spark: SparkSession
    data_dir: str
    params: RiskParams = field(default_factory=RiskParams)
    lake_dir: str | None = None

    @cached_property
    def lake(self) -> Lake:
        root = self.lake_dir or f"{lake_root(self.spark)}/{dataset_tag(self.data_dir)}"
        return Lake(self.spark, root)

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    # ---- silver
    @cached_property
    def prices(self) -> DataFrame:
        return clean.clean_prices(self.feed("commodity_quotes"))

    @cached_property
    def fx_rates(self) -> DataFrame:
        """Clean rates with the columns that further steps use."""
        return clean.clean_fx_rates(self.feed("fx_quotes"), columns=[])

    @cached_property
    def book(self) -> DataFrame:
        return clean.clean_contracts(self.feed("contracts"))

    @cached_property
    def enriched(self) -> DataFrame:
        return clean.enrich_contracts(self.feed("desk_trades"))

    @cached_property
    def weights(self) -> DataFrame:
        return clean.latest_weights(self.feed("portfolio_weights"))

    # ---- series
    @cached_property
    def returns(self) -> DataFrame:
        return series.daily_returns(self.prices)

    @cached_property
    def volatility(self) -> DataFrame:
        return series.rolling_volatility(self.returns)

    @cached_property
    def panel(self) -> DataFrame:
        return portfolio.return_panel(self.weights, self.returns)

    # ---- market data
    @cached_property
    def snapshot(self) -> DataFrame:
        return margin.market_snapshot(self.prices, self.fx_rates, self.params.as_of)
