"""Price-series analytics over the clean (one row per commodity and day) series.

The clean series is bounded by the commodity domain times the calendar span,
not by feed volume: however many quotes arrive, de-duplication reduces them
to at most one row per commodity and day before any window runs. Windows
therefore partition by commodity and order by date over a few thousand rows
each.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframes.functions.codes import COMMODITY_CODES, strip_ws
from riskframes.functions.rounding import round_half_away

TRADING_DAYS = 252


def _by_commodity() -> Window:
    return Window.partitionBy("commodity").orderBy("price_date")


def daily_returns(prices: DataFrame) -> DataFrame:
    """Simple return of each clean price against the previous available one.

    ``prev_price`` is the previous row of the same commodity by date (gaps are
    not filled); the first row of a series has NULL ``prev_price`` and return.
    """
    w = _by_commodity()
    prev = F.lag("price_usd").over(w)
    return prices.select(
        "commodity",
        "price_date",
        "price_usd",
        prev.alias("prev_price"),
    ).withColumn("daily_return", (F.col("price_usd") - F.col("prev_price")) / F.col("prev_price"))


def rolling_volatility(returns: DataFrame, window_rows: int = 4) -> DataFrame:
    """Sample deviation of returns over the current row and ``window_rows - 1`` before it.

    The frame counts rows, not calendar days; NULL returns are skipped and
    fewer than two values give NULL. ``volatility_pct`` is ×100, 4 places.
    """
    w = _by_commodity().rowsBetween(-(window_rows - 1), 0)
    return returns.withColumn("volatility_3d", F.stddev_samp("daily_return").over(w)).withColumn(
        "volatility_pct", round_half_away(F.lit(100.0) * F.col("volatility_3d"), 4)
    )


def calendar_volatility(returns: DataFrame, days: int = 30, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Sample deviation of each commodity's returns over the last ``days`` calendar days, the row's own included.

    The frame goes by date, so gaps leave fewer returns in it instead of reaching
    further back. Fewer than two returns give null.
    """
    recent = Window.partitionBy("commodity").orderBy(F.unix_date("price_date")).rangeBetween(1 - days, 0)
    return returns.select(
        "commodity",
        "price_date",
        F.count("daily_return").over(recent).alias("n_returns"),
        F.stddev_samp("daily_return").over(recent).alias("volatility"),
    ).withColumn("annualized_vol", F.col("volatility") * F.lit(math.sqrt(trading_days)))


def volatility(returns: DataFrame, key: str = "commodity", value: str = "daily_return", trading_days: int = TRADING_DAYS) -> DataFrame:
    """Whole-series daily and annualised volatility of every ``key`` (unrounded).

    Null returns don't count; fewer than two returns give null.
    """
    return returns.groupBy(key).agg(
        F.count(value).alias("n_returns"),
        F.stddev_samp(value).alias("daily_vol"),
    ).withColumn("annualized_vol", F.col("daily_vol") * F.lit(math.sqrt(trading_days)))


def _drawdowns(prices: DataFrame, key: str, value: str = "price_usd") -> DataFrame:
    w = Window.partitionBy(key).orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    peak = F.max(value).over(w)
    return prices.withColumn("_dd", (peak - F.col(value)) / peak)


def max_drawdown(prices: DataFrame, key: str = "commodity", value: str = "price_usd") -> DataFrame:
    """Largest fall from a running peak of every ``key``, as a positive fraction.

    The running peak is a cumulative ``max`` window, evaluated in one pass.
    """
    return (
        _drawdowns(prices, key, value)
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_prices"), F.max("_dd").alias("max_drawdown"))
    )


def portfolio_swings(panel: DataFrame, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Volatility of every portfolio and the largest fall of its compounded value from a peak.

    A portfolio starts at a value of 1, which counts as its first peak. A loss
    of the whole value or more leaves a drawdown of 1 or more.
    """
    by_date = Window.partitionBy("portfolio_id").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    valued = panel.select("portfolio_id", "price_date", "portfolio_return", F.product(1 + F.col("portfolio_return")).over(by_date).alias("_value"))
    peak = F.greatest(F.lit(1.0), F.max("_value").over(by_date))
    sd = F.stddev_samp("portfolio_return")
    return valued.withColumn("_dd", (peak - F.col("_value")) / peak).groupBy("portfolio_id").agg(
        F.count("portfolio_return").alias("n_returns"),
        sd.alias("daily_vol"),
        (sd * F.lit(math.sqrt(trading_days))).alias("annualized_vol"),
        F.max("_dd").alias("max_drawdown"),
    )


def volatility_summary(returns: DataFrame, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Per-commodity return statistics and price change, most volatile first.

    ``data_points`` counts every row including the first (NULL) return; the
    price change is last minus first price by date, via ``max_by``/``min_by``.
    """
    sd = F.stddev_samp("daily_return")
    out = returns.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("data_points"),
        round_half_away(F.avg("daily_return"), 6).alias("avg_daily_return"),
        round_half_away(sd, 6).alias("daily_vol"),
        round_half_away(sd * F.lit(math.sqrt(trading_days)), 4).alias("annualized_vol"),
        round_half_away(F.min("daily_return"), 6).alias("min_return"),
        round_half_away(F.max("daily_return"), 6).alias("max_return"),
        round_half_away(F.max_by("price_usd", "price_date") - F.min_by("price_usd", "price_date"), 2).alias(
            "price_change"
        ),
    )
    return out.orderBy(F.col("annualized_vol").desc_nulls_last(), "commodity")


def series_completeness(prices: DataFrame) -> DataFrame:
    """Per price date: how many commodities have a clean price, and which are missing."""
    codes = F.array(*[F.lit(c) for c in COMMODITY_CODES])
    per_day = prices.groupBy("price_date").agg(F.collect_set("commodity").alias("_present"))
    missing = F.filter(codes, lambda c: ~F.array_contains(F.col("_present"), c))
    return per_day.select(
        "price_date",
        F.size("_present").cast("int").alias("n_commodities"),
        missing.alias("missing"),
    ).withColumn("is_complete", F.size("missing") == 0)


def risk_metrics(
    returns: DataFrame,
    calculation_date: date,
    window_days: int = TRADING_DAYS,
    trading_days: int = TRADING_DAYS,
) -> DataFrame:
    """Trailing-window risk statistics per commodity at ``calculation_date``.

    The window is each commodity's last ``window_days`` non-null returns dated
    on or before the calculation date. Volatility is annualised and in
    percent; skewness and excess kurtosis are population moments; drawdown is
    over the window's prices, in percent.
    """
    eligible = returns.filter(
        (F.col("price_date") <= F.lit(calculation_date)) & F.col("daily_return").isNotNull()
    )
    recent = Window.partitionBy("commodity").orderBy(F.col("price_date").desc())
    window = eligible.withColumn("_rn", F.row_number().over(recent)).filter(F.col("_rn") <= window_days)
    with_dd = _drawdowns(window, "commodity")
    sd = F.stddev_samp("daily_return")
    return with_dd.groupBy("commodity").agg(
        F.lit(calculation_date).alias("calculation_date"),
        F.lit(window_days).cast("int").alias("window_days"),
        F.count(F.lit(1)).alias("n_obs"),
        (F.lit(100.0) * F.lit(math.sqrt(trading_days)) * sd).alias("daily_volatility"),
        F.avg("daily_return").alias("mean_return"),
        F.skewness("daily_return").alias("skewness"),
        F.kurtosis("daily_return").alias("kurtosis"),
        (F.lit(100.0) * F.max("_dd")).alias("max_drawdown_pct"),
    )


def portfolio_risk_metrics(panel: DataFrame, calculation_date: date, window_days: int = TRADING_DAYS, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Trailing-window risk statistics of every portfolio, as ``risk_metrics`` has them per commodity.

    The window is a portfolio's last ``window_days`` returns dated on or before
    the calculation date. Its value is 1 on the window's first date and grows by
    each later return; a portfolio whose value ever reaches 0 is lost, with a
    drawdown of 100.
    """
    by_date = Window.partitionBy("portfolio_id").orderBy("price_date")
    newest = Window.partitionBy("portfolio_id").orderBy(F.col("price_date").desc())
    dated = panel.where(F.col("price_date") <= F.lit(calculation_date)).select("portfolio_id", "price_date", "portfolio_return")
    window = dated.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= window_days)
    growth = F.when(F.row_number().over(by_date) == 1, F.lit(1.0)).otherwise(1 + F.col("portfolio_return"))
    valued = window.withColumn("_growth", growth).withColumn("_value", F.product("_growth").over(by_date.rowsBetween(Window.unboundedPreceding, 0)))
    return _drawdowns(valued, "portfolio_id", "_value").groupBy("portfolio_id").agg(
        F.lit(calculation_date).alias("calculation_date"),
        F.lit(window_days).cast("int").alias("window_days"),
        F.count(F.lit(1)).alias("n_obs"),
        (F.lit(100.0 * math.sqrt(trading_days)) * F.stddev_samp("portfolio_return")).alias("daily_volatility"),
        F.avg("portfolio_return").alias("mean_return"),
        F.skewness("portfolio_return").alias("skewness"),
        F.kurtosis("portfolio_return").alias("kurtosis"),
        F.when(F.min("_value") <= 0, F.lit(100.0)).otherwise(100 * F.max("_dd")).alias("max_drawdown_pct"),
    )


def with_price_per_tonne(prices: DataFrame) -> DataFrame:
    """Add ``is_per_kg`` and ``price_per_tonne``; only the unit USD/kg, in any case, counts as per kilogram."""
    per_kg = F.coalesce(F.lower(strip_ws("unit")) == "usd/kg", F.lit(False))
    return prices.withColumn("is_per_kg", per_kg).withColumn("price_per_tonne", F.when(per_kg, F.col("price_usd") * 1000).otherwise(F.col("price_usd")))


def price_unit_audit(prices: DataFrame, trading_days: int = TRADING_DAYS) -> DataFrame:
    """Volatility and drawdown of each commodity at the prices as quoted and at prices per tonne.

    ``prices`` is the result of :func:`with_price_per_tonne`. Both measures come
    from one pass over each commodity's series.
    """
    by_date = _by_commodity()
    so_far = by_date.rowsBetween(Window.unboundedPreceding, 0)
    measures = []
    for value, ending in (("price_usd", ""), ("price_per_tonne", "_per_tonne")):
        before, peak = F.lag(value).over(by_date), F.max(value).over(so_far)
        prices = prices.withColumn(f"_return{ending}", (F.col(value) - before) / before).withColumn(f"_dd{ending}", (peak - F.col(value)) / peak)
        measures.append((F.stddev_samp(f"_return{ending}") * F.lit(math.sqrt(trading_days))).alias(f"annualized_vol{ending}"))
        measures.append(F.max(f"_dd{ending}").alias(f"max_drawdown{ending}"))
    found = prices.groupBy("commodity").agg(F.count(F.lit(1)).alias("n_prices"), F.count_if("is_per_kg").alias("n_per_kg"), *measures)
    return found.select("commodity", "n_prices", "n_per_kg", "annualized_vol", "annualized_vol_per_tonne", "max_drawdown", "max_drawdown_per_tonne")
