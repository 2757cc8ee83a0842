"""Value-at-Risk: per-commodity (table pipeline) and per-portfolio measures.

Portfolio measures are grouped jobs over the return panel, so one call covers
every portfolio. Parametric VaR needs only the portfolio return's mean and
deviation plus ``covar_samp(r_i, r_p)`` per commodity (Σw)_i — no N×N matrix.
Historical VaR ranks each portfolio's returns with a window sorted inside the
portfolio's partition; the number of returns per portfolio is bounded by the
calendar, not by the number of portfolios.
"""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframes.functions.codes import COMMODITY_CODES, commodity_code
from riskframes.functions.normal import normal_constants
from riskframes.functions.rounding import money_sum, round_half_away
from riskframes.operators.portfolio import measure_dates, measure_portfolios, return_panel

PARAMETRIC = "parametric"
HISTORICAL = "historical_simulation"
TRADING_DAYS = 252
HIGH_RISK_USD = 1_000_000
MEDIUM_RISK_USD = 100_000


# --------------------------------------------------------------------------- per commodity


def commodity_var(volatility: DataFrame) -> DataFrame:
    """Per-tonne VaR from mean price and mean rolling volatility, per commodity.

    ``var_95_pct`` and ``cvar_99_pct`` are USD per tonne at 1.65 and 2.33
    standard deviations (the second is a 99% VaR, not a shortfall).
    """
    stats = volatility.groupBy("commodity").agg(
        F.avg("price_usd").alias("avg_price"), F.avg("volatility_pct").alias("avg_vol_pct")
    )
    return stats.select(
        "commodity",
        "avg_price",
        "avg_vol_pct",
        round_half_away(F.col("avg_price") * F.lit(1.65) * F.col("avg_vol_pct") / F.lit(100.0), 2).alias("var_95_pct"),
        round_half_away(F.col("avg_price") * F.lit(2.33) * F.col("avg_vol_pct") / F.lit(100.0), 2).alias("cvar_99_pct"),
    )


def risk_level(worst_case: Column) -> Column:
    """``High`` above 1,000,000, ``Medium`` above 100,000, else ``Low`` (NULL is ``Low``)."""
    return (
        F.when(worst_case > HIGH_RISK_USD, F.lit("High"))
        .when(worst_case > MEDIUM_RISK_USD, F.lit("Medium"))
        .otherwise(F.lit("Low"))
    )


def attach_worst_case(contracts: DataFrame, cvar: DataFrame, tonnes: str) -> DataFrame:
    """Join contracts to their commodity's per-tonne 95% VaR and derive the worst case.

    The VaR table has one row per commodity code (at most six), so it is
    broadcast; the contract side is never shuffled.
    """
    pv = cvar.select("commodity", F.col("var_95_pct").alias("pv95"))
    worst = round_half_away(F.col(tonnes) * F.col("pv95"), 2)
    return (
        contracts.join(F.broadcast(pv), on="commodity", how="inner")
        .withColumn("worst_case_usd", worst)
        .withColumn("risk_level", risk_level(F.col("worst_case_usd")))
    )


def contract_worst_case(clean_book: DataFrame, cvar: DataFrame) -> DataFrame:
    """Worst-case one-day loss and risk level of every clean contract."""
    return attach_worst_case(clean_book, cvar, "notional_volume_tonnes").select(
        "contract_id",
        "commodity",
        "portfolio_id",
        "counterparty",
        "notional_volume_tonnes",
        "pv95",
        "worst_case_usd",
        "risk_level",
    )


def contract_risk(enriched: DataFrame, cvar: DataFrame) -> DataFrame:
    """Gold contract risk: desk contracts with ``pv95``, worst case and risk level."""
    return attach_worst_case(enriched, cvar, "quantity_mt").select(
        "contract_id",
        "commodity",
        "quantity_mt",
        "contract_price",
        "margin_pct",
        "notional_usd",
        "margin_usd",
        "pv95",
        "worst_case_usd",
        "risk_level",
    )


# --------------------------------------------------------------------------- per portfolio


def _usd(value: float | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def _param_cols(
    confidence: float, horizon: int, value: float | Column, calculation_date: date | Column
) -> list[Column]:
    return [
        F.lit(confidence).alias("confidence_level"),
        F.lit(horizon).cast("int").alias("time_horizon_days"),
        (calculation_date if isinstance(calculation_date, Column) else F.lit(calculation_date)).alias(
            "calculation_date"
        ),
        _usd(value).alias("portfolio_value_usd"),
    ]


def parametric_measures(
    n: Column, mean: Column, sd: Column, confidence: float, horizon: int, value: float | Column
) -> dict[str, Column]:
    """Normal VaR measures from the moments of the portfolio return.

    ``var_usd``, ``var_pct`` and ``cvar_usd`` keep the absolute-value form in
    which a sure gain reports as a loss and the shortfall adds the drift;
    ``loss_usd`` (signed) and ``expected_shortfall_usd`` (drift subtracted) are
    the textbook forms alongside. Fewer than two observations give NULL.
    """
    z, phi = normal_constants(confidence)
    tail = 1.0 - confidence
    sqrt_h = math.sqrt(horizon)
    ok = n >= 2
    loss = F.lit(z) * sd * F.lit(sqrt_h) - mean * F.lit(float(horizon))
    shortfall_scale = sd * F.lit(sqrt_h) * F.lit(phi) / F.lit(tail)
    V = _usd(value)
    return {
        "var_usd": F.when(ok, round_half_away(F.abs(loss * V), 2)),
        "var_pct": F.when(ok, round_half_away(F.abs(loss) * F.lit(100.0), 4)),
        "cvar_usd": F.when(ok, round_half_away(F.abs((mean * F.lit(float(horizon)) + shortfall_scale) * V), 2)),
        "loss_usd": F.when(ok, round_half_away(loss * V, 2)),
        "expected_shortfall_usd": F.when(
            ok, round_half_away((shortfall_scale - mean * F.lit(float(horizon))) * V, 2)
        ),
        "expected_breaches": round_half_away(F.lit(tail) * F.lit(float(TRADING_DAYS)) / F.lit(float(horizon)), 1),
    }


def _moments() -> list[Column]:
    """Aggregates of a portfolio's panel rows: n, mean, deviation and cov(r_i, r_p)."""
    return [
        F.count(F.lit(1)).alias("n_obs"),
        F.avg("portfolio_return").alias("mean"),
        F.stddev_samp("portfolio_return").alias("sd"),
        *(F.covar_samp(f"r_{code}", "portfolio_return").alias(f"cov_{code}") for code in COMMODITY_CODES),
    ]


def _portfolio_moments(weights: DataFrame, panel: DataFrame) -> DataFrame:
    """Every portfolio with a usable weight, with n, mean, deviation and cov(r_i, r_p)."""
    moments = panel.groupBy("portfolio_id").agg(*_moments())
    portfolios = weights.select("portfolio_id").distinct()
    return portfolios.join(moments, on="portfolio_id", how="left").withColumn(
        "n_obs", F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint")
    )


def parametric_var(
    weights: DataFrame,
    panel: DataFrame,
    confidence: float = 0.99,
    horizon: int = 1,
    value: float | Column = 1_000_000.0,
    calculation_date: date = date(2026, 12, 31),
) -> DataFrame:
    """Normal (variance-covariance) VaR and expected shortfall of every portfolio."""
    columns = _parametric_columns(confidence, horizon, value, calculation_date)
    measures = parametric_measures(F.col("n_obs"), F.col("mean"), F.col("sd"), confidence, horizon, value)
    shortfall = measures["expected_shortfall_usd"].alias("expected_shortfall_usd")
    return _portfolio_moments(weights, panel).select("portfolio_id", *columns, shortfall)


def _parametric_columns(confidence: float, horizon: int, value: float | Column, calculation_date: date) -> list[Column]:
    meas = parametric_measures(F.col("n_obs"), F.col("mean"), F.col("sd"), confidence, horizon, value)
    return [
        F.lit(PARAMETRIC).alias("method"),
        *_param_cols(confidence, horizon, value, calculation_date),
        F.col("n_obs"),
        meas["var_usd"].alias("var_usd"),
        meas["var_pct"].alias("var_pct"),
        meas["cvar_usd"].alias("cvar_usd"),
        meas["loss_usd"].alias("loss_usd"),
        F.lit(None).cast("bigint").alias("breaches_last_year"),
        meas["expected_breaches"].alias("expected_breaches"),
    ]


def _component(cov: Column, weight: Column, confidence: float, horizon: int, value: float | Column) -> Column:
    """``z·cov(r_i, r_p)·√h·w_i·V``."""
    z, _ = normal_constants(confidence)
    return F.lit(z) * cov * F.lit(math.sqrt(horizon)) * weight * _usd(value)


def component_var(
    weights: DataFrame,
    panel: DataFrame,
    confidence: float = 0.99,
    horizon: int = 1,
    value: float | Column = 1_000_000.0,
) -> DataFrame:
    """Each weighted commodity's contribution to its portfolio's parametric VaR.

    ``component_var_usd`` is ``z·cov(r_i, r_p)·√h·w_i·V`` (not divided by σ);
    ``euler_var_usd`` divides by σ so a portfolio's parts add up to
    ``z·σ·√h·V``.
    """
    m = _portfolio_moments(weights, panel)
    cov = F.coalesce(*[F.when(F.col("commodity") == F.lit(c), F.col(f"cov_{c}")) for c in COMMODITY_CODES])
    joined = weights.join(m, on="portfolio_id", how="inner")
    base = _component(cov, F.col("weight"), confidence, horizon, value)
    ok = F.col("n_obs") >= 2
    return joined.select(
        "portfolio_id",
        "commodity",
        "weight",
        "n_obs",
        F.when(ok, round_half_away(base, 2)).alias("component_var_usd"),
        F.when(ok & (F.col("sd") != 0), round_half_away(base / F.col("sd"), 2)).alias("euler_var_usd"),
    )


def tail_index(n: Column, confidence: float) -> Column:
    """0-based rank of the VaR order statistic: ``clamp(floor((1-c)·n), 0, n-1)`` in double."""
    k = F.floor(F.lit(1.0 - confidence) * n.cast("double"))
    return F.greatest(F.lit(0), F.least(k, n - F.lit(1)))


def historical_var(
    weights: DataFrame,
    horizon_rets: DataFrame,
    confidence: float = 0.99,
    horizon: int = 1,
    value: float | Column = 1_000_000.0,
    calculation_date: date = date(2026, 12, 31),
) -> DataFrame:
    """Historical-simulation VaR, tail mean and breach count of every portfolio.

    Returns are ranked ascending inside each portfolio (``row_number``); the
    VaR is the order statistic at ``tail_index``, the tail mean averages the
    k+1 lowest by rank, and breaches count returns strictly below the VaR
    return. The window sort and the final aggregate share the same
    partitioning, so there is one exchange.
    """
    stats = _ranked(horizon_rets, confidence).groupBy("portfolio_id").agg(*_tail())
    portfolios = weights.select("portfolio_id").distinct()
    out = portfolios.join(stats, on="portfolio_id", how="left").withColumn("n", F.coalesce("n", F.lit(0)))
    return out.select("portfolio_id", *_historical_columns(confidence, horizon, value, calculation_date))


def _ranked(horizon_rets: DataFrame, confidence: float) -> DataFrame:
    """Adds each return's place in its portfolio, how many lie below it, and the place ``_k`` (from 0) of the VaR return.

    Null returns come last and don't count.
    """
    lowest = Window.partitionBy("portfolio_id").orderBy(F.col("horizon_return").asc_nulls_last())
    return (
        horizon_rets.withColumn("_rn", F.row_number().over(lowest))
        .withColumn("_below", F.rank().over(lowest) - 1)
        .withColumn("_k", tail_index(F.count("horizon_return").over(Window.partitionBy("portfolio_id")), confidence))
    )


def _tail() -> list[Column]:
    """Aggregates of a portfolio's ranked returns: VaR return, tail mean, breaches and count."""
    x = F.col("horizon_return")
    at_var = F.col("_rn") == F.col("_k") + 1
    return [
        F.max(F.when(at_var, x)).alias("xk"),
        F.avg(F.when(F.col("_rn") <= F.col("_k") + 1, x)).alias("tail_mean"),
        F.max(F.when(at_var, F.col("_below"))).alias("breaches"),
        F.count(x).alias("n"),
    ]


def _historical_columns(confidence: float, horizon: int, value: float | Column, calculation_date: date) -> list[Column]:
    V = _usd(value)
    return [
        F.lit(HISTORICAL).alias("method"),
        *_param_cols(confidence, horizon, value, calculation_date),
        F.col("n").cast("bigint").alias("n_obs"),
        round_half_away(F.abs(F.col("xk") * V), 2).alias("var_usd"),
        round_half_away(F.abs(F.col("xk")) * F.lit(100.0), 4).alias("var_pct"),
        round_half_away(F.abs(F.col("tail_mean")) * V, 2).alias("cvar_usd"),
        round_half_away(-F.col("xk") * V, 2).alias("loss_usd"),
        F.when(F.col("n") > 0, F.col("breaches")).cast("bigint").alias("breaches_last_year"),
        F.when(F.col("n") > 0, round_half_away(F.lit(1.0 - confidence) * F.col("n").cast("double"), 1)).alias("expected_breaches"),
    ]


VAR_RESULT_COLUMNS = [
    "portfolio_id",
    "method",
    "confidence_level",
    "time_horizon_days",
    "calculation_date",
    "var_usd",
    "cvar_usd",
    "portfolio_value_usd",
    "var_pct",
    "component_var",
    "breaches_last_year",
    "expected_breaches",
    "n_obs",
]


def _both_stats(panel: DataFrame, confidence: float, horizon: int) -> DataFrame:
    """What both VaR methods need of each portfolio's returns, in one pass."""
    by_date = Window.partitionBy("portfolio_id").orderBy("price_date")
    full = F.row_number().over(by_date) >= horizon
    summed = F.sum("portfolio_return").over(by_date.rowsBetween(1 - horizon, 0))
    return _ranked(panel.withColumn("horizon_return", F.when(full, summed)), confidence).groupBy("portfolio_id").agg(*_moments(), *_tail())


def _measure_both(confidence: float, horizon: int):
    """What :func:`_both_stats` finds, for :func:`measure_portfolios`."""

    def measure(codes: list[int], held: np.ndarray, series: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        count, n = series.shape
        mean = series.mean(axis=1)
        apart = series - mean[:, None]
        found = {"n_obs": np.full(count, n), "mean": mean, "sd": np.sqrt((apart * apart).sum(axis=1) / max(n - 1, 1))}
        shared = apart @ (held - held.mean(axis=0)) / max(n - 1, 1)
        found |= {f"cov_{code}": shared[:, codes.index(i)] if i in codes else np.zeros(count) for i, code in enumerate(COMMODITY_CODES)}
        full = max(n - horizon + 1, 0)
        if not full:
            none = pa.nulls(count)
            return found | {"xk": none.cast("double"), "tail_mean": none.cast("double"), "breaches": none.cast("int64"), "n": np.zeros(count, "int64")}
        summed = series[:, :full].copy()
        for i in range(1, horizon):
            summed += series[:, i : i + full]
        k = min(max(math.floor((1.0 - confidence) * full), 0), full - 1)
        summed.partition(k, axis=1)
        lowest = np.sort(summed[:, : k + 1], axis=1)
        # Every return below the VaR return is among these.
        return found | {"xk": lowest[:, k], "tail_mean": lowest.mean(axis=1), "breaches": (lowest < lowest[:, k :]).sum(axis=1), "n": np.full(count, full)}

    return measure


_BOTH = "n_obs long, mean double, sd double, " + ", ".join(f"cov_{c} double" for c in COMMODITY_CODES) + ", xk double, tail_mean double, breaches long, n long"


def var_results(
    weights: DataFrame,
    panel: DataFrame,
    confidence: float = 0.99,
    horizon: int = 1,
    value: float | Column = 1_000_000.0,
    calculation_date: date = date(2026, 12, 31),
) -> DataFrame:
    """The VaR results table: both methods per portfolio, with component maps on parametric rows.

    The panel is built and aggregated once for all measures; the rows equal
    those of ``parametric_var``, ``component_var`` and ``historical_var``.
    """
    return _result_rows(weights, _both_stats(panel, confidence, horizon), confidence, horizon, value, calculation_date)


def all_var_results(
    weights: DataFrame,
    returns: DataFrame,
    confidence: float = 0.99,
    horizon: int = 1,
    value: float | Column = 1_000_000.0,
    calculation_date: date = date(2026, 12, 31),
) -> DataFrame:
    """The rows of :func:`var_results` for any number of portfolios, from the commodities' returns.

    No row per portfolio and day is made, so nothing larger than the weights is
    shuffled or sorted.
    """
    stats = measure_portfolios(weights, returns, _measure_both(confidence, horizon), _BOTH)
    return _result_rows(weights, stats, confidence, horizon, value, calculation_date)


def _result_rows(weights: DataFrame, stats: DataFrame, confidence: float, horizon: int, value: float | Column, calculation_date: date) -> DataFrame:
    # At most one weight per commodity.
    held = weights.groupBy("portfolio_id").agg(F.map_from_entries(F.collect_list(F.struct("commodity", "weight"))).alias("_weights"))
    known = held.join(stats, on="portfolio_id", how="left").withColumns({c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("n_obs", "n")})

    covariances = F.create_map(*(x for c in COMMODITY_CODES for x in (F.lit(c), F.col(f"cov_{c}"))))
    parts = F.transform_values(
        "_weights",
        lambda code, weight: F.when(F.col("n_obs") >= 2, round_half_away(_component(F.col("_cov")[code], weight, confidence, horizon, value), 2)),
    )
    no_parts = F.lit(None).cast("map<string,double>")
    both = F.array(
        F.struct(*_parametric_columns(confidence, horizon, value, calculation_date), parts.alias("component_var")),
        F.struct(*_historical_columns(confidence, horizon, value, calculation_date), no_parts.alias("component_var")),
    )
    rows = known.withColumn("_cov", covariances).select("portfolio_id", F.explode(both).alias("_row"))
    return rows.select("portfolio_id", "_row.*").select(*VAR_RESULT_COLUMNS)


def book_positions(contracts: DataFrame) -> DataFrame:
    """Contracts and notional of every book and commodity; ``book`` names the book, also that of contracts without one."""
    book = F.coalesce(F.concat(F.lit("="), "portfolio_id"), F.lit("")).alias("book")
    return contracts.groupBy(book, "portfolio_id", "commodity").agg(F.count(F.lit(1)).alias("contracts"), money_sum("notional_usd").alias("notional_usd"))


def book_var(
    positions: DataFrame, returns: DataFrame, confidence: float = 0.99, horizon: int = 1, calculation_date: date = date(2026, 12, 31)
) -> DataFrame:
    """Both VaR methods for every book, weighted by what it holds and in USD of its own notional.

    ``positions`` is a stored result of :func:`book_positions`: it is read twice.
    A book without notional has no observations.
    """
    books = positions.groupBy("book", "portfolio_id").agg(F.sum("contracts").alias("contracts"), money_sum("notional_usd").alias("_value"))
    share = F.col("notional_usd") / F.sum("notional_usd").over(Window.partitionBy("book"))
    # Each weight fans out into a row per trading day, so the count of partitions is stated.
    parts = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weights = positions.where("notional_usd > 0").repartition(parts, "book").select(F.col("book").alias("portfolio_id"), "commodity", share.alias("weight"))
    stats = measure_portfolios(weights, returns, _measure_both(confidence, horizon), _BOTH).withColumnRenamed("portfolio_id", "book")
    known = books.join(stats, "book", "left").withColumns({c: F.coalesce(c, F.lit(0).cast("bigint")) for c in ("n_obs", "n")})
    methods = (columns(confidence, horizon, F.col("_value"), calculation_date) for columns in (_parametric_columns, _historical_columns))
    rows = known.select("portfolio_id", "contracts", F.explode(F.array(*(F.struct(*m) for m in methods))).alias("_row"))
    return rows.select("portfolio_id", "_row.method", "_row.calculation_date", "contracts", *(f"_row.{c}" for c in ("portfolio_value_usd", "n_obs", "var_usd", "var_pct", "cvar_usd", "loss_usd")))


def equal_weight_var(
    portfolio_weights: DataFrame,
    returns: DataFrame,
    given: DataFrame,
    confidence: float = 0.99,
    horizon: int = 1,
    value: float = 1_000_000.0,
    calculation_date: date = date(2026, 12, 31),
) -> DataFrame:
    """VaR of every portfolio at equal weights, beside ``given``, its ``var_results`` at its own.

    Equal weights leave only the set of commodities to matter, so the VaR is
    computed once per set (63 at most) and broadcast to the portfolios.
    """
    coded = portfolio_weights.select("portfolio_id", commodity_code("commodity").alias("commodity")).where("commodity IS NOT NULL")
    held = coded.groupBy("portfolio_id").agg(F.sort_array(F.collect_set("commodity")).alias("_codes"))
    held = held.select("portfolio_id", "_codes", F.size("_codes").alias("n_assets"), F.concat_ws("+", "_codes").alias("_set"))
    sets = held.select("_set", "_codes", "n_assets").distinct()
    weights = sets.select(F.col("_set").alias("portfolio_id"), F.explode("_codes").alias("commodity"), (1 / F.col("n_assets")).alias("weight"))
    by_set = var_results(weights, return_panel(weights, returns), confidence, horizon, value, calculation_date)
    by_set = by_set.select(F.col("portfolio_id").alias("_set"), "method", "n_obs", "var_usd", "cvar_usd")
    own = given.select("portfolio_id", "method", F.col("var_usd").alias("given_var_usd"))
    return held.join(F.broadcast(by_set), "_set").join(own, ["portfolio_id", "method"], "left").select(
        "portfolio_id", "method", "n_assets", "n_obs", "var_usd", "cvar_usd", "given_var_usd"
    )


def latest_snapshot(df: DataFrame, date_col: str = "calculation_date", known: date | None = None) -> DataFrame:
    """Rows at the table-wide latest ``date_col`` (a one-row broadcast semi join),
    or at ``known`` when the caller already knows the latest date."""
    if known is not None:
        return df.filter(F.col(date_col) == F.lit(known))
    latest = df.agg(F.max(date_col).alias(date_col))
    return df.join(F.broadcast(latest), on=date_col, how="left_semi")


def var_summary(results: DataFrame, calculation_date: date | None = None) -> DataFrame:
    """Latest VaR results, one line per portfolio and method."""
    return latest_snapshot(results, known=calculation_date).select(
        "portfolio_id",
        "method",
        "confidence_level",
        "time_horizon_days",
        "var_usd",
        "cvar_usd",
        "portfolio_value_usd",
        "var_pct",
        "calculation_date",
    ).orderBy("portfolio_id", "method")


# --------------------------------------------------------------------------- trailing windows

TRAILING_COLUMNS = [
    "portfolio_id",
    "calculation_date",
    "method",
    "n_obs",
    "var_usd",
    "var_pct",
    "cvar_usd",
    "breaches_last_year",
    "expected_breaches",
]
TRAILING_SCHEMA = (
    "portfolio_id string, calculation_date date, method string, n_obs bigint, var_usd double, var_pct double, "
    "cvar_usd double, breaches_last_year bigint, expected_breaches double"
)


def trailing_parametric(
    panel: DataFrame, window: int = 252, confidence: float = 0.99, horizon: int = 1, value: float | Column = 1_000_000.0
) -> DataFrame:
    """Parametric VaR on every complete date from exactly the last ``window`` returns.

    Rolling moments come from running sums, so each portfolio's series is
    scanned once (O(n)) instead of re-aggregating every frame (O(n·window)).
    Returns are centred on the portfolio's own mean and the running sums are
    accumulated as DECIMAL, which is exact: the window sum, a difference of
    two running sums, then carries no cancellation error, and the moments
    match a direct two-pass computation to double precision. They are first
    divided by a power of two near the portfolio's largest return, which loses
    nothing and keeps any size of weights within the DECIMAL's range. Dates
    without a full window get no row. ``next_return`` is the return of the next
    complete date, null on the last one.
    """
    ordered = Window.partitionBy("portfolio_id").orderBy("price_date")
    running = ordered.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("portfolio_id")
    r = F.col("portfolio_return")
    centred = (
        panel.select("portfolio_id", "price_date", r.alias("_r"), F.avg(r).over(whole).alias("_c"), F.max(F.abs(r)).over(whole).alias("_most"))
        .withColumn("_unit", F.when(F.col("_most") > 0, F.pow(F.lit(2.0), F.ceil(F.log2("_most")))).otherwise(F.lit(1.0)))
        .withColumn("_x", (F.col("_r") - F.col("_c")) / F.col("_unit"))
    )
    exact = "decimal(38,28)"
    sums = centred.select(
        "portfolio_id",
        "price_date",
        "_c",
        "_unit",
        F.lead("_r").over(ordered).alias("next_return"),
        F.row_number().over(ordered).alias("_i"),
        F.sum(F.col("_x").cast(exact)).over(running).alias("_s1"),
        F.sum((F.col("_x") * F.col("_x")).cast(exact)).over(running).alias("_s2"),
    )
    n = float(window)
    zero = F.lit(0).cast(exact)
    framed = sums.select(
        "portfolio_id",
        "price_date",
        "next_return",
        "_c",
        "_unit",
        "_i",
        (F.col("_s1") - F.coalesce(F.lag("_s1", window).over(ordered), zero)).cast("double").alias("_w1"),
        (F.col("_s2") - F.coalesce(F.lag("_s2", window).over(ordered), zero)).cast("double").alias("_w2"),
    ).filter(F.col("_i") >= window)
    mean = F.col("_w1") * F.col("_unit") / F.lit(n) + F.col("_c")
    var_ = (F.col("_w2") - F.col("_w1") * F.col("_w1") / F.lit(n)) / F.lit(n - 1.0)
    rolled = framed.select(
        "portfolio_id",
        F.col("price_date").alias("calculation_date"),
        mean.alias("_mean"),
        (F.sqrt(F.greatest(var_, F.lit(0.0))) * F.col("_unit")).alias("_sd"),
        "next_return",
    )
    return rolled.select("portfolio_id", "calculation_date", *_trailing_parametric_columns(window, confidence, horizon, value), "next_return")


def _trailing_parametric_columns(window: int, confidence: float, horizon: int, value: float | Column) -> list[Column]:
    """Measures from the mean and deviation of the last ``window`` returns."""
    n = F.lit(window).cast("bigint")
    meas = parametric_measures(n, F.col("_mean"), F.col("_sd"), confidence, horizon, value)
    return [
        F.lit(PARAMETRIC).alias("method"),
        n.alias("n_obs"),
        meas["var_usd"].alias("var_usd"),
        meas["var_pct"].alias("var_pct"),
        meas["cvar_usd"].alias("cvar_usd"),
        F.lit(None).cast("bigint").alias("breaches_last_year"),
        meas["expected_breaches"].alias("expected_breaches"),
    ]


_TRAILING_RAW_SCHEMA = "portfolio_id string, calculation_date date, xk double, tail_mean double, breaches long"


def _sliding_order_stats(window: int, k: int):
    """Per-portfolio pandas function: order statistics of every full sliding window.

    A rolling k-th smallest has no built-in window aggregate, so this one step
    runs as an Arrow-batched ``applyInPandas``. Each group is one portfolio's
    return series, bounded by the number of dates in the calendar.
    """

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("price_date")
        x = pdf["horizon_return"].to_numpy(dtype="float64")
        if len(x) < window:
            return pd.DataFrame(
                {
                    "portfolio_id": pd.Series([], dtype=object),
                    "calculation_date": pd.Series([], dtype=object),
                    "xk": pd.Series([], dtype="float64"),
                    "tail_mean": pd.Series([], dtype="float64"),
                    "breaches": pd.Series([], dtype="int64"),
                }
            )
        views = np.lib.stride_tricks.sliding_window_view(x, window)
        part = np.partition(views, k, axis=1)
        xk = part[:, k]
        lowest = np.sort(part[:, : k + 1], axis=1)
        tail_mean = lowest.mean(axis=1)
        # Every value strictly below the k-th order statistic is among the k+1 lowest.
        breaches = (lowest < xk[:, None]).sum(axis=1)
        return pd.DataFrame(
            {
                "portfolio_id": pdf["portfolio_id"].iloc[0],
                "calculation_date": pdf["price_date"].to_numpy()[window - 1 :],
                "xk": xk,
                "tail_mean": tail_mean,
                "breaches": breaches.astype("int64"),
            }
        )

    return fn


def trailing_historical(
    horizon_rets: DataFrame, window: int = 500, confidence: float = 0.99, value: float | Column = 1_000_000.0
) -> DataFrame:
    """Historical VaR on every date from exactly the last ``window`` horizon returns."""
    raw = horizon_rets.groupBy("portfolio_id").applyInPandas(_sliding_order_stats(window, _tail_rank(window, confidence)), _TRAILING_RAW_SCHEMA)
    return raw.select("portfolio_id", "calculation_date", *_trailing_historical_columns(window, confidence, value))


def _tail_rank(window: int, confidence: float) -> int:
    return int(min(max(math.floor((1.0 - confidence) * float(window)), 0), window - 1))


def _trailing_historical_columns(window: int, confidence: float, value: float | Column) -> list[Column]:
    """Measures from the tail of the last ``window`` horizon returns."""
    V = _usd(value)
    return [
        F.lit(HISTORICAL).alias("method"),
        F.lit(window).cast("bigint").alias("n_obs"),
        round_half_away(F.abs(F.col("xk") * V), 2).alias("var_usd"),
        round_half_away(F.abs(F.col("xk")) * F.lit(100.0), 4).alias("var_pct"),
        round_half_away(F.abs(F.col("tail_mean")) * V, 2).alias("cvar_usd"),
        F.col("breaches").cast("bigint").alias("breaches_last_year"),
        round_half_away(F.lit(1.0 - confidence) * F.lit(float(window)), 1).alias("expected_breaches"),
    ]


def trailing_var(
    panel: DataFrame,
    horizon_rets: DataFrame,
    parametric_window: int = 252,
    historical_window: int = 500,
    confidence: float = 0.99,
    horizon: int = 1,
    value: float | Column = 1_000_000.0,
) -> DataFrame:
    """VaR history: parametric and historical rows for every date with a full window."""
    p = trailing_parametric(panel, parametric_window, confidence, horizon, value)
    h = trailing_historical(horizon_rets, historical_window, confidence, value)
    return p.select(*TRAILING_COLUMNS).unionByName(h.select(*TRAILING_COLUMNS))


def _window_moments(held: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Means and covariances of commodity returns over each run of ``window`` dates, a row each."""
    views = np.lib.stride_tricks.sliding_window_view(held, window, axis=0)
    means = views.mean(axis=2)
    apart = views - means[:, :, None]
    return means, (apart @ apart.transpose(0, 2, 1)).reshape(len(means), -1) / max(window - 1, 1)


def _window_deviations(weights: np.ndarray, covariances: np.ndarray) -> np.ndarray:
    """Deviation of each portfolio's return over each window, from its weights and the covariances there."""
    pairs = (weights[:, :, None] * weights[:, None, :]).reshape(len(weights), -1)
    return np.sqrt(np.maximum(pairs @ covariances.T, 0.0))


def _lowest_in_windows(series: np.ndarray, window: int, count: int) -> np.ndarray:
    """The ``count`` lowest values of each run of ``window`` columns, in order.

    Runs that lie close together share most of their columns. The lowest values of
    the shared ones are found once, and only the others are looked at for each run.
    """
    found, runs = [], series.shape[1] - window + 1
    for start in range(0, runs, window):
        last = min(start + window, runs) - 1
        shared = series[:, last : start + window]
        if shared.shape[1] > count:
            shared = np.partition(shared, count - 1, axis=1)[:, :count]
        edges = np.concatenate([series[:, start:last], series[:, start + window : last + window]], axis=1)
        own = np.lib.stride_tricks.sliding_window_view(edges, last - start, axis=1)
        both = np.concatenate([np.broadcast_to(shared[:, None], (*own.shape[:2], shared.shape[1])), own], axis=2)
        both.partition(count - 1, axis=2)
        found.append(np.sort(both[:, :, :count], axis=2))
    return np.concatenate(found, axis=1)


def _measure_trailing(parametric_window: int, historical_window: int, confidence: float, horizon: int):
    """Moments and tail of each portfolio's trailing windows, for :func:`measure_dates`."""
    rank = _tail_rank(historical_window, confidence)

    def measure(codes: list[int], held: np.ndarray, series: np.ndarray, weights: np.ndarray, first: int) -> dict[str, np.ndarray]:
        none = np.zeros((len(series), 0))
        found = dict.fromkeys(("_mean", "_sd", "xk", "tail_mean"), none) | {"breaches": none.astype("int64")}
        start = max(first + 1 - parametric_window, 0)
        if len(held) - start >= parametric_window:
            means, covariances = _window_moments(held[start:], parametric_window)
            found |= {"_mean": weights @ means.T, "_sd": _window_deviations(weights, covariances)}
        start = max(first + 2 - historical_window - horizon, 0)
        full = len(held) - start - horizon + 1
        if full >= historical_window:
            summed = series[:, start : start + full].copy()
            for i in range(1, horizon):
                summed += series[:, start + i : start + i + full]
            lowest = _lowest_in_windows(summed, historical_window, rank + 1)
            # Every return below the VaR return is among these.
            found |= {"xk": lowest[:, :, rank], "tail_mean": lowest.mean(axis=2), "breaches": (lowest < lowest[:, :, rank:]).sum(axis=2)}
        return found

    return measure


def all_trailing_var(
    weights: DataFrame,
    returns: DataFrame,
    parametric_window: int = 252,
    historical_window: int = 500,
    confidence: float = 0.99,
    horizon: int = 1,
    value: float | Column = 1_000_000.0,
    between: tuple[date, date] | None = None,
) -> DataFrame:
    """The rows of :func:`trailing_var` for any number of portfolios, from the commodities' returns.

    No row per portfolio and day is shuffled, and the rows of a date come from a few
    tasks (see :func:`measure_dates`). ``between`` limits them to some dates.
    """
    measure = _measure_trailing(parametric_window, historical_window, confidence, horizon)
    look_back = max(parametric_window, historical_window + horizon - 1) - 1
    found = measure_dates(weights, returns, measure, "_mean double, _sd double, xk double, tail_mean double, breaches long", look_back, between)
    columns = _trailing_parametric_columns(parametric_window, confidence, horizon, value), _trailing_historical_columns(historical_window, confidence, value)
    names = TRAILING_COLUMNS[2:]
    # Measured before they are made rows: a generator would work out each repeated part of an expression anew.
    flat = found.select("portfolio_id", "calculation_date", "_mean", "xk", *(c.alias(f"{i}_{n}") for i, method in enumerate(columns) for n, c in zip(names, method, strict=True)))
    both = F.array(*(F.struct(F.col(known).isNotNull().alias("_full"), *(F.col(f"{i}_{n}").alias(n) for n in names)) for i, known in enumerate(("_mean", "xk"))))
    rows = flat.select("portfolio_id", "calculation_date", F.explode(both).alias("_row")).where("_row._full")
    return rows.select("portfolio_id", "calculation_date", "_row.*").select(*TRAILING_COLUMNS)


def var_breaches(history: DataFrame, confidence: float = 0.99) -> DataFrame:
    """Actual against expected breaches for every stored VaR result, in any order."""
    ratio = F.when(
        F.col("breaches_last_year").isNotNull() & (F.col("expected_breaches") != 0),
        round_half_away(F.col("breaches_last_year").cast("double") / F.col("expected_breaches"), 2),
    )
    return history.select(
        "portfolio_id",
        "calculation_date",
        "method",
        F.lit(confidence).alias("confidence_level"),
        "var_usd",
        "cvar_usd",
        "breaches_last_year",
        "expected_breaches",
        ratio.alias("breach_ratio"),
    )


def var_breach_history(history: DataFrame, confidence: float = 0.99) -> DataFrame:
    """The rows of :func:`var_breaches`, newest first."""
    return var_breaches(history, confidence).orderBy(F.col("calculation_date").desc(), "method", "portfolio_id")


def _measure_tests(window: int, confidence: float, value: float):
    """Tests and exceptions of each portfolio's trailing parametric VaR, for :func:`measure_portfolios`."""
    z, _ = normal_constants(confidence)
    moments: dict[tuple[int, ...], tuple[np.ndarray, np.ndarray]] = {}

    def measure(codes: list[int], held: np.ndarray, series: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
        count, n = series.shape
        if n <= window:
            return {"n_tests": np.zeros(count, "int64"), "exceptions": np.zeros(count, "int64")}
        if tuple(codes) not in moments:
            # The last date has no next one to be tested on.
            moments[tuple(codes)] = _window_moments(held[:-1], window)
        means, covariances = moments[tuple(codes)]
        sd = _window_deviations(weights, covariances)
        var_usd = np.floor(np.abs((z * sd - weights @ means.T) * value) * 100.0 + 0.5) / 100.0
        return {"n_tests": np.full(count, n - window), "exceptions": (series[:, window:] * value < -var_usd).sum(axis=1)}

    return measure


def var_backtest(weights: DataFrame, returns: DataFrame, window: int = 252, confidence: float = 0.99, value: float = 1_000_000.0) -> DataFrame:
    """Back-test trailing parametric VaR against the next complete date's return.

    The VaR is that of :func:`trailing_parametric`. A portfolio's variance over a
    window follows from its weights and the covariances of its commodities there,
    which all portfolios with these commodities share.
    """
    tests = measure_portfolios(weights, returns, _measure_tests(window, confidence, value), "n_tests long, exceptions long")
    return (
        tests.where("n_tests > 0")
        .withColumn("expected_exceptions", F.lit(1.0 - confidence) * F.col("n_tests").cast("double"))
        .withColumn("exception_rate", F.col("exceptions").cast("double") / F.col("n_tests").cast("double"))
    )


# --------------------------------------------------------------------------- approximations


def approx_historical_var(panel: DataFrame, confidence: float = 0.99, value: float | Column = 1_000_000.0, accuracy: int = 100_000) -> DataFrame:
    """One-day historical VaR from an approximate quantile, for very many portfolios.

    ``percentile_approx`` is a mergeable sketch aggregate: partial on the map
    side, no sort, bounded memory per group. With ``accuracy`` A the rank
    error is at most n/A.
    """
    r = F.col("portfolio_return")
    q = F.percentile_approx(r, 1.0 - confidence, accuracy)
    stats = panel.groupBy("portfolio_id").agg(F.count(F.lit(1)).alias("n_obs"), q.alias("_xk"))
    V = _usd(value)
    return stats.select(
        "portfolio_id",
        "n_obs",
        round_half_away(F.abs(F.col("_xk") * V), 2).alias("var_usd"),
        round_half_away(F.abs(F.col("_xk")) * F.lit(100.0), 4).alias("var_pct"),
    )


QUANTILES = [0.01, 0.05, 0.5, 0.95, 0.99]


def approx_return_quantiles(returns: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate 1st, 5th, 50th, 95th and 99th percentiles of daily returns per commodity."""
    r = F.col("daily_return")
    q = F.percentile_approx(r, QUANTILES, accuracy)
    stats = returns.filter(r.isNotNull()).groupBy("commodity").agg(F.count(F.lit(1)).alias("n_returns"), q.alias("_q"))
    names = ["p01", "p05", "p50", "p95", "p99"]
    return stats.select("commodity", "n_returns", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def var_by_portfolio_size(results: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean VaR per number of weighted commodities and method, also per unit of gross weight."""
    sizes = weights.groupBy("portfolio_id").agg(F.count("weight").cast("int").alias("n"), F.sum(F.abs("weight")).alias("gross"))
    sized = results.join(sizes, "portfolio_id", "left")
    return sized.groupBy(F.coalesce("n", F.lit(0)).alias("n_commodities"), "method").agg(
        F.count(F.lit(1)).alias("portfolios"),
        F.count("var_pct").alias("measured"),
        F.avg("var_pct").alias("avg_var_pct"),
        F.avg(F.when(F.col("gross") > 0, F.col("var_pct") / F.col("gross"))).alias("avg_unit_var_pct"),
    )
