"""Portfolio return panels: weighted returns on each portfolio's complete dates.

Plan shape: usable weights are shuffled once by ``portfolio_id``; the table
of complete dates per commodity set (63 sets × calendar, a bounded table) is
broadcast to them; every later per-portfolio window or aggregate reuses that
hash partitioning, so the portfolio side of the plan has a single exchange
no matter how many steps follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframes.functions.codes import COMMODITY_CODES


def _ret_col(code: str) -> str:
    return f"r_{code}"


def _bit(code: str) -> int:
    return 1 << COMMODITY_CODES.index(code)


ALL_SETS = list(range(1, 1 << len(COMMODITY_CODES)))


def returns_by_date(returns: DataFrame) -> DataFrame:
    """One row per date with a return: ``r_<code>`` per commodity, NULL where it has none."""
    return returns.filter(F.col("daily_return").isNotNull()).groupBy("price_date").agg(
        *[F.max(F.when(F.col("commodity") == F.lit(c), F.col("daily_return"))).alias(_ret_col(c)) for c in COMMODITY_CODES]
    )


def complete_dates_by_set(returns: DataFrame) -> DataFrame:
    """``(_sig, price_date, r_<code>...)``: for every non-empty commodity set
    (a bitmask over the code domain) each date on which all of its members have
    a return, with that date's returns.

    Completeness depends only on which commodities a portfolio holds, never on
    its weights, so this table is computed once for all portfolios. It is
    bounded by 63 sets times the calendar, whatever the number of portfolios.
    """
    wide = returns_by_date(returns)
    mask = sum((F.when(F.col(_ret_col(c)).isNotNull(), F.lit(_bit(c))).otherwise(F.lit(0)) for c in COMMODITY_CODES), F.lit(0))
    subsets = F.array(*[F.lit(x) for x in ALL_SETS])
    return wide.withColumn("_mask", mask).select(
        F.explode(F.filter(subsets, lambda sub: F.col("_mask").bitwiseAND(sub) == sub)).alias("_sig"),
        "price_date",
        *[_ret_col(c) for c in COMMODITY_CODES],
    )


def wide_weights(weights: DataFrame) -> DataFrame:
    """One row per portfolio: ``w_<code>`` per commodity (NULL if not held),
    ``n_assets`` and ``_sig``, the bitmask of held commodities.

    Grouping by ``portfolio_id`` reuses the weights' hash partitioning, so
    this step adds no exchange.
    """
    w = weights.groupBy("portfolio_id").agg(
        *[F.max(F.when(F.col("commodity") == F.lit(c), F.col("weight"))).alias(f"w_{c}") for c in COMMODITY_CODES],
        F.count(F.lit(1)).cast("int").alias("n_assets"),
    )
    sig = sum((F.when(F.col(f"w_{c}").isNotNull(), F.lit(_bit(c))).otherwise(F.lit(0)) for c in COMMODITY_CODES), F.lit(0))
    return w.withColumn("_sig", sig)


def _recent_dates(dates: DataFrame, first: date, last: date, look_back: int) -> DataFrame:
    """Of each commodity set, the dates from ``first`` to ``last`` and the ``look_back`` complete dates before them."""
    earlier = F.col("price_date") < F.lit(first)
    newest = Window.partitionBy("_sig", "_earlier").orderBy(F.col("price_date").desc())
    ranked = dates.where(F.col("price_date") <= F.lit(last)).withColumn("_earlier", earlier).withColumn("_back", F.row_number().over(newest))
    return ranked.where(~F.col("_earlier") | (F.col("_back") <= look_back)).drop("_earlier", "_back")


def _summed(dates: DataFrame, horizon: int) -> DataFrame:
    """Each commodity's returns summed over the last ``horizon`` complete dates of its set, full windows only."""
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    ordered = Window.partitionBy("_sig").orderBy("price_date")
    sums = {_ret_col(c): F.sum(_ret_col(c)).over(ordered.rowsBetween(1 - horizon, 0)) for c in COMMODITY_CODES}
    return dates.withColumns(sums | {"_i": F.row_number().over(ordered)}).where(F.col("_i") >= horizon).drop("_i")


def return_panel(weights: DataFrame, returns: DataFrame, between: tuple[date, date] | None = None, look_back: int = 0, horizon: int = 1) -> DataFrame:
    """One row per portfolio and complete date.

    With ``horizon``, returns are sums over that many complete dates. A sum of
    weighted returns is the weighted sum of returns, so they are summed once per
    commodity set and no portfolio's rows need sorting.

    ``between`` (first and last date) limits the panel to those dates and the
    ``look_back`` complete dates before them, which trailing windows need.

    Columns: ``portfolio_id, price_date, portfolio_return, n_assets`` and, for
    each commodity code, its return (``r_<code>``), NULL where the portfolio
    does not hold it. A date is complete when every weighted commodity has a
    non-null return that day; other dates are left out, never filled with zero.

    Plan: each portfolio's weights become one wide row (no exchange beyond the
    weights' own), and an equi-join on the held-commodity bitmask to the
    broadcast ``complete_dates_by_set`` table emits exactly the portfolio's
    complete dates. The weighted sum is a row expression in a fixed
    commodity order; nothing is aggregated after the join.
    """
    ww = wide_weights(weights)
    dates = complete_dates_by_set(returns)
    if between:
        dates = _recent_dates(dates, *between, look_back)
    if horizon != 1:
        dates = _summed(dates, horizon)
    # Bounded by 63 commodity sets times the calendar.
    joined = ww.join(F.broadcast(dates), on="_sig", how="inner")
    # On a complete date every held commodity has a return; unheld ones add an exact 0.0.
    total = None
    for c in COMMODITY_CODES:
        term = F.coalesce(F.col(f"w_{c}") * F.col(_ret_col(c)), F.lit(0.0))
        total = term if total is None else total + term
    return joined.select(
        "portfolio_id",
        "price_date",
        total.alias("portfolio_return"),
        "n_assets",
        *[F.when(F.col(f"w_{c}").isNotNull(), F.col(_ret_col(c))).alias(_ret_col(c)) for c in COMMODITY_CODES],
    )


# Portfolio returns held at once while measuring: 8 MB.
CELLS = 1 << 20


def _calendar(returns: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The dates with a return, which commodities have one on each, and these returns."""
    by_date = returns_by_date(returns).orderBy("price_date").select("price_date", *map(_ret_col, COMMODITY_CODES)).toArrow()
    columns = by_date.columns[1:]
    known = np.column_stack([c.is_valid().to_numpy() for c in columns])
    return by_date["price_date"].to_numpy().astype("datetime64[D]"), known, np.column_stack([c.to_numpy().astype("float64") for c in columns])


def _weighted(weights: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Each portfolio's returns, added up in the order of the commodity codes as the panel does."""
    series = np.zeros((len(weights), len(held)))
    for i in range(held.shape[1]):
        series += weights[:, i : i + 1] * held[:, i]
    return series


def measure_portfolios(weights: DataFrame, returns: DataFrame, measure: Callable[..., dict[str, np.ndarray]], schema: str) -> DataFrame:
    """One row per portfolio: ``portfolio_id`` and what ``measure`` makes of its returns on complete dates.

    Measures that need a portfolio's returns in order would sort a row per portfolio
    and day. Here only the weights are shuffled: every task holds the returns by date,
    a table bounded by the calendar, and works out the series of some portfolios at a time.

    ``measure(codes, held, series, weights)`` gets portfolios of the same commodities:
    the places of these in ``COMMODITY_CODES``, their returns by date, each portfolio's
    returns (a row each, oldest first) and its weights. It returns the columns of ``schema``.
    """
    _, known, daily = _calendar(returns)
    names = [f"w_{c}" for c in COMMODITY_CODES]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = batch["_sig"].to_numpy()
            given = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in names])
            for held_set in np.unique(sets):
                codes = [i for i in range(len(names)) if held_set >> i & 1]
                held = daily[known[:, codes].all(axis=1)][:, codes]
                if not len(held):
                    continue
                rows, step = np.flatnonzero(sets == held_set), max(1, CELLS // len(held))
                for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                    own = given[np.ix_(some, codes)]
                    series = _weighted(own, held)
                    found = {"portfolio_id": batch["portfolio_id"].take(pa.array(some))}
                    yield pa.RecordBatch.from_pydict(found | measure(codes, held, series, own))

    return wide_weights(weights).select("portfolio_id", "_sig", *names).mapInArrow(run, f"portfolio_id string, {schema}")


# Dates and portfolios of one task of ``measure_dates``: about half a million rows.
BLOCK_DATES = 32
BLOCK_PORTFOLIOS = 1 << 14


def _from_last(values: np.ndarray, width: int) -> pa.Array:
    """The rows of ``values`` one after the other, each filled up with nulls in front to ``width``."""
    filled = np.zeros((len(values), width), values.dtype)
    filled[:, width - values.shape[1] :] = values
    return pa.array(filled.ravel(), mask=np.tile(np.arange(width) < width - values.shape[1], len(values)))


def measure_dates(
    weights: DataFrame, returns: DataFrame, measure: Callable[..., dict[str, np.ndarray]], schema: str, look_back: int, between: tuple[date, date] | None = None
) -> DataFrame:
    """One row per portfolio and complete date: ``portfolio_id, calculation_date`` and what ``measure`` makes of its returns up to that date.

    A task works out a block of dates for some portfolios. All rows of a date thus
    come from a few tasks and can be stored by date as they are: only the weights are
    shuffled, once per block, never a row per portfolio and day.

    ``measure(codes, held, series, weights, first)`` gets what ``measure_portfolios``
    gives, for the block's dates and the ``look_back`` complete dates before them. It
    returns an array per column of ``schema`` with a row per portfolio and the last
    dates, none before the one at ``first``; dates that it leaves out get nulls.
    ``between`` (first and last date) limits the dates that get rows.
    """
    days, known, daily = _calendar(returns)
    wanted = np.arange(len(days))
    if between:
        wanted = wanted[(days >= np.datetime64(between[0])) & (days <= np.datetime64(between[1]))]
    blocks = [(int(b[0]), int(b[-1]) + 1) for b in (wanted[i : i + BLOCK_DATES] for i in range(0, len(wanted), BLOCK_DATES))]
    names = [f"w_{c}" for c in COMMODITY_CODES]
    columns = [field.split()[0] for field in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch["_block"].to_numpy().astype("int64") * len(ALL_SETS) + batch["_sig"].to_numpy() - 1
            given = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in names])
            for group in np.unique(groups):
                block, held_set = int(group) // len(ALL_SETS), ALL_SETS[group % len(ALL_SETS)]
                codes = [i for i in range(len(names)) if held_set >> i & 1]
                complete = np.flatnonzero(known[:, codes].all(axis=1))
                low, high = np.searchsorted(complete, blocks[block])
                if low == high:
                    continue
                first = min(int(low), look_back)
                held = daily[complete[low - first : high]][:, codes]
                dates, rows, step = days[complete[low:high]], np.flatnonzero(groups == group), max(1, CELLS // len(held))
                for some in (rows[i : i + step] for i in range(0, len(rows), step)):
                    own = given[np.ix_(some, codes)]
                    found = measure(codes, held, _weighted(own, held), own, first)
                    keys = {"portfolio_id": batch["portfolio_id"].take(pa.array(np.repeat(some, len(dates)))), "calculation_date": pa.array(np.tile(dates, len(some)))}
                    yield pa.RecordBatch.from_pydict(keys | {c: _from_last(found[c], len(dates)) for c in columns})

    wide = wide_weights(weights).select("portfolio_id", "_sig", *names)
    parts = max(1, -(-wide.count() // BLOCK_PORTFOLIOS))
    part = F.pmod(F.hash("portfolio_id"), F.lit(parts))
    spread = wide.withColumn("_block", F.explode(F.lit(list(range(len(blocks)))).cast("array<int>")))
    dealt = spread.repartitionById(max(1, len(blocks) * parts), F.col("_block") * parts + part)
    return dealt.mapInArrow(run, f"portfolio_id string, calculation_date date, {schema}")


def portfolio_returns(panel: DataFrame) -> DataFrame:
    """Weighted daily return per portfolio and complete date."""
    return panel.select("portfolio_id", "price_date", "portfolio_return", "n_assets")


def horizon_returns(panel: DataFrame, horizon: int = 5) -> DataFrame:
    """Overlapping ``horizon``-row sums of portfolio returns, full windows only.

    A portfolio with T complete dates yields ``max(T - horizon + 1, 0)`` rows;
    windows count rows (complete dates), not calendar days.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    if horizon == 1:
        return panel.select("portfolio_id", "price_date", F.col("portfolio_return").alias("horizon_return"))
    ordered = Window.partitionBy("portfolio_id").orderBy("price_date")
    frame = ordered.rowsBetween(-(horizon - 1), 0)
    return (
        panel.select(
            "portfolio_id",
            "price_date",
            F.sum("portfolio_return").over(frame).alias("horizon_return"),
            F.row_number().over(ordered).alias("_i"),
        )
        .filter(F.col("_i") >= horizon)
        .drop("_i")
    )


def return_covariance(weights: DataFrame, panel: DataFrame) -> DataFrame:
    """Per portfolio: mean return of each weighted commodity and the sample
    covariance of every ordered pair, over the portfolio's complete dates.

    The panel carries one column per commodity, so all 21 unordered pairs are
    ``covar_samp`` aggregates of a single grouped pass; no self-join of the
    return table is needed. Pairs are then emitted only for commodities the
    portfolio actually weights (at most six, so at most 36 rows).
    """
    aggs = [F.count(F.lit(1)).alias("n_obs")]
    for i, a in enumerate(COMMODITY_CODES):
        aggs.append(F.avg(_ret_col(a)).alias(f"m_{a}"))
        for b in COMMODITY_CODES[i:]:
            aggs.append(F.covar_samp(_ret_col(a), _ret_col(b)).alias(f"c_{a}_{b}"))
    stats = panel.groupBy("portfolio_id").agg(*aggs)

    def cov(a: str, b: str) -> F.Column:
        i, j = COMMODITY_CODES.index(a), COMMODITY_CODES.index(b)
        x, y = (a, b) if i <= j else (b, a)
        return F.col(f"c_{x}_{y}")

    entries = []
    for a in COMMODITY_CODES:
        for b in COMMODITY_CODES:
            entries.append(
                F.struct(
                    F.lit(a).alias("commodity_a"),
                    F.lit(b).alias("commodity_b"),
                    cov(a, b).alias("covariance"),
                    F.col(f"m_{a}").alias("mean_a"),
                )
            )
    held = weights.groupBy("portfolio_id").agg(F.collect_set("commodity").alias("_held"))
    pairs = (
        held.join(stats, on="portfolio_id", how="left")
        .select("portfolio_id", F.coalesce("n_obs", F.lit(0)).alias("n_obs"), "_held", F.explode(F.array(*entries)).alias("p"))
        .filter(F.array_contains("_held", F.col("p.commodity_a")) & F.array_contains("_held", F.col("p.commodity_b")))
    )
    return pairs.select(
        "portfolio_id",
        "p.commodity_a",
        "p.commodity_b",
        F.when(F.col("n_obs") >= 2, F.col("p.covariance")).alias("covariance"),
        "p.mean_a",
        F.col("n_obs").cast("bigint").alias("n_obs"),
    )
