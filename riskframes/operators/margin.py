"""Mark-to-market, margin requirement, margin calls and exposure shares.

The contract book is the large side and is never shuffled for market data:
snapshots are keyed by commodity code or currency (at most 6 and 10 rows per
calculation date) and are broadcast; the margin schedule is inlined as
``CASE`` expressions. The only exchange is the per-book notional total,
computed with a partial aggregate and joined back by ``portfolio_id`` (AQE
splits a hot book's partition when the totals side is too large to
broadcast).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframes.functions.codes import COMMODITY_CODES, CURRENCIES, schedule_rates
from riskframes.functions.rounding import money_sum, round_half_away

MARGIN_CALL_THRESHOLD = 0.05

IMPACT_COLUMNS = [
    "contract_id",
    "commodity",
    "portfolio_id",
    "calculation_date",
    "notional_usd",
    "mark_to_market_usd",
    "unrealized_pnl_usd",
    "margin_required_usd",
    "margin_buffer_usd",
    "margin_call_triggered",
    "exposure_contribution_pct",
    "price_missing",
    "fx_missing",
]


def market_snapshot(prices: DataFrame, fx_rates: DataFrame, as_of: date) -> DataFrame:
    """Latest clean price per commodity and latest clean rate per currency on or before ``as_of``."""

    def latest(df: DataFrame, key: str, value: str, kind: str) -> DataFrame:
        best = F.max(F.struct(F.col("price_date"), F.col(value).alias("value")))
        return (
            df.filter(F.col("price_date") <= F.lit(as_of))
            .groupBy(key)
            .agg(best.alias("_b"))
            .select(F.lit(kind).alias("kind"), F.col(key).alias("code"), "_b.price_date", "_b.value")
        )

    return latest(prices, "commodity", "price_usd", "commodity").unionByName(
        latest(fx_rates, "currency", "rate_to_usd", "currency")
    )


def snapshots_at_dates(prices: DataFrame, fx_rates: DataFrame, dates: list[date], arrived: bool = False) -> DataFrame:
    """Market snapshots at several calculation dates: ``(kind, code, calculation_date, value)``.

    An as-of lookup without a range join: probe rows (every code at every
    date, a parameter-sized table) are unioned with the clean series, and the
    latest quote up to each row is carried forward by a window per code. The clean
    series is one row per code and day, so each window partition is small.
    With ``arrived``, a quote counts only from the day (UTC) on which it arrived.
    """
    spark = prices.sparkSession
    probes = spark.createDataFrame(
        [("commodity", c, d) for c in COMMODITY_CODES for d in dates]
        + [("currency", c, d) for c in CURRENCIES for d in dates],
        "kind string, code string, calculation_date date",
    )
    known_from = F.greatest("price_date", F.to_date("ingestion_ts")) if arrived else F.col("price_date")

    def quotes(df: DataFrame, kind: str, key: str, value: str) -> DataFrame:
        quote = F.struct("price_date", F.col(value).alias("value")).alias("_quote")
        return df.select(F.lit(kind).alias("kind"), F.col(key).alias("code"), known_from.alias("calculation_date"), quote, F.lit(False).alias("_probe"))

    stacked = quotes(prices, "commodity", "commodity", "price_usd").unionByName(quotes(fx_rates, "currency", "currency", "rate_to_usd"))
    stacked = stacked.unionByName(probes.withColumn("_probe", F.lit(True)), allowMissingColumns=True)
    up_to_date = Window.partitionBy("kind", "code").orderBy("calculation_date").rangeBetween(Window.unboundedPreceding, 0)
    carried = stacked.withColumn("_latest", F.max("_quote").over(up_to_date))
    return carried.filter(F.col("_probe") & F.col("_latest").isNotNull()).select("kind", "code", "calculation_date", "_latest.value")


def attach_market_data(book: DataFrame, snapshot: DataFrame, calculation_date: Column | date | None = None) -> DataFrame:
    """Look up each contract's market price (missing → 0) and FX rate (missing → 1.0).

    ``snapshot`` holds ``(kind, code, value)`` rows, optionally with
    ``calculation_date`` when ``book`` carries one row per contract and date.
    Adds ``calculation_date`` (when not dated), ``_price``/``_fxv`` working
    columns and the ``price_missing``/``fx_missing`` flags. Snapshots are keyed
    by code (and date), bounded by the code domains times the dates asked for,
    so both lookups are broadcast and the book is never shuffled for them.
    """
    dated = "calculation_date" in snapshot.columns
    join_keys = ["calculation_date"] if dated else []
    px = snapshot.filter(F.col("kind") == "commodity").select(
        *join_keys, F.col("code").alias("commodity"), F.col("value").alias("_px")
    )
    fx = snapshot.filter(F.col("kind") == "currency").select(
        *join_keys, F.col("code").alias("currency"), F.col("value").alias("_fx")
    )
    if not dated:
        book = book.withColumn(
            "calculation_date", calculation_date if isinstance(calculation_date, Column) else F.lit(calculation_date)
        )
    priced = book.join(F.broadcast(px), on=[*join_keys, "commodity"], how="left").join(
        F.broadcast(fx), on=[*join_keys, "currency"], how="left"
    )
    return (
        priced.withColumn("price_missing", F.col("_px").isNull())
        .withColumn("fx_missing", F.col("_fx").isNull())
        .withColumn("_price", F.coalesce(F.col("_px"), F.lit(0.0)))
        .withColumn("_fxv", F.coalesce(F.col("_fx"), F.lit(1.0)))
        .drop("_px", "_fx")
    )


def mark_to_market(priced: DataFrame) -> DataFrame:
    """Notional at the market price, mark-to-market against the strike, and P&L.

    A NULL or zero strike counts as the market price; every contract is
    treated as linear and long. P&L is mark-to-market times the FX rate.
    Working columns ``_notional``, ``_mtm``, ``_pnl`` are unrounded.
    """
    q = F.col("notional_volume_tonnes")
    price = F.col("_price")
    strike = F.coalesce(F.nullif(F.col("strike_price_usd"), F.lit(0.0)), price)
    return (
        priced.withColumn("_notional", q * price)
        .withColumn("_mtm", (price - strike) * q)
        .withColumn("_pnl", F.col("_mtm") * F.col("_fxv"))
    )


def margin_requirement(marked: DataFrame, schedule: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Initial margin plus volatility buffer; the total includes the buffer.

    The contract's own rate applies unless NULL or zero, else the schedule's
    base rate; the buffer rate always comes from the schedule.
    """
    base_rate, buffer_rate = schedule_rates("commodity", schedule)
    base = F.coalesce(F.nullif(F.col("margin_pct"), F.lit(0.0)), base_rate)
    return marked.withColumn("_buffer", F.col("_notional") * buffer_rate).withColumn(
        "_required", F.col("_notional") * base + F.col("_buffer")
    )


def margin_call(margined: DataFrame, threshold: float = MARGIN_CALL_THRESHOLD) -> DataFrame:
    """Flag a loss beyond ``threshold`` of the total margin (strict, on unrounded amounts)."""
    return margined.withColumn("margin_call_triggered", F.col("_pnl") < F.lit(-threshold) * F.col("_required"))


def exposure_contribution(df: DataFrame, book_keys: list[str] | None = None) -> DataFrame:
    """Each contract's percent of its book's notional at its calculation date.

    Book totals are a partial aggregate joined back on the book key (NULL ids
    form one book); a zero total is replaced by 1.0.
    """
    group = [*(book_keys or ["portfolio_id"]), "calculation_date"]
    totals = df.groupBy(*group).agg(F.sum("_notional").alias("_book_notional"))
    cond = [df[k].eqNullSafe(totals[k]) for k in group]
    joined = df.join(totals, on=cond, how="inner").select(df["*"], totals["_book_notional"])
    total = F.when(F.col("_book_notional") == 0, F.lit(1.0)).otherwise(F.col("_book_notional"))
    pct = round_half_away(round_half_away(F.col("_notional"), 2) / total * F.lit(100.0), 2)
    return joined.withColumn("exposure_contribution_pct", pct).drop("_book_notional")


def margin_impacts(
    book: DataFrame,
    snapshot: DataFrame,
    calculation_date: Column | date | None = None,
    threshold: float = MARGIN_CALL_THRESHOLD,
    keep: list[str] | None = None,
    book_keys: list[str] | None = None,
    schedule: dict[str, tuple[float, float]] | None = None,
) -> DataFrame:
    """Mark each contract to market and compute its margin figures.

    ``book`` holds clean contracts; ``keep`` names book columns to carry
    through (e.g. counterparty) so reports need no join back to the book.
    The steps are :func:`attach_market_data`, :func:`mark_to_market`,
    :func:`margin_requirement`, :func:`margin_call` and
    :func:`exposure_contribution`; amounts are rounded half away from zero to
    cents only on output.
    """
    keep = keep or []
    slim = book.select(
        "contract_id",
        "commodity",
        "portfolio_id",
        "currency",
        "notional_volume_tonnes",
        "strike_price_usd",
        "margin_pct",
        *(["calculation_date"] if "calculation_date" in book.columns else []),
        *[c for c in keep if c not in {"currency"}],
    )
    steps = attach_market_data(slim, snapshot, calculation_date)
    steps = margin_call(margin_requirement(mark_to_market(steps), schedule), threshold)
    steps = exposure_contribution(steps, book_keys)
    return steps.select(
        "contract_id",
        "commodity",
        "portfolio_id",
        "calculation_date",
        round_half_away(F.col("_notional"), 2).alias("notional_usd"),
        round_half_away(F.col("_mtm"), 2).alias("mark_to_market_usd"),
        round_half_away(F.col("_pnl"), 2).alias("unrealized_pnl_usd"),
        round_half_away(F.col("_required"), 2).alias("margin_required_usd"),
        round_half_away(F.col("_buffer"), 2).alias("margin_buffer_usd"),
        "margin_call_triggered",
        "exposure_contribution_pct",
        "price_missing",
        "fx_missing",
        *keep,
    )


def contract_margins(book: DataFrame, snapshot: DataFrame, as_of: date, keep: list[str] | None = None) -> DataFrame:
    """Margin impacts of every clean contract at ``as_of``, largest notional first."""
    return margin_impacts(book, snapshot, as_of, keep=keep).orderBy(F.col("notional_usd").desc(), "contract_id")


def margin_summary(impacts: DataFrame) -> DataFrame:
    """Per book: five cent-exact money totals, call and contract counts, weighted margin percent."""
    out = impacts.groupBy("portfolio_id").agg(
        money_sum("notional_usd").alias("total_notional_usd"),
        money_sum("mark_to_market_usd").alias("total_mtm_usd"),
        money_sum("unrealized_pnl_usd").alias("total_unrealized_pnl_usd"),
        money_sum("margin_required_usd").alias("total_margin_required_usd"),
        money_sum("margin_buffer_usd").alias("total_margin_buffer_usd"),
        F.count_if("margin_call_triggered").alias("margin_calls"),
        F.count(F.lit(1)).alias("contract_count"),
    )
    pct = F.col("total_margin_required_usd") / F.greatest(F.col("total_notional_usd"), F.lit(1.0)) * F.lit(100.0)
    return out.withColumn("avg_margin_pct", round_half_away(pct, 4))


def month_ends(first: date, last: date) -> list[date]:
    """Every month-end from ``first``'s month through ``last``'s month."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(date.fromordinal(date(ny, nm, 1).toordinal() - 1))
        y, m = ny, nm
    return out


def live_at_month_ends(book: DataFrame, first: date, last: date) -> DataFrame:
    """One row per contract and month-end in [first, last] at which it is live.

    A contract is live at d when ``contract_date <= d <= maturity_date``. The
    month-ends are generated per contract with ``sequence`` + ``explode`` over
    its own live span, so the output is exactly the live pairs: no join of
    the book against a date table.
    """
    start = F.greatest(F.last_day("contract_date"), F.lit(first))
    mat = F.col("maturity_date")
    last_me_le_maturity = F.when(F.last_day(mat) == mat, mat).otherwise(F.last_day(F.add_months(mat, -1)))
    end = F.least(last_me_le_maturity, F.lit(last))
    months = F.sequence(F.trunc(start, "month"), F.trunc(end, "month"), F.expr("interval 1 month"))
    return book.withColumn(
        "calculation_date",
        F.explode(F.when(start <= end, F.transform(months, lambda d: F.last_day(d))).otherwise(F.array())),
    )


def live_at(book: DataFrame, day: date) -> DataFrame:
    """The contracts that are live on ``day``."""
    return book.where((F.col("contract_date") <= F.lit(day)) & (F.col("maturity_date") >= F.lit(day)))


def live_notionals(book: DataFrame, snapshot: DataFrame, day: date) -> DataFrame:
    """``(portfolio_id, commodity, notional_usd)`` of every contract that is live on ``day``, at its market price."""
    slim = live_at(book, day).select("portfolio_id", "commodity", "currency", "notional_volume_tonnes", "strike_price_usd")
    marked = mark_to_market(attach_market_data(slim, snapshot, day))
    return marked.select("portfolio_id", "commodity", round_half_away("_notional", 2).alias("notional_usd"))


PRICE_SHOCKS = (-20, -10, 0, 10, 20)


def margin_stress(book: DataFrame, snapshot: DataFrame, day: date, shocks: tuple[int, ...] = PRICE_SHOCKS) -> DataFrame:
    """Totals of each book's live contracts on ``day`` if all commodity prices moved by each of ``shocks`` percent.

    FX rates stay. Contracts without a book form one of their own. A contract
    becomes one row per shock, which each task sums up before the shuffle.
    """
    slim = live_at(book, day).select("portfolio_id", "commodity", "currency", "notional_volume_tonnes", "strike_price_usd", "margin_pct")
    shocked = attach_market_data(slim, snapshot, day).withColumn("price_shock_pct", F.explode(F.array(*map(F.lit, shocks))))
    shocked = shocked.withColumn("_price", F.col("_price") * (1 + F.col("price_shock_pct") / 100))
    return margin_call(margin_requirement(mark_to_market(shocked))).groupBy("portfolio_id", "price_shock_pct").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count_if("margin_call_triggered").alias("margin_calls"),
        money_sum(round_half_away("_notional", 2)).alias("total_notional_usd"),
        money_sum(round_half_away("_pnl", 2)).alias("total_unrealized_pnl_usd"),
        money_sum(round_half_away("_required", 2)).alias("total_margin_required_usd"),
    )


def margin_history(
    book: DataFrame, prices: DataFrame, fx_rates: DataFrame, first: date, last: date, keep: list[str] | None = None
) -> DataFrame:
    """Margin impacts of every live contract at each month-end from ``first`` to ``last``."""
    dates = month_ends(first, last)
    snaps = snapshots_at_dates(prices, fx_rates, dates)
    live = live_at_month_ends(book, dates[0], dates[-1])
    return margin_impacts(live, snaps, F.col("calculation_date"), keep=keep).select(*IMPACT_COLUMNS, *(keep or []))


def margin_call_history(history: DataFrame) -> DataFrame:
    """Per counterparty, how persistently its contracts were called over the month-ends.

    ``history`` is month-end margin impacts carrying ``counterparty``. Only
    called rows count: the number of month-ends with at least one call, the
    called (contract, month-end) rows, the first and last month-end with a
    call and the worst P&L among called rows. Counterparties are grouped
    trimmed with case ignored and reported under their smallest spelling; a
    counterparty that was never called has no row. One grouped aggregate with
    map-side partial aggregation, so a dominant counterparty is pre-summed in
    every task.
    """
    from riskframes.functions.codes import strip_ws

    called = history.filter(F.col("margin_call_triggered"))
    return called.groupBy(F.lower(strip_ws("counterparty")).alias("_cp")).agg(
        F.min(strip_ws("counterparty")).alias("counterparty"),
        F.count_distinct("calculation_date").alias("months_with_calls"),
        F.count(F.lit(1)).alias("called_rows"),
        F.min("calculation_date").alias("first_call_date"),
        F.max("calculation_date").alias("last_call_date"),
        F.min("unrealized_pnl_usd").alias("worst_call_pnl_usd"),
    ).drop("_cp")


def margin_rate_backtest(prices: DataFrame, holding_days: tuple[int, ...] = (1, 5, 10), confidence: float = 0.99) -> DataFrame:
    """How often prices fell by more than the margin schedule covers, over periods of several lengths.

    ``prices`` carry ``price_per_tonne``. A period runs from one price to the one
    ``holding_days`` rows later. ``covering_rate`` is the rate that would have
    covered all but the worst periods, about ``1 - confidence`` of them. A
    commodity's periods are bounded by the calendar, so they are sorted as one array.
    """
    by_date = Window.partitionBy("commodity").orderBy("price_date")
    price = F.col("price_per_tonne")
    falls = F.array(*(F.struct(F.lit(h).alias("holding_days"), (1 - F.lead(price, h).over(by_date) / price).alias("fall")) for h in holding_days))
    rate = sum(schedule_rates("commodity"))
    periods = prices.select("commodity", rate.alias("schedule_rate"), falls.alias("falls")).select("commodity", "schedule_rate", F.inline("falls"))
    n = F.col("n_periods")
    rank = F.least(F.floor(F.lit(1.0 - confidence) * n.cast("double")), n - 1).cast("int")
    return (
        periods.groupBy("commodity", "holding_days", "schedule_rate")
        .agg(F.count("fall").alias("n_periods"), F.count_if(F.col("fall") > F.col("schedule_rate")).alias("uncovered"), F.max("fall").alias("worst_fall"), F.sort_array(F.collect_list("fall"), asc=False).alias("_falls"))
        .select("commodity", "holding_days", "n_periods", "schedule_rate", "uncovered", "worst_fall", F.when(n > 0, F.get("_falls", rank)).alias("covering_rate"))
    )


# --------------------------------------------------------------------------- reports on impacts


def _latest(impacts: DataFrame, calculation_date: date | None = None) -> DataFrame:
    """Rows at the latest calculation date.

    A caller that knows the date (impacts computed for one as-of date) passes
    it, which becomes a plain filter that prunes stored date partitions;
    otherwise the maximum is found first with a one-row aggregate that is
    broadcast into a semi join.
    """
    if calculation_date is not None:
        return impacts.filter(F.col("calculation_date") == F.lit(calculation_date))
    latest = impacts.agg(F.max("calculation_date").alias("calculation_date"))
    return impacts.join(F.broadcast(latest), on="calculation_date", how="left_semi")


def top_contracts(impacts: DataFrame, k: int = 10, calculation_date: date | None = None) -> DataFrame:
    """The ``k`` largest contracts by notional at the latest calculation date.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by a
    single merge of k rows per task (``TakeOrderedAndProject``).
    """
    return (
        _latest(impacts, calculation_date)
        .orderBy(F.col("notional_usd").desc(), "contract_id")
        .limit(k)
        .select(
            "contract_id",
            "commodity",
            "notional_usd",
            "mark_to_market_usd",
            "unrealized_pnl_usd",
            "margin_required_usd",
            "margin_call_triggered",
            "exposure_contribution_pct",
        )
    )


def margin_call_alerts(
    impacts: DataFrame, book: DataFrame | None = None, calculation_date: date | None = None
) -> DataFrame:
    """Triggered margin calls at the latest date with counterparty and maturity, worst P&L first.

    When ``impacts`` already carries ``counterparty`` and ``maturity_date``
    (kept through from the book) no join is needed; otherwise the book is
    left-joined on ``contract_id``.
    """
    calls = _latest(impacts, calculation_date).filter(F.col("margin_call_triggered"))
    if not {"counterparty", "maturity_date"} <= set(calls.columns):
        if book is None:
            raise ValueError("pass the contract book to look up counterparty and maturity")
        calls = calls.join(book.select("contract_id", "counterparty", "maturity_date"), on="contract_id", how="left")
    return calls.select(
        "contract_id",
        "commodity",
        "notional_usd",
        "unrealized_pnl_usd",
        "margin_required_usd",
        "margin_buffer_usd",
        "exposure_contribution_pct",
        "calculation_date",
        "counterparty",
        "maturity_date",
    ).orderBy("unrealized_pnl_usd", "contract_id")


def pnl_by_commodity(impacts: DataFrame, calculation_date: date | None = None) -> DataFrame:
    """Notional, mark-to-market and P&L totals per commodity at the latest date, worst P&L first."""
    out = _latest(impacts, calculation_date).groupBy("commodity").agg(
        money_sum("notional_usd").alias("total_notional"),
        money_sum("mark_to_market_usd").alias("total_mtm"),
        money_sum("unrealized_pnl_usd").alias("total_pnl"),
        F.count(F.lit(1)).alias("contract_count"),
    )
    pct = F.when(
        F.col("total_notional") != 0,
        round_half_away(F.col("total_pnl") / F.col("total_notional") * F.lit(100.0), 4),
    )
    return out.select(
        "commodity", "total_notional", "total_mtm", "total_pnl", pct.alias("pnl_pct"), "contract_count"
    ).orderBy("total_pnl", "commodity")
