"""How books change: what moved their P&L from month to month, and what late rows did to margins already reported.

Both reports price every contract twice. Market data at the month-ends is a small
table (codes x dates), so both lookups are broadcast and no contract is joined to
itself. The one shuffle carries sums per book and month-end.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframes.functions.rounding import money_sum, round_half_away
from riskframes.operators.margin import (
    attach_market_data,
    live_at_month_ends,
    margin_call,
    margin_requirement,
    mark_to_market,
    month_ends,
    snapshots_at_dates,
)

TERMS = ["portfolio_id", "commodity", "currency", "notional_volume_tonnes", "strike_price_usd", "margin_pct", "contract_date", "maturity_date"]


def _cents(col: Column) -> Column:
    """Exact sum of rounded amounts; 0 where there are none."""
    return F.coalesce(F.sum(col.cast("decimal(38,2)")), F.lit(0).cast("decimal(38,2)"))


def pnl_attribution(book: DataFrame, prices: DataFrame, fx_rates: DataFrame, first: date, last: date) -> DataFrame:
    """Each book's change in P&L from one month-end to the next, split by its causes.

    Contracts that matured in between take their P&L along, new ones bring theirs.
    Of the others, the FX effect is the mark-to-market at the later month-end times
    the change of the rate, and prices make up the rest. ``first`` only opens the
    first month. Contracts without a book form one of their own.
    """
    dates = month_ends(first, last)
    snapshots = snapshots_at_dates(prices, fx_rates, dates)
    day = F.col("calculation_date")
    following = F.last_day(F.add_months(day, 1))
    # A contract counts at each month-end of its life, and at the first one after it.
    matures = (F.col("maturity_date") < following) & (following <= F.lit(dates[-1]))
    rows = live_at_month_ends(book.select(*TERMS), dates[0], dates[-1])
    rows = rows.withColumn("calculation_date", F.explode(F.when(matures, F.array(day, following)).otherwise(F.array(day))))
    closing = mark_to_market(attach_market_data(rows.where(day > F.lit(dates[0])), snapshots)).select(
        *TERMS, day.alias("_day"), F.last_day(F.add_months(day, -1)).alias("calculation_date"),
        round_half_away("_pnl", 2).alias("_closing"), F.col("_mtm").alias("_closing_mtm"), F.col("_fxv").alias("_closing_rate"),
    )
    both = mark_to_market(attach_market_data(closing, snapshots)).withColumn("_opening", round_half_away("_pnl", 2))
    was_live, is_live = F.col("contract_date") <= day, F.col("maturity_date") >= F.col("_day")
    by_rate = round_half_away(F.col("_closing_mtm") * (F.col("_closing_rate") - F.col("_fxv")), 2)
    sums = both.groupBy("portfolio_id", F.col("_day").alias("calculation_date")).agg(
        _cents(F.when(was_live, F.col("_opening"))).alias("opening_pnl_usd"),
        _cents(F.when(~is_live, -F.col("_opening"))).alias("matured_pnl_usd"),
        _cents(F.when(~was_live, F.col("_closing"))).alias("new_pnl_usd"),
        _cents(F.when(was_live & is_live, by_rate)).alias("fx_effect_usd"),
        _cents(F.when(is_live, F.col("_closing"))).alias("closing_pnl_usd"),
    )
    explained = F.col("opening_pnl_usd") + F.col("matured_pnl_usd") + F.col("new_pnl_usd") + F.col("fx_effect_usd")
    amounts = ["opening_pnl_usd", "matured_pnl_usd", "new_pnl_usd", "price_effect_usd", "fx_effect_usd", "closing_pnl_usd"]
    return sums.withColumn("price_effect_usd", F.col("closing_pnl_usd") - explained).select(
        "portfolio_id", "calculation_date", *[F.col(c).cast("double").alias(c) for c in amounts]
    )


def margin_restatements(book: DataFrame, prices: DataFrame, fx_rates: DataFrame, first: date, last: date) -> DataFrame:
    """Each book's month-end margin as it could be reported on that day, beside what is known now.

    Cleaning keeps the earliest valid arrival of every quote and contract. So what
    was known on a day are the clean rows that had arrived by its end (UTC), and
    nothing is cleaned again. Contracts without a book form one of their own.
    """
    dates = month_ends(first, last)
    rows = live_at_month_ends(book.select(*TERMS, "ingestion_ts"), dates[0], dates[-1])
    for state, arrived in (("now", False), ("then", True)):
        priced = attach_market_data(rows, snapshots_at_dates(prices, fx_rates, dates, arrived))
        margined = margin_call(margin_requirement(mark_to_market(priced)))
        rows = margined.withColumn(f"_required_{state}", round_half_away("_required", 2)).withColumn(f"_called_{state}", F.col("margin_call_triggered"))
    known = F.to_date("ingestion_ts") <= F.col("calculation_date")
    none = F.lit(0.0)
    return rows.groupBy("portfolio_id", "calculation_date").agg(
        F.count_if(known).alias("contracts_then"),
        F.count(F.lit(1)).alias("contracts_now"),
        money_sum(F.when(known, F.col("_required_then")).otherwise(none)).alias("margin_required_then_usd"),
        money_sum("_required_now").alias("margin_required_now_usd"),
        F.count_if(known & F.col("_called_then")).alias("margin_calls_then"),
        F.count_if("_called_now").alias("margin_calls_now"),
    )
