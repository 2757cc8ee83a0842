"""What happens to contracts over their lives: first margin calls and peak exposure.

Neither job makes a row per contract and day. Both use that the calendar is
bounded: prices of a commodity are one array over its days, and a counterparty has
at most one event row per day, however many contracts it holds.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframes.functions.codes import schedule_rates, strip_ws
from riskframes.functions.rounding import round_half_away
from riskframes.operators.exposure import counterparty_key
from riskframes.operators.margin import MARGIN_CALL_THRESHOLD

LEVELS = 16  # spans of 1, 2, 4 ... days; together they reach over 179 years


def lowest_prices(prices: DataFrame, as_of: date) -> DataFrame:
    """Per commodity, its first price day and for each day after it the lowest prices of the 1, 2, 4 ... days from then on.

    One row per commodity: ``(commodity, first_day, lows)``. Days without a price hold null.
    """
    known = prices.where(F.col("price_date") <= F.lit(as_of))
    spans = known.groupBy("commodity").agg(F.min("price_date").alias("first_day"), F.max("price_date").alias("last_day"))
    days = spans.select("commodity", "first_day", F.explode(F.sequence("first_day", "last_day")).alias("price_date"))
    table = days.join(known.select("commodity", "price_date", F.col("price_usd").alias("low_0")), ["commodity", "price_date"], "left")
    by_day = Window.partitionBy("commodity").orderBy("price_date")
    for level in range(1, LEVELS):
        half = F.col(f"low_{level - 1}")
        table = table.withColumn(f"low_{level}", F.least(half, F.lead(half, 2 ** (level - 1)).over(by_day)))
    lows = F.struct("price_date", *(f"low_{level}" for level in range(LEVELS)))
    return table.groupBy("commodity", "first_day").agg(F.sort_array(F.collect_list(lows)).alias("lows"))


def _called(price: Column) -> Column:
    """Whether a contract would be called at ``price``; the lower the price, the likelier. Not at an unknown one."""
    notional = F.col("notional_volume_tonnes") * price
    pnl = (price - F.coalesce("_strike", price)) * F.col("notional_volume_tonnes") * F.col("_fx")
    return F.coalesce(pnl < F.lit(-MARGIN_CALL_THRESHOLD) * (notional * F.col("_base") + notional * F.col("_buffer")), F.lit(False))


def first_margin_calls(book: DataFrame, prices: DataFrame, as_of: date) -> DataFrame:
    """The first day in each contract's life on which its loss would trigger a margin call.

    ``book`` holds clean contracts with the FX rate of their contract date
    (``rate_to_usd``, null for 1). A call at some price means a call at every lower
    one, so a stretch of days has a call exactly if its lowest price has. Each
    contract skips the longest stretches without one, halving them down to a day:
    16 lookups, whatever its life span. The lookup table has one row per commodity
    and is broadcast.
    """
    base, buffer = schedule_rates("commodity")
    found = (
        book.select("contract_id", "commodity", "contract_date", "maturity_date", "notional_volume_tonnes", "strike_price_usd", "margin_pct", "rate_to_usd")
        .withColumn("_strike", F.nullif("strike_price_usd", F.lit(0.0)))
        .withColumn("_fx", F.coalesce("rate_to_usd", F.lit(1.0)))
        .withColumn("_base", F.coalesce(F.nullif("margin_pct", F.lit(0.0)), base))
        .withColumn("_buffer", buffer)
        .join(F.broadcast(lowest_prices(prices, as_of)), "commodity", "left")
        .withColumn("_day", F.greatest(F.date_diff("contract_date", "first_day"), F.lit(0)))
    )
    for level in reversed(range(LEVELS)):
        low = F.get("lows", F.col("_day"))[f"low_{level}"]
        found = found.withColumn("_day", F.col("_day") + F.when(_called(low), 0).otherwise(2**level))
    price = F.get("lows", F.col("_day"))["low_0"]
    day = F.date_add("first_day", F.col("_day"))
    # Past the last price the skipped days add up to a day far beyond any calendar.
    found = found.withColumn("_price", price).withColumn("_hit", _called(F.col("_price")) & F.coalesce(day <= F.col("maturity_date"), F.lit(False)))
    pnl = (F.col("_price") - F.coalesce("_strike", "_price")) * F.col("notional_volume_tonnes") * F.col("_fx")
    when_called = lambda column: F.when(F.col("_hit"), column)
    return found.select(
        "contract_id",
        "commodity",
        when_called(day).alias("first_call_date"),
        when_called(F.col("_price")).alias("call_price_usd"),
        when_called(round_half_away(pnl, 2)).alias("call_pnl_usd"),
        when_called(F.date_diff(day, "contract_date")).alias("days_to_call"),
    )


def counterparty_peak_exposure(impacts: DataFrame) -> DataFrame:
    """The highest notional that each counterparty has live on one day, and the first such day.

    ``impacts`` are margin impacts with ``counterparty``, ``contract_date`` and
    ``maturity_date``; both ends of a life count. A contract adds its notional on
    its first day and takes it away after its last. These events are summed up by
    counterparty and day before any running total, so the largest counterparty has
    as many rows as the calendar has days. Counterparties that never have a live
    contract get no row.
    """
    notional = F.col("notional_usd").cast("decimal(38,2)")
    event = lambda day, amount, count: F.struct(day.alias("day"), amount.alias("notional"), F.lit(count).alias("live"))
    start, end = event(F.col("contract_date"), notional, 1), event(F.date_add("maturity_date", 1), -notional, -1)
    never = event(F.lit(None).cast("date"), F.lit(0).cast("decimal(38,2)"), 0)  # its spelling counts all the same
    events = impacts.select(
        counterparty_key().alias("_cp"),
        strip_ws("counterparty").alias("_spelling"),
        F.inline(F.when(F.col("contract_date") <= F.col("maturity_date"), F.array(start, end)).otherwise(F.array(never))),
    )
    daily = events.groupBy("_cp", "day").agg(F.min("_spelling").alias("_spelling"), F.sum("notional").alias("notional"), F.sum("live").alias("live"))
    so_far = Window.partitionBy("_cp").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = daily.select("_cp", "_spelling", "day", F.sum("notional").over(so_far).alias("notional"), F.sum("live").over(so_far).alias("live"))
    peak = F.max(F.when(F.col("live") > 0, F.struct("notional", (-F.unix_date("day")).alias("earliest"), "day", "live")))
    return running.groupBy("_cp").agg(F.min("_spelling").alias("counterparty"), peak.alias("_peak")).where("_peak IS NOT NULL").select(
        "counterparty", F.col("_peak.day").alias("peak_date"), F.col("_peak.notional").cast("double").alias("peak_notional_usd"), F.col("_peak.live").alias("peak_contracts")
    )
