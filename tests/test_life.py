"""First margin calls and peak exposure on hand-made contracts."""

from datetime import date

from pyspark.sql import functions as F

from riskframes.operators.life import counterparty_peak_exposure, first_margin_calls
from tests import builders

AS_OF = date(2026, 1, 31)


def calls(spark, contracts, prices):
    kind = "contract_id string, commodity string, contract_date date, maturity_date date, notional_volume_tonnes double, strike_price_usd double, margin_pct double, rate_to_usd double"
    book = spark.createDataFrame([(f"c{i}", *c) for i, c in enumerate(contracts)], kind)
    return [tuple(r)[2:] for r in first_margin_calls(book, builders.prices(spark, prices), AS_OF).orderBy("contract_id").collect()]


def test_first_call_on_hand_made_prices(spark):
    day = lambda d: date(2026, 1, d)
    falling = {"Ni": [100.0, 99.0, 120.0, 90.0, 80.0, 70.0]}  # from 1 January
    nothing = (None,) * 4
    got = calls(
        spark,
        [
            ("Ni", day(1), day(31), 10.0, 100.0, None, None),  # limit 100 / 1.0085: called at 99
            ("Ni", day(3), day(31), 10.0, 100.0, None, None),
            ("Ni", day(3), day(3), 10.0, 100.0, None, None),  # over before the fall
            ("Ni", date(2025, 12, 1), day(2), 10.0, 100.0, 0.5, 2.0),  # starts before the first price
            ("Ni", day(5), day(31), 1.0, 75.0, None, 1.0),
            ("Ni", day(1), day(31), 10.0, 0.0, None, None),  # no strike
            ("Ni", day(4), day(2), 10.0, 100.0, None, None),  # matures before it starts
            ("Cu", day(1), day(31), 10.0, 100.0, None, None),  # never quoted
            ("Ni", day(7), day(31), 10.0, 900.0, None, None),  # after the last price
        ],
        falling,
    )
    assert got == [
        (day(2), 99.0, -10.0, 1), (day(4), 90.0, -100.0, 1), nothing, nothing, (day(6), 70.0, -5.0, 1), nothing, nothing, nothing, nothing
    ]


def test_contracts_that_follow_each_other_never_count_together(spark):
    day = lambda d: date(2026, 1, d)
    rows = [
        ("Acme", day(1), day(3), 100.0), (" ACME ", day(4), day(6), 100.0), ("acme", day(6), day(6), 0.5),  # meets the second only
        ("Later", day(9), day(2), 500.0),  # never live
        ("Zinc & Co", day(1), day(2), 0.0), ("zinc & co", day(9), day(8), 7.0),
    ]
    impacts = spark.createDataFrame(rows, "counterparty string, contract_date date, maturity_date date, notional_usd double")
    got = sorted(tuple(r) for r in counterparty_peak_exposure(impacts).collect())
    assert got == [("ACME", day(6), 100.5, 2), ("Zinc & Co", day(1), 0.0, 1)]


def test_one_counterparty_with_a_third_of_the_rows(spark):
    impacts = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, "big").otherwise(F.concat(F.lit("c"), F.col("id") % 500)).alias("counterparty"),
        F.date_add(F.lit(date(2026, 1, 1)), (F.col("id") % 40).cast("int")).alias("contract_date"),
        F.date_add(F.lit(date(2026, 1, 1)), (F.col("id") % 40 + F.col("id") % 7).cast("int")).alias("maturity_date"),
        (F.col("id") % 11 + 0.01).alias("notional_usd"),
    ).persist()
    days = impacts.select("counterparty", "notional_usd", F.explode(F.sequence("contract_date", "maturity_date")).alias("day"))
    daily = days.groupBy("counterparty", "day").agg(F.round(F.sum("notional_usd"), 2).alias("n"), F.count("*").alias("live")).collect()
    best = {}
    for r in daily:
        best[r.counterparty] = max(best.get(r.counterparty, (-1,)), (r.n, -r.day.toordinal(), r.live))
    got = {r.counterparty: (r.peak_notional_usd, -r.peak_date.toordinal(), r.peak_contracts) for r in counterparty_peak_exposure(impacts).collect()}
    assert got == best
