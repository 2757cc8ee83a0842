"""Streams over quotes: split by a stop, they end with the tables of one whole reading."""

import pytest
from pyspark.sql import functions as F

from riskframes.operators.clean import clean_fx_rates, clean_prices
from riskframes.operators.validate import check_prices
from riskframes.schemas import COMMODITY_QUOTES, FX_QUOTES
from riskframes.sources.feeds import read_feed
from riskframes.sources.lake import Lake
from riskframes.streaming import local_price_stream, quote_stats, quote_stats_stream
from riskframes.streaming.quote_stats import hourly, is_late
from tests.test_streams import SMALL, drop, split_feed


def test_hourly_statistics_and_late_quotes_add_up_after_a_restart(spark, tmp_path):
    folder, chunks = split_feed(spark, "commodity_quotes", 3)
    lake = Lake(spark, str(tmp_path))
    for i, chunk in enumerate(chunks):
        drop(spark, chunk, folder, i, COMMODITY_QUOTES)
        quote_stats_stream(spark, folder, lake, "stats").awaitTermination()  # stops, and resumes with the next file
    feed = check_prices(read_feed(spark, SMALL, "commodity_quotes"))
    valid = feed.where("is_valid")
    got = {(r.hour_start, r.source, r.commodity): r for r in quote_stats(lake, "stats").collect()}
    want = hourly(valid.where(~is_late())).collect()
    assert len(got) == len(want) > 0
    for r in want:
        found = got[r.hour_start, r.source, r.commodity]
        assert (found.quotes, found.min_price_usd, found.max_price_usd) == (r.quotes, r.min_price_usd, r.max_price_usd)
        assert found.avg_price_usd == pytest.approx(r.total_usd / r.quotes)
    late = lake.read("stats/late").count()
    assert late > 0 and sum(r.quotes for r in got.values()) + late + feed.where("NOT is_valid").count() == feed.count()


@pytest.mark.parametrize("first", ["prices", "rates", "in turn"])
def test_local_prices_do_not_depend_on_which_feed_is_ahead(spark, tmp_path, first):
    prices, price_parts = split_feed(spark, "commodity_quotes", 2)
    rates, rate_parts = split_feed(spark, "fx_quotes", 2)
    deliver = [(part, folder, i, schema) for folder, parts, schema in ((prices, price_parts, COMMODITY_QUOTES), (rates, rate_parts, FX_QUOTES)) for i, part in enumerate(parts)]
    order = {"prices": [0, 1, 2, 3], "rates": [2, 3, 0, 1], "in turn": [0, 2, 1, 3]}[first]
    lake = Lake(spark, str(tmp_path))
    for i in order:
        drop(spark, *deliver[i])
        local_price_stream(spark, prices, rates, lake, "local").awaitTermination()
    got = lake.read("local/table")
    price, rate = clean_prices(read_feed(spark, SMALL, "commodity_quotes")), clean_fx_rates(read_feed(spark, SMALL, "fx_quotes"))
    joined = price.alias("p").join(rate.alias("r"), "price_date").where("abs(unix_micros(p.ingestion_ts) - unix_micros(r.ingestion_ts)) <= 86400000000")
    want = joined.select("commodity", "price_date", "currency", "price_usd", "rate_to_usd", (F.col("price_usd") / F.col("rate_to_usd")).alias("price_local"))
    assert want.count() > 0
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
