"""Restartable streams and the keyed contract upsert: a run split by a stop
must end with the same table as one uninterrupted run, and as a brute-force
reading of the rule."""

import os
import tempfile
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskframes.operators.upsert import ContractTable, latest_valid_versions
from riskframes.operators.validate import CONTRACT_COLUMNS, check_contracts
from riskframes.plans import jobs
from riskframes.schemas import COMMODITY_QUOTES, CONTRACTS, FX_QUOTES
from riskframes.sources.feeds import read_feed
from riskframes.streaming import contract_upsert_stream, incremental_ingest, latest_price_stream
from riskframes.streaming.ingest import new_rows
from riskframes.streaming.latest import latest_prices
from tests.builders import DAY0, TS0, contracts, quotes
from tests.conftest import data_root

SMALL = os.path.join(data_root(), "sf0.001")


def split_feed(spark, name, parts):
    """A feed cut into ``parts`` slices by arrival order, plus a fresh folder to deliver them to."""
    df = read_feed(spark, SMALL, name)
    cuts = df.approxQuantile("batch_id", [i / parts for i in range(1, parts)], 0.0)
    bounds = [None, *cuts, None]
    chunks = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("batch_id") > lo)
        if hi is not None:
            cond = cond & (F.col("batch_id") <= hi)
        chunks.append(df.filter(cond))
    return tempfile.mkdtemp(prefix="feed-"), chunks


def drop(spark, chunk, folder, i, schema):
    """Deliver one slice as a single new Parquet file in the feed folder."""
    staging = tempfile.mkdtemp(prefix="stage-")
    chunk.coalesce(1).write.mode("overwrite").parquet(staging + "/out")
    part = next(f for f in os.listdir(staging + "/out") if f.endswith(".parquet"))
    os.rename(os.path.join(staging, "out", part), os.path.join(folder, f"part{i}.parquet"))


def brute_force_dedupe(pdf, key, window=timedelta(hours=24)):
    kept = []
    for _, g in pdf.sort_values([key, "ingestion_ts"], kind="stable").groupby(key, sort=False):
        last = None
        for _, row in g.iterrows():
            if last is None or row["ingestion_ts"] > last + window:
                kept.append(row)
                last = row["ingestion_ts"]
    return pd.DataFrame(kept)


def as_rows(pdf, cols):
    return sorted(tuple(None if pd.isna(v) else v for v in r) for r in pdf[cols].itertuples(index=False, name=None))


def test_incremental_ingest_survives_a_stop(spark):
    src, chunks = split_feed(spark, "commodity_quotes", 3)
    table = tempfile.mkdtemp(prefix="bronze-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    # First run sees two refreshes, then stops; the third arrives before the restart.
    for i in range(2):
        drop(spark, chunks[i], src, i, COMMODITY_QUOTES)
    incremental_ingest(spark, src, COMMODITY_QUOTES, "price_id", table, ckpt).awaitTermination()
    first = spark.read.parquet(table).count()
    drop(spark, chunks[2], src, 2, COMMODITY_QUOTES)
    incremental_ingest(spark, src, COMMODITY_QUOTES, "price_id", table, ckpt).awaitTermination()
    # A third run with nothing new appends nothing.
    incremental_ingest(spark, src, COMMODITY_QUOTES, "price_id", table, ckpt).awaitTermination()
    got = spark.read.schema(COMMODITY_QUOTES).parquet(table).toPandas()
    assert 0 < first < len(got)
    expected = brute_force_dedupe(pd.concat([c.toPandas() for c in chunks]), "price_id")
    cols = ["price_id", "ingestion_ts", "batch_id", "price_usd"]
    assert as_rows(got, cols) == as_rows(expected, cols)


def test_latest_prices_stream_matches_batch(spark):
    src, chunks = split_feed(spark, "commodity_quotes", 2)
    table = tempfile.mkdtemp(prefix="latest-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    drop(spark, chunks[0], src, 0, COMMODITY_QUOTES)
    latest_price_stream(spark, src, table, ckpt).awaitTermination()
    drop(spark, chunks[1], src, 1, COMMODITY_QUOTES)
    latest_price_stream(spark, src, table, ckpt).awaitTermination()
    got = {r.commodity: (r.price_date, r.price_usd, r.price_id) for r in spark.read.parquet(table).collect()}
    batch = latest_prices(read_feed(spark, SMALL, "commodity_quotes"))
    assert got == {r.commodity: (r.price_date, r.price_usd, r.price_id) for r in batch.collect()}


def test_contract_upsert_resumes_and_is_idempotent(spark):
    raw = read_feed(spark, SMALL, "contracts")
    checked = check_contracts(raw)
    table = ContractTable(spark, tempfile.mkdtemp(prefix="contracts-") + "/t")
    batches = sorted(r.batch_id for r in raw.select("batch_id").distinct().collect())
    middle = batches[len(batches) // 2]
    assert table.merge_batches(checked, through_batch=middle) == middle  # a run stopped half-way
    assert table.merge_batches(checked) == batches[-1]  # resumes from the first unmerged batch
    assert table.merge_batches(checked) is None  # nothing pending: unchanged
    version, _ = table.last_commit()
    # Re-applying an already merged batch is a no-op.
    assert table.merge(checked.filter(F.col("batch_id") == middle).filter("is_valid").select(*CONTRACT_COLUMNS), middle) is False
    assert table.last_commit()[0] == version
    expected = latest_valid_versions(checked.filter("is_valid").select(*CONTRACT_COLUMNS))
    assert sorted(table.read().collect()) == sorted(expected.collect())


def test_contract_upsert_stream_matches_batch(spark):
    src, chunks = split_feed(spark, "contracts", 2)
    table = ContractTable(spark, tempfile.mkdtemp(prefix="contracts-") + "/t")
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    drop(spark, chunks[0], src, 0, CONTRACTS)
    contract_upsert_stream(spark, src, table, ckpt).awaitTermination()
    drop(spark, chunks[1], src, 1, CONTRACTS)
    contract_upsert_stream(spark, src, table, ckpt).awaitTermination()
    checked = check_contracts(read_feed(spark, SMALL, "contracts"))
    expected = latest_valid_versions(checked.filter("is_valid").select(*CONTRACT_COLUMNS))
    assert sorted(table.read().collect()) == sorted(expected.collect())


@pytest.mark.parametrize("window_hours", [1, 24])
def test_dedupe_rule_on_made_up_resends(spark, window_hours):
    # Made-up arrivals of one quote id: a repeat in the same refresh, a resend
    # within the window of the first copy, and one after it.
    t0 = datetime(2026, 3, 1)
    arrivals = [t0 + timedelta(hours=h) for h in (0, 0, 20, 30)]
    rows = spark.createDataFrame([("q", t) for t in arrivals], "price_id string, ingestion_ts timestamp")
    kept = new_rows(rows, rows.limit(0), "price_id", window=timedelta(hours=window_hours))
    hours = sorted((r.ingestion_ts - t0).total_seconds() / 3600 for r in kept.collect())
    assert hours == ([0, 20, 30] if window_hours == 1 else [0, 30])


def test_late_files_and_new_checkpoints_lose_and_repeat_nothing(spark):
    # Made-up quotes: the file with b and an old copy of a arrives last, days late.
    t0 = datetime(2026, 3, 10)
    files = [[("a", 0), ("a", 1), ("c", 2)], [("a", 25), ("c", 3)], [("b", -72), ("a", -72), ("a", -71), ("c", 2)]]
    src, table = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="bronze-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="ckpt-")
    blank = dict.fromkeys(COMMODITY_QUOTES.fieldNames())
    for i, rows in enumerate(files):
        chunk = spark.createDataFrame([{**blank, "price_id": k, "batch_id": i, "ingestion_ts": t0 + timedelta(hours=h)} for k, h in rows], COMMODITY_QUOTES)
        drop(spark, chunk, src, i, COMMODITY_QUOTES)
        incremental_ingest(spark, src, COMMODITY_QUOTES, "price_id", table, ckpt).awaitTermination()
        if i == 1:
            ckpt = tempfile.mkdtemp(prefix="ckpt-")  # reads all files again
    got = sorted((r.price_id, (r.ingestion_ts - t0).total_seconds() / 3600) for r in spark.read.parquet(table).collect())
    assert got == [("a", -72), ("a", 0), ("a", 25), ("b", -72), ("c", 2)]


def test_contract_stream_with_a_new_checkpoint_merges_each_file_once(spark):
    src, chunks = split_feed(spark, "contracts", 2)
    table = ContractTable(spark, tempfile.mkdtemp(prefix="contracts-") + "/t")
    for i, chunk in enumerate(chunks):
        drop(spark, chunk, src, i, CONTRACTS)
        contract_upsert_stream(spark, src, table, tempfile.mkdtemp(prefix="ckpt-")).awaitTermination()
    checked = check_contracts(read_feed(spark, SMALL, "contracts"))
    expected = latest_valid_versions(checked.filter("is_valid").select(*CONTRACT_COLUMNS))
    assert sorted(table.read().collect()) == sorted(expected.collect())


@pytest.mark.parametrize("name", ["incremental_quote_ingest", "incremental_fx_ingest", "live_quote_stats", "stream_latest_prices", "stream_contract_upsert", "stream_local_prices"])
def test_stream_jobs_read_feeds_that_are_files_or_folders_of_files(spark, tmp_path, name):
    days = [DAY0 + timedelta(days=i) for i in range(9)]
    fx = {"rate_to_usd": 1.25, "currency": "EUR", "source": "desk", "ingestion_ts": TS0, "batch_id": 1}
    feeds = {
        "commodity_quotes": quotes(spark, [{"commodity": "Ni", "price_date": day, "price_usd": 16000.0, "source": "desk"} for day in days]),
        "fx_quotes": spark.createDataFrame([tuple({**fx, "fx_id": f"X{i}", "price_date": day}.get(c) for c in FX_QUOTES.names) for i, day in enumerate(days)], FX_QUOTES),
        "contracts": contracts(spark, [{} for _ in days]),
    }
    for feed, rows in feeds.items():
        rows.coalesce(1).write.parquet(f"{tmp_path}/file/whole-{feed}")
        next((tmp_path / "file" / f"whole-{feed}").glob("part-*")).rename(tmp_path / "file" / f"{feed}.parquet")
        rows.repartition(3).write.parquet(f"{tmp_path}/folder/{feed}.parquet")
    found = [getattr(jobs, name)(spark, f"{tmp_path}/{kind}") for kind in ("file", "folder")]
    one, many = (sorted(map(repr, df.select([c for c in df.columns if not c.startswith("_")]).collect())) for df in found)
    assert one == many != []
