"""Structured Streaming jobs: incremental bronze ingest, live latest prices, contract upserts.

Every job reads its feed as a file stream with the declared schema, keeps a
checkpoint, and runs with ``trigger(availableNow=True)`` by default: it
processes everything that has arrived and stops, and a restart resumes from
the checkpoint without losing or repeating rows.
"""

from riskframes.streaming.ingest import incremental_ingest, new_rows
from riskframes.streaming.latest import latest_price_stream
from riskframes.streaming.local_prices import local_price_stream
from riskframes.streaming.quote_stats import quote_stats, quote_stats_stream
from riskframes.streaming.upsert import contract_upsert_stream

__all__ = ["contract_upsert_stream", "incremental_ingest", "latest_price_stream", "local_price_stream", "new_rows", "quote_stats", "quote_stats_stream"]
