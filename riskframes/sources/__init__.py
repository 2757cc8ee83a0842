"""Readers for the raw feeds and writers for published tables."""

from riskframes.sources.csv import read_feed_csv, write_csv
from riskframes.sources.feeds import read_feed
from riskframes.sources.lake import Lake

__all__ = ["Lake", "read_feed_csv", "read_feed", "write_csv"]
