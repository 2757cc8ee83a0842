"""Reproducible shuffle of a corpus into training shards of equal row counts.

Rows get global numbers 0 .. n-1, and a keyed Feistel permutation of that range
sends each number to its place in the shuffled order. A place p is slot
``p // shards`` of shard ``p % shards``, so where any row lands can be computed
from its number alone, without the shuffled data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframes.llm.numbering import number_rows
from riskframes.llm.work import store

ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int) -> np.ndarray:
    """Places of row ``numbers`` in a pseudo-random permutation of ``range(n)``.

    The Feistel network permutes the next even power of two; a value that lands
    outside ``range(n)`` walks on through the network until it is back inside.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for key in keys:
            mixed = (right + key) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 17, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Shard and slot of every document: ``(doc_id, size, text_crc32, place, shard, slot)``.

    ``size`` is the text's UTF-8 length plus 16 bytes of framing; a null text
    counts as empty. Shards differ by at most one row and their slots have no
    gaps. Repeated documents are placed separately; an empty table gives an
    empty result. Texts stay where they are: only ids, sizes and checksums are
    shuffled.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    facts = store(docs.select(F.col(doc_id).alias("doc_id"), (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32")), "sizes")
    n = facts.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = number_rows(facts, "row", ["doc_id", "size", "text_crc32"]).withColumn("place", place("row"))
    return placed.select(
        "doc_id", "size", "text_crc32", "place", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / shards).alias("slot")
    )
