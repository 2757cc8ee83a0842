"""Near-duplicate documents by the Jaccard similarity of their five-word shingles.

Candidates come from MinHash with tensored banding: instead of one fresh band of
hashes per table, two small collections of half-bands are computed and every
pair of halves keys one table. 2 x 10 halves of 3 hashes give 100 tables of 6
hashes from 60 hash functions instead of 600. Candidates are confirmed on the
full shingle sets, after a bound on their differences has ruled out most of those
just below the threshold: each set keeps the parity of its shingle count in 1,024
cells, and two sets differ in at least as many shingles as cells.

Texts with equal sets are merged first. A text with too many shingles that no
other candidate has cannot be linked at all and drops out. Every other text is
compared with one promising partner, and only texts that are still apart after
that are compared with all their other candidates; so a group of thousands of
near copies costs about one comparison per member, and no link between different
groups is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframes.llm.components import connected_components
from riskframes.llm.shingles import WORDS, mix, shingle_sets
from riskframes.llm.work import store

PERCENT = 85
LEAST_PERCENT = 80  # at this similarity 1 pair in 650 shares no table; below it, soon far more
HALVES = 10
HALF_HASHES = 3
HASHES = 2 * HALVES * HALF_HASHES
_random = np.random.default_rng(77)
FLIP, SPREAD = _random.integers(0, 1 << 63, (2, HASHES), dtype=np.uint64)
SPREAD |= np.uint64(1)
TABLE = np.arange(HALVES * HALVES, dtype=np.uint64).reshape(HALVES, HALVES)
TABLE_BITS = 127

PARITY_WORDS = 16
PARITY_CELLS = np.uint64(64 * PARITY_WORDS - 1)

SKETCH = "n_shingles long, set_a long, set_b long, halves array<long>, marks binary, parity array<long>"


def least_shared(percent: int) -> int:
    """How many hashes texts of this similarity share at least, but for one pair in 100,000."""
    p, below, n = percent / 100, 0.0, 0
    while n < HASHES and (below := below + math.comb(HASHES, n) * p**n * (1 - p) ** (HASHES - n)) <= 1e-5:
        n += 1
    return n


def _signature(shingles: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each hash function."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, ((shingles[at : at + 4096, None] ^ FLIP) * SPREAD).min(0))
    return least


def _parity(shingles: np.ndarray) -> np.ndarray:
    """One bit per cell: whether an odd number of the set's shingles fall there."""
    odd = np.bincount((shingles & PARITY_CELLS).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def sketches(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, half-band keys, one byte of each MinHash and cell parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fold = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, HALF_HASHES + 1, dtype=np.uint64)
        for batch in batches:
            sizes, prints, halves, marks, parity = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1)):
                least = _signature(shingles)
                sizes.append(len(shingles))
                prints.append((shingles.sum(dtype=np.uint64), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)))
                halves.append(mix((mix(least).reshape(-1, HALF_HASHES) * fold).sum(1, dtype=np.uint64)).view(np.int64))
                marks.append((mix(least) & np.uint64(255)).astype(np.uint8).tobytes())
                parity.append(_parity(shingles))
            pair = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(pair[:, 0]), pa.array(pair[:, 1]), pa.array(halves, pa.list_(pa.int64())), pa.array(marks, pa.binary()), pa.array(parity, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_a", "set_b", "halves", "marks", "parity"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, {SKETCH}")


def _table_keys(nodes: DataFrame) -> DataFrame:
    """One row ``(key, node)`` per text and table; the last seven bits of a key number its table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column(1).flatten().to_numpy().view(np.uint64).reshape(-1, 2, HALVES)
            keys = mix(half[:, 0, :, None] * np.uint64(0x9E3779B97F4A7C15) + half[:, 1, None, :]) & ~np.uint64(TABLE_BITS) | TABLE
            node = np.repeat(np.arange(len(half)), HALVES * HALVES)
            yield pa.RecordBatch.from_arrays([pa.array(keys.reshape(-1).view(np.int64)), batch.column(0).take(pa.array(node))], ["key", "node"])

    return nodes.select("node", "halves").mapInArrow(run, f"key long, node {nodes.schema['node'].dataType.simpleString()}")


def _buckets(nodes: DataFrame) -> DataFrame:
    """The rows ``(key, node)`` whose key several texts have.

    A window makes, shuffles and sorts the keys once. Grouping them and joining
    the groups back would do so twice, and hold several sorters in a task.
    """
    bucket = Window.partitionBy("key")
    ends = _table_keys(nodes).withColumns({"first": F.min("node").over(bucket), "last": F.max("node").over(bucket)})
    return ends.where("first < last").select("key", "node")


def _linkable(texts: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The nodes that can have a link at all, with the number of their shingles ``common`` to another text.

    Shingles of its own count against a text in every comparison, so one with
    too many of them is similar to nothing.
    """
    kind = nodes.schema["node"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, shingles in enumerate(shingle_sets(batch.column(1))):
                yield pa.RecordBatch.from_arrays([pa.array(shingles.view(np.int64)), batch.column(0).take(pa.array(np.full(len(shingles), at)))], ["shingle", "node"])

    holders = texts.select("node", "text").mapInArrow(run, f"shingle long, node {kind}").groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = holders.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    common = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    return nodes.join(own, "node", "left").withColumn("common", common).drop("own").where(100 * F.col("common") >= percent * F.col("n_shingles"))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Whether two texts could be similar enough, by set sizes, common shingles and cell parities alone.

    ``a`` and ``b`` are the endings of the two sides' column names.
    """
    total = F.col(f"n_shingles_{a}") + F.col(f"n_shingles_{b}")
    most = F.least(f"common_{a}", f"common_{b}")
    cells = sum(F.bit_count(F.col(f"parity_{a}")[i].bitwiseXOR(F.col(f"parity_{b}")[i])) for i in range(PARITY_WORDS))
    return (100 * most >= percent * (total - most)) & ((100 + percent) * cells <= (100 - percent) * total)


def _promising(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs that may be similar enough by their sizes and MinHashes, with the number of hashes they ``share``."""

    def side(s: str) -> DataFrame:
        return nodes.select(F.col("node").alias(s), *(F.col(c).alias(f"{c}_{s}") for c in ("n_shingles", "common", "parity", "marks")))

    @F.pandas_udf("int")
    def shared(left: pd.Series, right: pd.Series) -> pd.Series:
        rows = [np.frombuffer(b"".join(x), np.uint8).reshape(-1, HASHES) for x in (left, right)]
        return pd.Series((rows[0] == rows[1]).sum(1).astype(np.int32))

    sized = pairs.join(side("a"), "a").join(side("b"), "b").where(_may_link("a", "b", percent))
    return sized.withColumn("share", shared("marks_a", "marks_b")).where(F.col("share") >= least_shared(percent)).select("a", "b", "share")


def _across(buckets: DataFrame, groups: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Candidate pairs ``(a, b)`` of different groups, each once.

    In a bucket where groups meet, the largest group is not paired with itself.
    Two texts that share several tables are paired in the first of them: the one
    of the first halves that they have in common.
    """
    placed = buckets.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    sizes = placed.groupBy("key", "component").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("key").agg(F.max_by("component", "n").alias("largest"), F.count("*").alias("groups")).where("groups > 1").select("key", "largest")
    meeting = store(placed.join(mixed, "key").join(nodes.drop("marks"), "node"), "meeting")

    def side(s: str) -> DataFrame:
        return meeting.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("node", "component", "largest", "n_shingles", "common", "halves", "parity")))

    def first(start: int) -> Column:
        return F.coalesce(*(F.when(F.col("halves_x")[start + k] == F.col("halves_y")[start + k], k) for k in range(HALVES)))

    table = F.col("key").bitwiseAND(TABLE_BITS)
    once = (F.col("component_y") == F.col("largest_y")) | (F.col("node_x") < F.col("node_y"))
    met = side("x").where("component_x <> largest_x").join(side("y"), "key").where(
        (F.col("component_x") != F.col("component_y")) & once & (table == first(0) * HALVES + first(HALVES)) & _may_link("x", "y", percent)
    )
    return met.select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b"))


def _shingles(text: bytes) -> set:
    words = text.lower().split()  # for bytes: A-Z only, and ASCII white space only
    return set(zip(*(words[k:] for k in range(WORDS)), strict=False)) if len(words) >= WORDS else {tuple(words)}


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    kind = pairs.schema["a"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, a = None, set()
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3), strict=True):
                left, b = left.as_py(), _shingles(right.as_py())
                if left != last:
                    last, a = left, _shingles(left)
                both = len(a & b)
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep)) for i in (0, 1)], ["a", "b"])

    def side(s: str) -> DataFrame:
        return texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}"))

    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.select("a", "b", F.col("text_a").cast("binary"), F.col("text_b").cast("binary")).mapInArrow(run, f"a {kind}, b {kind}")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)``: groups of documents linked by a similarity of ``percent`` or more.

    The component is the smallest id that links reach, and the document of that
    id is kept. Null texts and texts without words have no shingles and stand
    alone. Repeated rows share a component. An empty table gives an empty result.
    A ``percent`` under ``LEAST_PERCENT`` is refused: the tables would miss too many pairs.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must be from {LEAST_PERCENT} to 100, not {percent}")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    made = store(sketches(rows, "doc_id", "text"), "sketches")
    equal = made.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"))
    known = store(made.join(equal, ["set_a", "set_b"], "left").select("doc_id", "n_shingles", "node", F.when(F.col("doc_id") == F.col("node"), F.struct("halves", "marks", "parity")).alias("own")), "sets")
    nodes = known.where("own IS NOT NULL").select("node", "n_shingles", "own.*").dropDuplicates(["node"])

    buckets = store(_buckets(nodes), "buckets")
    suspects = store(buckets.select("node").distinct(), "suspects")
    texts = store(rows.join(suspects, rows.doc_id == suspects.node, "left_semi").select(F.col("doc_id").alias("node"), "text").dropDuplicates(["node"]), "texts")
    able = store(_linkable(texts, nodes.join(suspects, "node", "left_semi"), percent), "linkable")
    buckets = buckets.select("key", "node").join(able.select("node"), "node")

    # First the likeliest partner of each text among the smallest ids of its buckets.
    stars = buckets.select(F.min("node").over(Window.partitionBy("key")).alias("a"), F.col("node").alias("b")).where("a < b").distinct()
    best = _promising(stars, able, percent).groupBy("b").agg(F.max_by("a", "share").alias("a"))
    links = store(_confirmed(best.select("a", "b"), texts, percent), "links")

    # Then all candidates that are not in one group yet.
    groups = connected_components(links, "a", "b")
    more = _confirmed(_promising(_across(buckets, groups, able, percent), able, percent).select("a", "b"), texts, percent)

    final = store(connected_components(links.union(more), "a", "b"), "groups")
    found = known.join(final, "node", "left").withColumn("component_id", F.coalesce("component", "node", "doc_id"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """The documents without all but the first of each near-duplicate group, columns unchanged.

    Of rows that repeat an id with its text, one is kept.
    """
    ids = near_duplicates(docs, doc_id, text, percent).groupBy(F.col("doc_id").alias(doc_id)).agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    marked = store(ids.where("NOT kept OR rows > 1"), "marked")
    once = docs.join(marked.select(doc_id), doc_id, "left_anti").select(*docs.columns)
    repeated = docs.join(marked.where("kept").select(doc_id), doc_id, "left_semi").select(*docs.columns)
    return once.union(repeated.dropDuplicates([doc_id, text]))
