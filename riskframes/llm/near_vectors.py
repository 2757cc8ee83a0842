"""Near-duplicate embeddings by spherical-cap filters.

A filter is a direction on the sphere, and it catches the vectors in the cap
around it. Vectors close to each other fall into common caps. Directions form a
product code: one random codeword for each half of the (randomly rotated)
dimensions, so a vector's score for a direction is the sum of two numbers, and
all directions above the cap height are listed without scoring every one.
Vectors that share a filter are compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframes.llm.components import connected_components
from riskframes.llm.work import store

THRESHOLD = 0.93
CODEWORDS = 128
FILTERS_PER_VECTOR = 32
LEAST_FILTERS = 16
BLOCK = 1500
SHELF = 16  # filters compared in one call


@lru_cache(maxsize=4)
def code(dims: int, codewords: int = CODEWORDS, per_vector: int = FILTERS_PER_VECTOR, seed: int = 11) -> tuple[np.ndarray, np.ndarray, float]:
    """Both halves' codewords, rotated back to all dimensions, and the cap height.

    The height lets an average vector into ``per_vector`` caps; it is read off
    the scores of random directions, so it fits any number of dimensions.
    """
    rng = np.random.default_rng(seed)
    rotation, _ = np.linalg.qr(rng.standard_normal((dims, dims)))
    half = (dims + 1) // 2
    halves = []
    for part in (rotation[:, :half], rotation[:, half:]):
        words = rng.standard_normal((part.shape[1], codewords))
        halves.append(part @ (words / np.maximum(np.linalg.norm(words, axis=0), 1e-12)))
    probe = rng.standard_normal((400, dims))
    probe /= np.linalg.norm(probe, axis=1, keepdims=True)
    scores = (probe @ halves[0])[:, :, None] + (probe @ halves[1])[:, None, :]
    return halves[0], halves[1], float(np.quantile(scores, 1 - per_vector / codewords**2))


def list_filters(unit: np.ndarray) -> list[np.ndarray]:
    """Numbers of all filters that catch each unit vector, ascending.

    Only codewords that can still reach the height with the best one of the
    other half are combined. The height is lowered for a vector in few caps, so
    that each enters its ``LEAST_FILTERS`` nearest at least.
    """
    first, second, height = code(unit.shape[1])
    a, b = unit @ first, unit @ second
    best_a, best_b = a.max(1), b.max(1)
    # The highest sums are made of the highest scores of either half.
    top_a, top_b = (np.partition(x, -LEAST_FILTERS, axis=1)[:, -LEAST_FILTERS:] for x in (a, b))
    sums = (top_a[:, :, None] + top_b[:, None, :]).reshape(len(unit), LEAST_FILTERS**2)
    heights = np.minimum(height, np.partition(sums, -LEAST_FILTERS, axis=1)[:, -LEAST_FILTERS])
    found = []
    for i in range(len(unit)):
        least = heights[i]
        near_a, near_b = np.flatnonzero(a[i] + best_b[i] >= least), np.flatnonzero(b[i] + best_a[i] >= least)
        hit_a, hit_b = np.nonzero(a[i, near_a][:, None] + b[i, near_b] >= least)
        found.append((near_a[hit_a] * CODEWORDS + near_b[hit_b]).astype(np.int32))
    return found


def _unit(vectors: list) -> np.ndarray:
    rows = np.array(vectors, np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _caught(vectors: DataFrame) -> DataFrame:
    """One row per vector and filter, with all its filters beside it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A vector's length is part of its group, but lengths may be mixed in a batch.
            lengths = np.array([len(v) for v in batch.column("vector")])
            for dims in np.unique(lengths):
                part = batch.filter(pa.array(lengths == dims))
                for start in range(0, len(part), 1000):
                    rows = part.slice(start, 1000)
                    filters = list_filters(_unit(rows.column("vector").to_pylist()))
                    each = pa.array(np.repeat(np.arange(len(rows)), [len(f) for f in filters]))
                    lists = pa.array([f.tobytes() for f in filters], pa.binary())
                    yield pa.RecordBatch.from_arrays([*(c.take(each) for c in rows.columns), pa.array(np.concatenate(filters)), lists.take(each)], [*rows.schema.names, "filter", "filters"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, f"{kinds}, filter int, filters binary")


def _own_pairs(unit: np.ndarray, part: np.ndarray, lists: list[bytes], here: int, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Close pairs under one filter, without those that also share a lower one and count there.

    In a block of two different parts, only pairs between the parts count.
    """
    near = unit @ unit.T >= threshold
    if part.min() != part.max():
        near &= part[:, None] != part
    a, b = np.nonzero(np.triu(near, 1))
    if len(a):
        some, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        lower = [f[f < here] for f in (np.frombuffer(lists[i], np.int32) for i in some)]
        filters, column = np.unique(np.concatenate(lower), return_inverse=True)
        member = np.zeros((len(some), len(filters)), np.float32)
        member[np.repeat(np.arange(len(some)), [len(f) for f in lower]), column] = 1
        own = (member @ member.T)[at[: len(a)], at[len(a) :]] == 0
        a, b = a[own], b[own]
    return a, b


def _compare(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Per vector and filter: how many links it has there, and the smallest id that they connect it to."""
    rows = rows.sort_values(["filter", "node"])
    unit = _unit(rows["vector"].tolist())
    ids, copies, part, filters = (rows[c].to_numpy() for c in ("node", "copies", "part", "filter"))
    lists = rows["filters"].tolist()
    bounds = np.flatnonzero(np.diff(filters, prepend=-1, append=-1))
    links, label = np.zeros(len(rows), np.int64), np.arange(len(rows))
    pairs = []
    for lo, hi in zip(bounds, bounds[1:], strict=False):
        if hi - lo > 1:
            a, b = _own_pairs(unit[lo:hi], part[lo:hi], lists[lo:hi], filters[lo], threshold)
            pairs.append((a + lo, b + lo))
    if pairs:
        a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
        links = (np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))).astype(np.int64)
        before = None
        while before is None or (label != before).any():  # spread the smallest row along links
            before = label.copy()
            np.minimum.at(label, a, before[b])
            np.minimum.at(label, b, before[a])
            label = label[label]
    some = links > 0
    return pd.DataFrame({"node": ids[some], "links": links[some], "to": ids[label[some]]})


def near_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = THRESHOLD) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)``: vectors of one label linked by a cosine of ``threshold`` or more.

    ``n_links`` counts the other vectors linked directly, equal ones included.
    The component is the smallest id that links reach. Vectors with a null
    label, null, empty or zero vectors, and vectors with null or non-finite
    components link with nothing; vectors of different lengths neither. An empty
    table gives an empty result.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    usable = F.coalesce(F.col("label").isNotNull() & finite, F.lit(False))
    valid = rows.where(usable)
    equal = store(valid.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")

    caught = store(_caught(equal), "caught")
    # Filters with many vectors are dealt to parts, and every two parts meet in a block of their own.
    sizes = caught.groupBy("label", "filter").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    dealt = caught.join(sizes, ["label", "filter"]).withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    blocks = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    kind = rows.schema["vec_id"].dataType.simpleString()
    met = store(
        blocks.select("label", F.floor(F.col("filter") / SHELF).alias("shelf"), "low", "high", F.size("vector").alias("dims"), "filter", "part", "node", "copies", "vector", "filters")
        .groupBy("label", "shelf", "dims", "low", "high")
        .applyInPandas(lambda block: _compare(block, threshold), f"node {kind}, links long, to {kind}"),
        "met",
    )
    groups = connected_components(met.select("node", "to"), "node", "to")
    direct = met.groupBy("node").agg(F.sum("links").alias("links"))
    merged = equal.join(direct, "node", "left").join(groups, "node", "left").select("label", "vector", "copies", "links", F.coalesce("component", "node").alias("component"))
    linked = valid.join(merged, ["label", "vector"]).select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.col("component").alias("component_id"))
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
