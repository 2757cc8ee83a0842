"""Periodic runs of words: stretches that repeat one passage three times or more.

A run of period ``p`` with three repeats covers three multiples of ``p`` in a row,
so only places at multiples of every period have to be compared with the next one.
A fingerprint of the words ahead sorts out nearly all of them. What remains is
extended to both sides by common extensions from a grammar of the words, which are
exact and need no step per word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframes.llm.grammar import Grammar

REPEATS = 3
LEAST_WORDS = 24
BATCH_BYTES = 4_000_000
QUERIES_TOGETHER = 1_000_000
FACTOR = np.uint64(0x9E3779B97F4A7C15)

Run = tuple[int, int, int]  # start, length, period


def _grid_hits(texts: list[list[bytes]], least: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Places and periods where a run may be, by the number of binary digits of the period.

    Places count through all texts, which come longest first. Any run keeps its
    period over ``least // 3 + 1`` words at least from its first place on the grid.
    """
    sizes = np.array([len(t) for t in texts])
    prints = np.fromiter((hash(w) for t in texts for w in t), np.int64, sizes.sum()).view(np.uint64)
    ahead = np.zeros_like(prints)
    for k in range(least // REPEATS + 1):
        ahead[: len(prints) - k] = ahead[: len(prints) - k] * FACTOR + prints[k:]
    until = np.concatenate([[0], np.cumsum(sizes)])
    found = defaultdict(list)
    for period in range(1, sizes[0] // REPEATS + 1):
        grid = ahead[: until[np.searchsorted(-sizes, -REPEATS * period, "right")] : period]
        places = np.flatnonzero(grid[1:] == grid[:-1])
        if len(places):
            found[period.bit_length()].append((places * period, np.full(len(places), period)))
    return {digits: tuple(np.concatenate(x) for x in zip(*hits, strict=True)) for digits, hits in found.items()}


def _extend(sequence: np.ndarray, hits: dict[int, tuple[np.ndarray, np.ndarray]], least: int) -> np.ndarray:
    """All runs around ``hits`` as rows ``(start, end, period)``, each with its smallest period."""
    ahead, back, size = Grammar(sequence), Grammar(sequence[::-1]), len(sequence)
    known_period, known_end = np.ones(size, np.int64), np.zeros(size, np.int64)
    found = [np.empty((0, 3), np.int64)]
    for digits in sorted(hits):
        for part in range(0, len(hits[digits][0]), QUERIES_TOGETHER):
            at, period = (x[part : part + QUERIES_TOGETHER] for x in hits[digits])
            # A run also has the multiples of its period; it is known by now from its smallest.
            new = (period % known_period[at] != 0) | (at + period >= known_end[at])
            at, period = at[new], period[new]
            start = at - back.extension(size - at, size - at - period)
            end = at + period + ahead.extension(at, at + period)
            whole = end - start >= np.maximum(least, REPEATS * period)
            runs = np.unique(np.stack([start, end, period], 1)[whole], axis=0)
            found.append(runs)
            for s, e, p in runs:
                known_period[s:e], known_end[s:e] = p, e
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(1))[: len(runs)]]


def periodic_runs(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[list[Run]]:
    """Per text, given as words, its maximal runs of ``least`` words and three periods or more, by start and period."""
    runs: list[list[Run]] = [[] for _ in texts]
    order = sorted((i for i, t in enumerate(texts) if len(t) >= least), key=lambda i: -len(texts[i]))
    if not order:
        return runs
    hits = _grid_hits([texts[i] for i in order], least)
    starts = np.concatenate([[0], np.cumsum([len(texts[i]) for i in order])])
    some = np.unique(np.concatenate([np.searchsorted(starts, at, "right") - 1 for at, _ in hits.values()])) if hits else []
    if not len(some):
        return runs
    # Only texts with hits go into the grammar, each with an end of its own that matches nothing.
    numbers: dict[bytes, int] = {}
    sequence: list[int] = []
    shift, first = np.zeros(len(order), np.int64), []
    for k in some:
        first.append(len(sequence))
        shift[k] = len(sequence) - starts[k]
        sequence += [numbers.setdefault(w, len(numbers)) for w in texts[order[k]]]
        sequence.append(-1 - int(k))
    moved = {digits: (at + shift[np.searchsorted(starts, at, "right") - 1], period) for digits, (at, period) in hits.items()}
    for start, end, period in _extend(np.array(sequence), moved, least).tolist():
        k = int(np.searchsorted(first, start, "right")) - 1
        runs[order[some[k]]].append((start - first[k], end - start, period))
    return [sorted(r, key=lambda run: (run[0], run[2])) for r in runs]


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, without what any run holds after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [w for w, k in zip(words, kept.tolist(), strict=True) if k]
    return b" ".join(words)


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """``(doc_id, runs, collapsed)`` of every whole text.

    Words lie between ASCII white space and are numbered from 0. ``runs`` lists
    ``(start, length, period)`` of every longest stretch that repeats its first
    ``period`` words, at least three times and over ``least`` words. ``collapsed``
    is the text without the repeats, its words one space apart. A null text counts
    as empty: no runs, and an empty string. Each row stands for itself, so repeated
    rows give repeated results.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum([len(x.as_buffer() or b"") for x in batch.column(1)])
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1):
                rows = batch.slice(part[0], len(part)) if len(part) else batch
                # bytes.split() parts at exactly the six white-space characters of ASCII.
                words = [(x.as_py() or b"").split() for x in rows.column(1)]
                runs = periodic_runs(words, least)
                texts = [collapse(w, r) for w, r in zip(words, runs, strict=True)]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array([[dict(zip(FIELDS, r, strict=True)) for r in found] for found in runs], pa.list_(RUN)), pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


FIELDS = ("start", "length", "period")
RUN = pa.struct([(f, pa.int64()) for f in FIELDS])


def run_report(collapsed: DataFrame) -> DataFrame:
    """Per document: number of runs, the one that repeats most often, and digests of the runs and of the text left.

    Of runs that repeat equally often the first counts, then the one of the
    shortest period; without runs its columns are null.
    """
    none = F.expr("CAST(NULL AS STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>)")
    # Exact: fractions are compared by their cross products. Runs come by start and period, so ties keep the earlier one.
    most = F.aggregate("runs", none, lambda best, run: F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", *(run[f].cast("string") for f in FIELDS)))
    return collapsed.withColumn("_most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col(f"_most.{f}").alias(f) for f in FIELDS),
        F.floor(F.col("_most.length") * 1000 / F.col("_most.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
