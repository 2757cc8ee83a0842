"""Toxicity of documents by their nearest labelled examples.

Labelled documents become TF-IDF vectors over all their words, and over the word
stems that go with the label; a term weighs more, the more it goes with it. Each
document's nearest examples come from an inverted index that knows the largest
weight of every term in each block of examples, so blocks that can't hold one of
them are skipped. They vote by their cosine, which gives a score between 0 and 1 and
names the examples behind it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframes.llm.numbering import number_rows
from riskframes.llm.work import store

MAX_EXAMPLES = 10_000
STEMS = (4, 5, 6)
NEIGHBOURS = 15
COMMON = 1 / 16  # share of the examples from which a term gets a matrix row
BLOCK = 64  # examples that share one bound
ROUNDING = 1e-4  # more than rounding can add to a cosine
KEPT_WORDS = 50_000
TOGETHER = 32  # texts compared in one call
PRIOR_VOTES = 0.5
REJECT_FROM = 0.3
WORD = re.compile(r"[^\W\d_]{3,}")


class TermFinder(dict):
    """Counts given words, and stems marked with a star, in a text; remembers which terms each word holds."""

    def __init__(self, terms: list[str]):
        self.numbers = {t: i for i, t in enumerate(terms)}
        self.stems = {t[:-1]: i for t, i in self.numbers.items() if t.endswith("*")}

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        found = (self.numbers[word],) if word in self.numbers else ()
        # Few stems are terms, so most words need no more than three look-ups here.
        for k in STEMS:
            if len(word) >= k and (stem := word[:k]) in self.stems:
                found += (self.stems[stem],)
        self[word] = found
        return found

    def counts(self, text: str) -> Counter:
        return Counter(chain.from_iterable(map(self.__getitem__, WORD.findall(text.lower()))))


def _spread(starts: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of slices that end where the next one starts: for every entry of the ``chosen`` ones its place, and which choice it is from."""
    sizes = starts[chosen + 1] - starts[chosen]
    owner = np.repeat(np.arange(len(chosen)), sizes)
    return np.arange(len(owner)) + (starts[chosen] - np.cumsum(sizes) + sizes)[owner], owner


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors, in blocks of similar ones.

    Terms that few examples hold have short lists of postings. The others are rows
    of a matrix, with the largest weight of each in every block.
    """

    terms: list[str]
    weight: np.ndarray  # per term
    ids: np.ndarray
    toxic: np.ndarray
    rank: np.ndarray  # per example, its place among all ids: decides ties
    row: np.ndarray  # per term: its matrix row, or -1
    matrix: np.ndarray  # common terms x examples
    most: np.ndarray  # common terms x blocks: largest weight
    starts: np.ndarray  # per term, its first posting
    places: np.ndarray
    values: np.ndarray
    base_rate: float  # share of toxic examples
    finder: TermFinder | None = field(default=None, repr=False)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "finder": None}

    @classmethod
    def build(cls, terms: list[str], weight: np.ndarray, ids: np.ndarray, toxic: np.ndarray, place: np.ndarray, term: np.ndarray, count: np.ndarray) -> ExampleIndex:
        """The last three arrays say how often a term stands in the example at a place, once per pair."""
        value = ((1 + np.log(count)) * weight[term]).astype(np.float32)
        value /= np.sqrt(np.bincount(place, np.square(value, dtype=np.float64), len(ids)))[place].astype(np.float32)
        common = np.bincount(term, minlength=len(terms)) > COMMON * len(ids)
        row = np.where(common, np.cumsum(common) - 1, -1)
        blocks = -(-len(ids) // BLOCK)
        matrix = np.zeros((common.sum(), blocks * BLOCK), np.float32)
        inside = common[term]
        matrix[row[term[inside]], place[inside]] = value[inside]
        # Examples of one language, or with one kind of insult, share their strongest common terms.
        strongest = matrix[:, : len(ids)].argmax(0) if len(matrix) else np.zeros(len(ids))
        order = np.lexsort((strongest, toxic))
        moved = np.empty(len(ids), np.int32)
        moved[order] = np.arange(len(ids), dtype=np.int32)
        matrix[:, : len(ids)] = matrix[:, order]
        place, term, value = moved[place[~inside]], term[~inside], value[~inside]
        by_term = np.lexsort((place, term))
        place, term, value = place[by_term], term[by_term], value[by_term]
        return cls(
            terms, weight, ids[order], toxic[order], np.argsort(np.argsort(ids, kind="stable"), kind="stable")[order],
            row, np.asfortranarray(matrix), matrix.reshape(len(matrix), blocks, BLOCK).max(2, initial=0),
            np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(terms)))]), place, value, float(toxic.mean()) if len(ids) else 0.0,
        )

    def weigh(self, counts: Counter) -> tuple[np.ndarray, np.ndarray]:
        """Terms and their weights in a vector of length 1."""
        terms = np.fromiter(counts.keys(), np.int64, len(counts))
        weights = (1 + np.log(np.fromiter(counts.values(), float, len(counts)))) * self.weight[terms]
        return terms, weights / (np.linalg.norm(weights) or 1)

    def nearest(self, texts: list[Counter], k: int = NEIGHBOURS) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text, places and cosines of the ``k`` most similar examples, nearest first; ties go by id.

        Rare terms are added up first. With them, the largest weights of the common
        terms bound the cosines in each block. The most promising blocks are worked
        out first; of the others, only those that may still hold one of the ``k``
        nearest.
        """
        vectors = [self.weigh(counts) for counts in texts]
        text = np.repeat(np.arange(len(texts)), [len(t) for t, _ in vectors])
        term, weight = (np.concatenate(x) for x in zip(*vectors, strict=True))
        common = self.row[term] >= 0
        query = np.zeros((len(texts), len(self.matrix)), np.float32)
        query[text[common], self.row[term[common]]] = weight[common]
        blocks = self.most.shape[1]
        at, owner = _spread(self.starts, term[~common])
        cells = (text[~common] * (blocks * BLOCK))[owner] + self.places[at]
        rare = np.bincount(cells, weight[~common].astype(np.float32)[owner] * self.values[at], len(texts) * blocks * BLOCK)
        cosines = rare.reshape(len(texts), blocks, BLOCK)
        bound = cosines.max(2) + query @ self.most

        def look(wanted: np.ndarray) -> None:
            """Complete the cosines of the wanted blocks of each text."""
            for block in np.flatnonzero(wanted.any(0)):
                rows = np.flatnonzero(wanted[:, block])
                cosines[rows, block] += query[rows] @ self.matrix[:, block * BLOCK : (block + 1) * BLOCK]

        k = min(k, len(self.ids))
        first = min(-(-k // BLOCK) + 1, blocks)
        best = np.argpartition(bound, -first, axis=1)[:, -first:]
        promising = np.zeros_like(bound, bool)
        np.put_along_axis(promising, best, True, 1)
        look(promising)
        seen = np.take_along_axis(cosines, best[:, :, None], 1).reshape(len(texts), -1)
        reached = np.partition(seen, -k, axis=1)[:, -k]
        look(~promising & (bound >= reached[:, None] - ROUNDING))
        # Blocks that were not looked into stay below what is reached.
        owner, near = np.nonzero((cosines >= np.maximum(reached, ROUNDING / 100)[:, None, None] - ROUNDING / 200).reshape(len(texts), -1))
        cosine = np.round(cosines.reshape(len(texts), -1)[owner, near], 6)
        order = np.lexsort((self.rank[near], -cosine, owner))
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        return [(near[order[a : min(a + k, b)]], cosine[order[a : min(a + k, b)]]) for a, b in zip(ends, ends[1:], strict=False)]

    def score(self, texts: list[str]) -> list[tuple[float, list[int]]]:
        """Per text, the chance that it is toxic, and the examples that voted, nearest first."""
        if not len(self.ids):
            return [(self.base_rate, [])] * len(texts)
        if self.finder is None:
            self.finder = TermFinder(self.terms)
        scored = []
        for start in range(0, len(texts), TOGETHER):
            for places, cosines in self.nearest([self.finder.counts(t) for t in texts[start : start + TOGETHER]]):
                chance = (cosines @ self.toxic[places] + PRIOR_VOTES * self.base_rate) / (cosines.sum() + PRIOR_VOTES)
                scored.append((float(chance), self.ids[places].tolist()))
        return scored


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all ids, which labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _link(toxic: str, seen: str, n_toxic: int, n: int) -> Column:
    """Log-likelihood ratio of a term being more frequent in toxic examples; 0 where it isn't."""
    bad, clean, share = F.col(toxic), F.col(seen) - F.col(toxic), F.col(seen) / F.lit(n)
    part = lambda count, expected: F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)
    both = part(bad, share * n_toxic) + part(clean, share * (n - n_toxic)) + part(n_toxic - bad, (1 - share) * n_toxic) + part(n - n_toxic - clean, (1 - share) * (n - n_toxic))
    return F.when(bad * (n - n_toxic) > clean * n_toxic, both).otherwise(0.0)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per example and term: its words, and the stems of all its words marked with a star."""
    for batch in batches:
        for start in range(0, len(batch), TOGETHER):
            rows = batch.slice(start, TOGETHER)
            counts = []
            for text in rows.column(2):
                found = Counter(WORD.findall(text.as_py().lower()))
                for word, n in list(found.items()):
                    for stem in {f"{word[:k]}*" for k in STEMS if len(word) >= k}:
                        found[stem] += n
                counts.append(found)
            each = pa.array(np.repeat(np.arange(len(rows)), [len(c) for c in counts]))
            yield pa.RecordBatch.from_arrays([rows.column(0).take(each), rows.column(1).take(each), pa.array([t for c in counts for t in c], pa.string()), pa.array([n for c in counts for n in c.values()], pa.int32())], ["place", "toxic", "term", "count"])


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ExampleIndex:
    """Index labelled documents outside the held-out quarter, at most ``max_examples`` by a hash of their ids.

    Terms are all words of the examples, and those stems whose link with the
    label is too strong to expect even one such by chance. Terms are counted and
    chosen on the workers; the driver gets their numbers only. Of documents with
    one id the smallest text counts. Without labels every text gets 0.
    """
    chosen = (
        labels.where(F.col(toxic).isin(0, 1) & ~held_out(F.col(doc_id))).select(F.col(doc_id).alias("doc_id"), F.col(toxic).cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_examples)
    )
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    examples = store(rows.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text")), "examples")
    numbered = store(number_rows(examples, "place", ["doc_id", "toxic"]), "numbered-examples")
    known = numbered.select("place", "doc_id", "toxic").toArrow().sort_by("place")  # max_examples at most
    ids, label = known["doc_id"].to_numpy(), known["toxic"].to_numpy().astype(float)
    if not len(ids):
        return ExampleIndex.build([], np.empty(0), ids, label, *np.empty((3, 0), np.int64))

    counted = store(numbered.select("place", "toxic", "text").mapInArrow(_count_terms, "place long, toxic int, term string, count int"), "example-terms")
    seen = store(counted.groupBy("term").agg(F.count("*").alias("seen"), F.sum("toxic").alias("bad")), "terms")
    chance = math.log(max(seen.where("bad > 1").count(), 2))
    linked = seen.withColumn("link", _link("bad", "seen", int(label.sum()), len(ids))).where(~F.endswith("term", F.lit("*")) | (F.col("link") > chance))
    weighed = linked.select("term", (F.log((1 + len(ids)) / F.col("seen")) * (1 + F.col("link"))).alias("weight"))
    kept = store(number_rows(store(weighed, "kept-terms"), "number", ["term"]), "numbered-terms")
    terms = kept.select("number", "term", "weight").toArrow().sort_by("number")
    postings = counted.join(kept, "term").select(F.col("place").cast("int"), F.col("number").cast("int"), "count").toArrow()
    return ExampleIndex.build(terms["term"].to_pylist(), terms["weight"].to_numpy(), ids, label, *(postings[c].to_numpy() for c in ("place", "number", "count")))


def score(docs: DataFrame, index: ExampleIndex, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, score, evidence)`` of every whole text; null texts count as empty and get the base rate."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by MAX_EXAMPLES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = shared.value.score([x.as_py() or "" for x in batch.column(1)])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([s for s, _ in scored], pa.float64()), pa.array([e for _, e in scored], pa.list_(pa.int64()))], ["doc_id", "score", "evidence"])

    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double, evidence array<long>")


def toxicity_report(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Score, prediction and evidence of every document."""
    scored = score(docs, fit(docs, labels, doc_id, text), doc_id, text)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT_FROM).cast("int").alias("predicted"), "evidence")


def keep_civil(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents that score below ``REJECT_FROM``, columns unchanged."""
    index = docs.sparkSession.sparkContext.broadcast(fit(docs, labels, doc_id, text))

    @F.pandas_udf("double")
    def chance(texts):
        return pd.Series([s for s, _ in index.value.score([t or "" for t in texts])], dtype=float)

    return docs.where(chance(F.col(text)) < REJECT_FROM)
