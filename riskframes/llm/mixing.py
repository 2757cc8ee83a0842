"""Mixing of sources to target sizes by entropy balancing.

Every document gets a rate, the number of times that the mix should hold it. Of
all rates that bring each source to its target, those are chosen that stray least,
by relative entropy, from taking each document once. They have the form
``exp(tilt * size)`` with one tilt per source, cut off at the most copies allowed.
The tilts solve a convex problem, by Newton steps over all sources at once. Rates
are then rounded to whole copies so that the rounding errors cancel out.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframes.llm.numbering import LANES
from riskframes.llm.work import store

SHARE = 1.5
MOST_COPIES = 2
STEPS = 100
NEAR = 1e-9  # of the target, where Newton's steps end
EXACT = "decimal(38,6)"  # sums of such numbers don't depend on the order of the rows


def _key(source: str) -> Column:
    """A join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _targets(sources: DataFrame, share: float, most: int) -> DataFrame:
    """Add ``target``: ``share`` of all words, dealt by ``weight``, no source above ``most`` times its size.

    What a source can't take goes to the others by their weights, until none is
    above its limit. Only totals come to the driver.
    """
    limit = F.col("source_size") * most
    words, weights = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("weight"), F.lit(0.0))).first()
    level, before = words * share / weights if weights else 0.0, -1.0
    while level > before:  # each round, more sources reach their limit
        full = F.col("weight") * level >= limit
        taken, left = sources.agg(F.sum(F.when(full, limit).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, level = level, (words * share - taken) / left if left else level
    return sources.withColumn("target", F.least(limit.cast("double"), F.col("weight") * level))


def _tilts(sizes: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """``(key, tilt)`` for each source with a target above 0, by Newton steps that stay between known bounds."""
    # Sizes count in means of their source, which keeps the tilts near 1.
    least = F.col("least_size") / F.col("mean_size")
    low, high = F.least(F.log(F.col("target") / F.col("source_size")), F.lit(0.0)) / least, F.lit(math.log(most)) / least
    start = F.when(F.col("target") >= F.col("source_size") * most, high).otherwise(F.lit(0.0))
    state = store(sources.where("target > 0").select("key", "target", "mean_size", low.alias("low"), high.alias("high"), start.alias("tilt")), "tilts")
    pull = F.col("size") / F.col("mean_size")
    rate = F.least(F.exp(F.col("tilt") * pull), F.lit(float(most)))
    words = F.col("docs") * F.col("size") * rate
    for _ in range(STEPS):
        sums = sizes.join(state, "key").groupBy(*state.columns).agg(
            F.sum(words.cast(EXACT)).cast("double").alias("taken"), F.sum(F.when(rate < most, words * pull).otherwise(0.0).cast(EXACT)).cast("double").alias("slope")
        )
        short = F.col("target") - F.col("taken")
        bounds = sums.withColumn("low", F.when(short > 0, F.col("tilt")).otherwise(F.col("low"))).withColumn("high", F.when(short > 0, F.col("high")).otherwise(F.col("tilt")))
        newton = F.col("tilt") + F.try_divide(short, "slope")
        inside = F.coalesce((newton > F.col("low")) & (newton < F.col("high")), F.lit(False))
        done = F.abs(short) <= F.col("target") * NEAR
        moved = F.when(done, F.col("tilt")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = store(bounds.select("key", "target", "mean_size", "low", "high", moved.alias("tilt"), done.alias("done")), "tilts")
        if state.where(~F.col("done")).isEmpty():
            break
        state = state.drop("done")
    return state.select("key", "tilt")


def _round(rows: pd.DataFrame, most: int) -> pd.DataFrame:
    """Whole copies for all documents of one size together, largest first; each size makes up for the errors before it."""
    rows = rows.sort_values("size", ascending=False)
    copies, carry = [], 0.0
    for size, docs, tilt, mean in zip(rows["size"], rows["docs"], rows["tilt"], rows["mean_size"], strict=True):
        rate = 0.0 if math.isnan(tilt) else math.exp(min(tilt * size / mean, math.log(most)))
        wanted = carry + rate * docs * size
        copies.append(min(max(round(wanted / size), 0), most * docs))
        carry = wanted - copies[-1] * size
    return rows.assign(copies=copies)[["key", "size", "copies"]]


def mix(docs: DataFrame, weights: DataFrame, share: float = SHARE, most: int = MOST_COPIES, doc_id: str = "doc_id", source: str = "source", size: str = "size") -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)``: how often the mix takes every document.

    ``weights`` holds ``(source, weight)``, one row per source; null is a source of
    its own, and sources that it lacks have weight 0 and are left out of the mix.
    The mix is to hold ``share`` times all words. Sizes are whole numbers of words,
    null for 0. Documents without words count as taken once, or not at all where
    their source isn't taken. Equal input gives equal copies, whatever the
    order of its rows; repeated rows are documents of their own. An empty table
    gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size"), _key(source).alias("key"))
    rows = store(rows.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(LANES))), "sizes")
    # Documents of one source and size are alike here; lanes part those groups that hold very many.
    lanes = store(rows.groupBy("key", "size", "lane").agg(F.count("*").alias("in_lane")), "lanes")
    sizes = store(lanes.groupBy("key", "size").agg(F.sum("in_lane").alias("docs")), "size-counts")
    some = F.when(F.col("size") > 0, F.col("docs"))
    totals = sizes.groupBy("key").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum(some).alias("some"), F.min(F.when(F.col("size") > 0, F.col("size"))).alias("least_size"))
    weighed = totals.join(weights.select(_key("source").alias("key"), F.col("weight").cast("double").alias("weight")), "key", "left").fillna(0.0, "weight")
    sources = store(_targets(store(weighed.withColumn("mean_size", F.col("source_size") / F.col("some")), "sources"), share, most), "targets")

    tilted = sizes.where("size > 0").join(sources.join(_tilts(sizes.where("size > 0"), sources, most), "key", "left").select("key", "mean_size", "tilt"), "key")
    # A group holds the different sizes of one source: at most as many as its longest document has words.
    copies = tilted.groupBy("key").applyInPandas(lambda part: _round(part, most), "key string, size long, copies long")
    before = Window.partitionBy("key", "size").orderBy("lane").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        lanes.withColumn("start", F.coalesce(F.sum("in_lane").over(before), F.lit(0)))
        .join(sizes.join(copies, ["key", "size"], "left"), ["key", "size"])
        .join(sources.select("key", "source_size", "target"), "key")
        .select("key", "size", "lane", "start", "docs", "source_size", "target", F.coalesce("copies", F.when(F.col("target") > 0, F.col("docs")).otherwise(0)).alias("all_copies"))
    )
    place = F.row_number().over(Window.partitionBy("key", "size", "lane").orderBy("doc_id")) - 1
    numbered = rows.withColumn("place", place).join(plan, ["key", "size", "lane"])
    each = F.floor(F.col("all_copies") / F.col("docs")) + (F.col("start") + F.col("place") < F.col("all_copies") % F.col("docs")).cast("long")
    return numbered.select("doc_id", "source", "size", "source_size", "target", each.alias("copies"))
