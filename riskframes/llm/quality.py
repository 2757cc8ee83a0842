"""Quality rules for documents, judged per text and per host.

A text fails on its own when it is too short or mostly repeats itself. Failures
are then added up per host and each host's rate is drawn towards the corpus with
a beta prior fitted to all hosts, so that a host with three pages isn't judged
on chance. A host whose rate stays above the limit loses all its documents.
Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframes.llm.work import store

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
MAX_HOST_RATE = 0.6


def _without(text: Column, letters: str) -> Column:
    return F.translate(text, letters, "")


def _words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words which the text holds more than once."""

    def covered(hashes: Column) -> Column:
        spots = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            # Equal windows are neighbours in the sorted array; out of range, get() is null.
            twice = F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False)))
            starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
            steps = F.transform(F.array(starts), lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))))[0]
            return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(F.transform(F.array(spots), repeats)[0])

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) < WINDOW, 0).otherwise(F.transform(F.array(windows), covered)[0])


def _measures(text: Column) -> Column:
    """All counts of one text, as a struct."""
    body = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(_without(body, SPACE)).cast("long").alias("word_chars"),
            (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"),
            F.transform(F.array(lines), lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))[0].alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return F.transform(F.array(_words(body)), counts)[0]


def _failed(m: str) -> Column:
    return (F.col(f"{m}.n_words") < MIN_WORDS) | (100 * F.col(f"{m}.n_repeat_words") > MAX_REPEATED_PERCENT * F.col(f"{m}.n_words"))


def host_rates(judged: DataFrame, host: str, failed: str) -> DataFrame:
    """``(host, docs, failed, rate)``: failure rate per host, shrunk by a beta prior.

    The prior has the mean of the hosts' own rates, and their variance less what
    chance alone adds to it in hosts of their sizes (method of moments). So similar
    hosts pull together strongly and diverse ones hardly, small hosts included.
    """
    hosts = judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(F.count("*").alias("docs"), F.count(F.when(F.col(failed), 1)).alias("failed"))
    raw = F.col("failed") / F.col("docs")
    mean, spread, per_doc = hosts.agg(F.avg(raw), F.var_pop(raw), F.avg(1 / F.col("docs"))).first()
    if mean is None:
        return hosts.withColumn("rate", F.lit(0.0))
    chance = mean * (1 - mean)
    weight = min(max(chance / max(spread - chance * per_doc, 1e-6) - 1, 1.0), 1000.0)
    return hosts.withColumn("rate", (F.col("failed") + mean * weight) / (F.col("docs") + weight))


def judge(docs: DataFrame, carry: list[str], text: str = "text", host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``(row, measures, base_failed, host_rate, kept)`` for each document; ``row`` holds the columns to ``carry``.

    Texts are read once. A null text counts as empty, and an empty one fails.
    Documents without a host are judged by their text alone. Repeated rows are
    judged each; an empty table gives an empty result.
    """
    measured = docs.select(F.struct(*(F.col(f"`{c}`") for c in carry)).alias("row"), F.col(host).alias("host"), _measures(F.col(text)).alias("measures"))
    judged = store(measured.withColumn("base_failed", _failed("measures")), "quality")
    # Stored, so that its true size decides how it is joined.
    rates = store(host_rates(judged, "host", "base_failed").select("host", F.col("rate").alias("host_rate")), "hosts")
    bad_host = F.coalesce(F.col("host_rate") > max_host_rate, F.lit(False))
    return judged.join(rates, "host", "left").select("row", "measures", "base_failed", "host_rate", (~F.col("base_failed") & ~bad_host).alias("kept"))


def quality_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts and verdict of every document."""
    return judge(docs, [doc_id], text, host).select(F.col("row")[doc_id].alias("doc_id"), "measures.*", "base_failed", "host_rate", "kept")


def keep_good(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns unchanged."""
    return judge(docs, docs.columns, text, host).where("kept").select("row.*")
