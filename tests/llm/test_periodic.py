import hashlib
import random

import numpy as np

from riskframes.llm.grammar import Grammar
from riskframes.llm.periodic import collapse_runs, periodic_runs, run_report


def slow_runs(words, least=24):
    """All runs, by trying every period over the whole text."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - p + 1):
            same = i + p < len(words) and words[i] == words[i + p]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i + p - start >= max(least, 3 * p):
                    found.setdefault((start, i + p), p)
                start = None
    return sorted([(s, e - s, p) for (s, e), p in found.items()], key=lambda r: (r[0], r[2]))


def made_up(rng):
    words = [rng.choice([b"a", b"b", b"c\xc3\xa9"][: rng.randint(1, 3)]) for _ in range(rng.randint(0, 40))]
    for _ in range(rng.randint(0, 3)):
        part = [rng.choice([b"a", b"b", b"d", b"e"]) for _ in range(rng.randint(1, 20))]
        words += (part * rng.randint(2, 12))[: rng.randint(10, 90)]
    return words


def test_runs_equal_trying_every_period():
    rng = random.Random(4)
    for _ in range(60):
        texts = [made_up(rng) for _ in range(12)]
        assert periodic_runs(texts) == [slow_runs(t) for t in texts]


def test_one_word_over_and_over():
    assert periodic_runs([[b"x"] * 50_000, [b"x"] * 24, [b"x"] * 23, []]) == [[(0, 50_000, 1)], [(0, 24, 1)], [], []]


def test_common_extensions_equal_comparing_word_by_word():
    rng = np.random.default_rng(2)
    for _ in range(300):
        row = rng.integers(0, rng.integers(1, 5), rng.integers(2, 60))
        i, j = rng.integers(0, len(row), (2, 40))
        i, j = i[i != j], j[i != j]
        slow = [next((k for k in range(len(row)) if max(a, b) + k >= len(row) or row[a + k] != row[b + k]), 0) for a, b in zip(i, j, strict=True)]
        assert Grammar(row).extension(i, j).tolist() == slow


def test_report(spark):
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    chant = " one two\tthree" * 9
    docs = [(1, f"So:{chant} four\n{'five ' * 30}"), (2, None), (3, ""), (4, "plain  text here"), (4, "plain  text here"), (5, "x " * 24 + "y z " * 12)]
    frame = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, runs string")
    got = [tuple(r) for r in run_report(collapse_runs(frame)).orderBy("doc_id").collect()]
    nothing = (0, None, None, None, None, digest(""))
    assert got == [
        (1, 2, 29, 30, 1, 30_000, digest("1,27,3\n29,30,1\n"), digest("So: one two three four five")),
        (2, *nothing, digest("")),
        (3, *nothing, digest("")),
        *[(4, *nothing, digest("plain text here"))] * 2,
        (5, 2, 0, 24, 1, 24_000, digest("0,24,1\n24,24,2\n"), digest("x y z")),
    ]
    assert run_report(collapse_runs(frame.limit(0))).count() == 0
