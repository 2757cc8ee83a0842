import math
import random
from collections import defaultdict

from riskframes.llm.mixing import mix

SCHEMA = "doc_id long, source string, size long, target string, key string"


def run(spark, rows, weights, **options):
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    return mix(docs, spark.createDataFrame(weights, "source string, weight double"), **options).collect()


def slow_targets(sizes, weights, share=1.5, most=2):
    """Deal the words by weight and reshare what exceeds a limit, until nothing does."""
    left, open_, found = share * sum(sizes.values()), dict(weights), {}
    while open_:
        level = left / sum(open_.values())
        over = [s for s in open_ if level * open_[s] > most * sizes[s]]
        if not over:
            return found | {s: level * w for s, w in open_.items()}
        for s in over:
            found[s] = most * sizes[s]
            left -= found[s]
            del open_[s]
    return found


def test_sources_come_near_their_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), int(rng.lognormvariate(4, 1.5))) for i in range(3000)]
    rows += [(10_000 + i, "a", 77) for i in range(2000)]  # many documents of one size
    weights = [("a", 3.0), ("b", 1.0), ("c", 2.0), (None, 3.0)]
    got = run(spark, rows, weights)
    assert sorted((r.doc_id, r.source, r["size"]) for r in got) == sorted(rows, key=lambda r: r[0])
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    want = slow_targets(sizes, dict(weights))
    assert any(math.isclose(want[s], 2 * sizes[s]) for s in sizes) and any(want[s] < 1.9 * sizes[s] for s in sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, want[r.source], rel_tol=1e-9)
    assert all(abs(taken[s] - want[s]) <= 5 for s in sizes)
    assert {r.copies for r in got if r.source == "a" and r["size"] == 77} == {1, 2}  # one rate between them
    assert sorted(got) == sorted(run(spark, rows[::-1], weights))


def test_rates_are_tilted_exponentially(spark):
    """Among very many documents, the copies per document follow ``exp(tilt * size)``."""
    rows = [(i, "a", 100 * (1 + i % 4)) for i in range(8000)] + [(9000, "b", 10_000_000)]
    got = run(spark, rows, [("a", 1.0), ("b", 11.666)], share=1.0, most=4)
    rate = {s: sum(r.copies for r in got if r["size"] == s) / 2000 for s in (100, 200, 300, 400)}
    assert rate[100] != 1 and all(math.isclose(rate[100 * k], rate[100] ** k, rel_tol=0.01) for k in (2, 3, 4))


def test_odd_tables(spark):
    rows = [(1, "a", None), (2, "a", 0), (3, None, 5), (3, None, 5), (4, "no weight", 9), (5, "empty", 0)]
    got = {(r.doc_id, r.source): r for r in run(spark, rows, [("a", 1.0), (None, 2.0), ("empty", 1.0), ("unknown", 4.0)])}
    assert got[3, None].copies == 2 and got[3, None].target == 20.0 and got[4, "no weight"].copies == 0
    assert got[1, "a"]["size"] == got[1, "a"].source_size == 0 and got[5, "empty"].target == 0
    assert run(spark, [], [("a", 1.0)]) == [] and [r.copies for r in run(spark, [(1, "a", 0)], [("a", 1.0)])] == [0]
