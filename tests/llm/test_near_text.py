import random

import corpus_pipeline
from riskframes.llm.near_text import HALF_HASHES, HALVES, _buckets, keep_one_of_each, near_duplicates

DOCS = "doc_id long, text string, node string, component string"


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: (len(sets[i]), root(i)) for i in ids}


def corpus(seed=6):
    """Made-up texts: groups of copies with words changed, a passage that many share, and odd ones."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeFGé") for _ in range(rng.randint(1, 7)))
    texts = [None, "", " \n", "one", "ONE", "one two three four", "One\ttwo three  four", "İ x", "i̇ x", "a\x85b", "a b"]
    passage = [word() for _ in range(60)]
    for size in (2, 3, 40, 5, 12):
        base = [word() for _ in range(rng.randint(60, 300))]
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [" ".join([*passage, *(word() for _ in range(rng.randint(5, 200)))]) for _ in range(60)]
    texts += [" ".join(passage * 40)] * 3
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i, texts[k]) for i, k in enumerate(order)]


def test_groups_equal_those_of_comparing_all_pairs(spark):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "clash", "clash") for r in rows], DOCS)
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    want = brute(rows)
    assert len(got) == len(rows)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == want
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_no_documents_and_no_words(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    docs = spark.createDataFrame([(3, None, None, None), (4, None, None, None)], DOCS)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()} == {(3, 0, 3, True), (4, 0, 4, True)}


def test_the_pipeline_links_from_a_similarity_of_four_fifths(spark):
    rng = random.Random(4)
    rows = []
    for i in range(0, 600, 2):  # made-up pairs with 90 of 110 shingles in common: 0.818
        words = [f"w{rng.randrange(10**9)}" for _ in range(104)]
        rows += [(i, " ".join(words)), (i + 1, " ".join(words[:94] + [f"x{rng.randrange(10**9)}" for _ in range(10)]))]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    assert keep_one_of_each(docs, percent=85).count() == 600
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert {i for i in range(0, 600, 2)} <= set(kept) and len(kept) <= 302


def test_one_of_repeated_rows_is_kept(spark):
    rows = [(1, "a tale told twice", "x", None), (2, "another tale", "y", None), (3, "a tale told twice", "x", None), (None, "no id", None, None)]
    kept = keep_one_of_each(spark.createDataFrame([*rows, rows[0], rows[2]], DOCS))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[3]], key=str)


def test_few_pairs_at_the_threshold_share_no_table():
    missed = lambda similarity: 1 - (1 - (1 - similarity**HALF_HASHES) ** HALVES) ** 2
    assert missed(0.85) < 1 / 2600 and missed(0.8) < 1 / 600


def test_shared_keys_are_found_with_one_shuffle_and_no_join(spark):
    halves = [list(range(2 * HALVES)), [0, *range(100, 99 + HALVES), HALVES, *range(200, 199 + HALVES)], list(range(300, 300 + 2 * HALVES))]
    found = _buckets(spark.createDataFrame([(f"d{i}", h) for i, h in enumerate(halves)], "node string, halves array<long>"))
    assert sorted(r.node for r in found.collect()) == ["d0", "d1"]  # they share their first halves, so one table of 100
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan and plan.count("MapInArrow") == 1
