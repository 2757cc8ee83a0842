import random
import zlib
from collections import Counter

import numpy as np

from riskframes.llm.toxicity import ExampleIndex, TermFinder, keep_civil, toxicity_report

DOCS = "doc_id long, text string, toxic string, score string"


def made_up(n, seed=1):
    """Made-up texts; the toxic ones hold made-up insults, one of them only as a stem."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abdeilnorst") for _ in range(rng.randint(2, 8)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(rng.randint(5, 120))], i % 6 == 0
        if toxic:
            words += [rng.choice(["Grumblik", "zorfing", f"vexxoq{word()}"]) for _ in range(3)]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_documents_are_told_apart(spark):
    rows = made_up(1500)
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t, _ in rows] + [(9000, None, None, None), (9001, "", None, None)], DOCS)
    labels = spark.createDataFrame([(i, 1, y) for i, _, y in rows], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in toxicity_report(docs, labels).collect()}
    assert len(got) == len(rows) + 2
    held = [(got[i].predicted, y) for i, _, y in rows if got[i].held_out]
    assert {i for i in got if got[i].held_out} == {i for i in got if zlib.crc32(str(i).encode()) % 4 == 2}
    assert np.mean([p == y for p, y in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in got.values()) and got[9000].predicted == got[9001].predicted == 0
    assert all(not got[e].held_out for r in got.values() for e in r.evidence)
    kept = keep_civil(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.predicted == 0}


def test_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some words", None, None)], DOCS)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity_report(docs, labels).collect()] == [0]
    assert toxicity_report(docs.limit(0), labels).count() == 0


def test_the_index_finds_the_same_neighbours_as_comparing_all():
    rng = random.Random(3)
    draw = lambda: Counter({rng.randrange(rng.choice([4, 40])): rng.randint(1, 5) for _ in range(rng.randint(1, 6))})
    idf = np.array([rng.random() + 0.1 for _ in range(40)])
    examples = [draw() for _ in range(900)]
    place, term, count = np.array([(i, t, n) for i, c in enumerate(examples) for t, n in c.items()]).T
    index = ExampleIndex.build([f"t{i}" for i in range(40)], idf, np.arange(900), np.arange(900) % 2, place, term, count)
    assert 0 < len(index.matrix) < 40
    dense = np.zeros((900, 40))
    dense[place, term] = (1 + np.log(count)) * idf[term]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    queries = [draw() for _ in range(200)]
    for query, (places, found) in zip(queries, index.nearest(queries), strict=True):
        terms, weights = index.weigh(query)
        cosines = np.sort(dense[:, terms] @ weights)[::-1][:15]
        assert np.allclose(found, cosines[cosines > 0], atol=1e-6) and len(found) == (cosines > 0).sum()
        assert np.allclose(dense[index.ids[places]][:, terms] @ weights, found, atol=1e-6)


def test_texts_without_words_of_the_label_are_compared_too(spark):
    rows = made_up(600)
    docs = spark.createDataFrame([(i, t, None, None) for i, t, _ in rows], DOCS)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    clean = {i: t for i, t, y in rows if not y and zlib.crc32(str(i).encode()) % 4 != 2}
    got = {r.doc_id: r.evidence for r in toxicity_report(docs, labels).collect()}
    assert all(got[i] and got[i][0] == i for i in clean)


def test_words_and_stems_are_counted_at_word_starts():
    finder = TermFinder(["loon", "loon*", "abcd*"])
    assert finder.counts("Loon loons, balloon 1loon_ abcde") == Counter({0: 2, 1: 3, 2: 1})


def test_words_count_for_themselves_and_for_their_stems():
    terms = ["idiot", "idio*", "idiot*", "abc", "idiots", "idiots*"]
    found = TermFinder(terms).counts("Idiots, idiot idiot; idi abc unknown")
    assert {terms[i]: n for i, n in found.items()} == {"idiots": 1, "idio*": 3, "idiot*": 3, "idiots*": 1, "idiot": 2, "abc": 1}
