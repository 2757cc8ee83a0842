import numpy as np

from riskframes.llm.near_vectors import list_filters, near_vectors

ROWS = "vec_id long, embedding array<float>, label int, node string, links string"


def brute(rows, threshold=0.93):
    ids = [r[0] for r in rows]
    ok = [r[2] is not None and bool(r[1]) and None not in r[1] and bool(np.isfinite(np.array(r[1], float)).all()) and any(r[1]) for r in rows]
    links = {i: set() for i in ids}
    for n, r in enumerate(rows):
        for m, s in enumerate(rows[:n]):
            if ok[n] and ok[m] and r[2] == s[2] and len(r[1]) == len(s[1]):
                a, b = np.array(r[1], np.float32).astype(float), np.array(s[1], np.float32).astype(float)
                if a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= threshold:
                    links[r[0]].add(s[0])
                    links[s[0]].add(r[0])
    component = {}
    for i in sorted(ids):
        todo = [i] if i not in component else []
        while todo:
            j = todo.pop()
            if j not in component:
                component[j] = i
                todo += links[j]
    return {i: (len(links[i]), component[i]) for i in ids}


def test_links_and_groups_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(8)
    rows = []
    for size in (1500, 2, 3, 8, 40):
        centre = rng.standard_normal(32)
        for _ in range(size if size < 100 else 150):
            rows.append((centre + rng.standard_normal(32) * rng.choice([0.0, 0.1, 0.25, 0.35])).tolist())
    rows += rng.standard_normal((200, 32)).tolist()
    rows = [(i, v, i % 2) for i, v in enumerate(rng.permutation(np.array(rows)).tolist())]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0], [1.0, 2.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, rows[0][1], None), (2001, [5 * x for x in rows[0][1]], 0)]
    frame = spark.createDataFrame([(*r, "clash", "clash") for r in rows], ROWS)
    got = {r.vec_id: r for r in near_vectors(frame).collect()}
    want = brute(rows)
    assert got.keys() == want.keys()
    found, there = sum(r.n_links for r in got.values()), sum(n for n, _ in want.values())
    assert there >= found >= 0.98 * there
    assert all(got[i].n_links <= n for i, (n, _) in want.items())
    assert np.mean([got[i].component_id == c for i, (_, c) in want.items()]) > 0.98
    assert all(r.kept == (r.component_id == i) for i, r in got.items())
    assert got[1006].n_links == got[1007].n_links == 1 and got[2000].n_links == 0


def test_no_vectors(spark):
    assert near_vectors(spark.createDataFrame([], ROWS)).count() == 0


def test_every_vector_has_filters_enough_to_meet_its_neighbours():
    rng = np.random.default_rng(5)
    one, other = rng.standard_normal((2, 4000, 64))
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * other
    pairs = list(zip(list_filters(one), list_filters(near), strict=True))
    assert min(len(f) for pair in pairs for f in pair) >= 16
    assert np.mean([len(np.intersect1d(a, b)) == 0 for a, b in pairs]) < 0.01
