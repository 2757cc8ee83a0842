import numpy as np
import pytest

from riskframes.llm.bidiagonal import leading_eigenpairs
from riskframes.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string, whitened string"


def check(spark, rows, components=16):
    """Compare with eigenvectors of the covariance matrix, worked out directly."""
    got: dict = {}
    for r in whiten(spark.createDataFrame([(i, v, None, None) for i, v in enumerate(rows)], SCHEMA).repartition(5), components).collect():
        got.setdefault(r.vec_id, {})[r.component] = r
    fit = np.unique(np.array(rows), axis=0)
    n, mean = len(fit), fit.mean(0)
    centred = fit - mean
    cov = centred.T @ centred / n
    values, axes = np.linalg.eigh(cov)
    values = values[::-1]
    rank = int((values > values[0] * 1e-12).sum()) if values[0] > 0 else 0
    count = min(components, rank)
    assert all(sorted(got[i]) == list(range(1, count + 1)) for i in range(len(rows))) if count else not got
    for c in range(1, count + 1):
        projected = np.array([got[i][c].whitened for i in range(len(rows))])
        axis = axes[:, ::-1][:, c - 1]
        gap = min(abs(values[c - 1] - v) for k, v in enumerate(values) if k != c - 1) if len(values) > 1 else 1
        if gap > 1e-6 * values[0]:
            want = (np.array(rows) - mean) @ axis / np.sqrt(values[c - 1])
            assert min(np.abs(projected - want).max(), np.abs(projected + want).max()) < 1e-6
        assert np.isclose(got[0][c].explained, values[c - 1] / np.trace(cov), rtol=1e-9)
        assert got[0][c].identity_error < 1e-8 and got[0][c].n == n
    if count:
        sums = fit.sum(0)
        assert [got[i][1].deviation for i in range(len(rows))] == [int(((n * np.array(r) - sums) ** 2).sum()) for r in rows]


def test_components_equal_the_covariance_matrix_worked_out_directly(spark):
    rng = np.random.default_rng(1)
    mixed = np.floor(rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) * 20).astype(int) + 1_000_000
    check(spark, [*mixed.tolist(), *([mixed[0].tolist()] * 150)])  # a third are copies


@pytest.mark.parametrize(
    "rows",
    [
        [[1, 2, 3], [1, 2, 3]],  # nothing varies
        [[0, 5], [4, 5], [8, 5]],  # one direction
        [[1, 0, 0], [0, 1, 0], [0, 0, 1], [-1, 0, 0], [0, -1, 0], [0, 0, -1]],  # equal variances
        [[7], [9], [9]],
    ],
)
def test_few_directions_and_ties(spark, rows):
    check(spark, rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, [1, None]), (3, []), (4, [1, 2]), (5, [3, 7]), (6, [1]), (7, [5]), (8, [2**40, 0]), (9, [0, 2**40])]
    got = whiten(spark.createDataFrame(rows, "vec_id long, vector array<long>")).collect()
    assert {r.vec_id for r in got} == {4, 5, 6, 7, 8, 9}
    assert {r.n for r in got if r.vec_id in (6, 7)} == {2} and {r.n for r in got if r.vec_id in (4, 5, 8)} == {4}
    assert {r.deviation for r in got if r.vec_id == 8} == {None}
    assert whiten(spark.createDataFrame([], "vec_id long, vector array<long>")).count() == 0


def test_eigenpairs_of_hard_matrices():
    rng = np.random.default_rng(0)
    turn = lambda: np.linalg.qr(rng.standard_normal((40, 40)))[0]
    triangle = np.triu(rng.standard_normal((40, 40)))
    scale = np.logspace(0, -8, 40)[:, None]
    twice = turn() @ np.diag([3.0] * 18 + [1.0] * 22) @ turn()
    for matrix in (triangle, triangle * scale, triangle * scale[::-1], twice, np.eye(9), np.diag([1.0, 2.0] * 10)):
        values, vectors = leading_eigenpairs(matrix, 16)
        want = np.linalg.svd(matrix, compute_uv=False) ** 2
        assert np.allclose(values, want[: len(values)], rtol=1e-12, atol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-11)
        assert np.abs(matrix.T @ (matrix @ vectors) - vectors * values).max() < 1e-13 * want[0] * len(matrix)
    assert leading_eigenpairs(np.zeros((3, 3)), 16)[0].size == 0
