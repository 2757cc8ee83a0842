"""Eigenpairs of a small matrix's Gram matrix, by way of its bidiagonal form.

Householder reflections turn a square matrix into an upper bidiagonal one with
diagonal ``a`` and superdiagonal ``b``. Its singular values come from the
differential quotient-difference algorithm with shifts, which never subtracts
large numbers from each other, and their vectors from twisted factorisations.
"""

from __future__ import annotations

import math

import numpy as np

NEGLIGIBLE = 1e-31  # of a squared singular value
CLOSE = 1e-3  # gap between eigenvalues, as a share of the largest, below which vectors are kept apart explicitly


def _mirror(x: np.ndarray) -> np.ndarray:
    """Unit normal of the reflection that turns ``x`` into a multiple of the first axis."""
    normal = x.copy()
    normal[0] += math.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(normal)
    return normal / length if length else normal


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(a, b, right)``: ``matrix @ right`` has the columns of the bidiagonal matrix up to a rotation of rows."""
    work, size = matrix.astype(np.float64), len(matrix)
    right = np.eye(size)
    for k in range(size):
        normal = _mirror(work[k:, k])
        work[k:, k:] -= 2 * np.outer(normal, normal @ work[k:, k:])
        if k + 2 < size:
            normal = _mirror(work[k, k + 1 :])
            work[k:, k + 1 :] -= 2 * np.outer(work[k:, k + 1 :] @ normal, normal)
            right[:, k + 1 :] -= 2 * np.outer(right[:, k + 1 :] @ normal, normal)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _transform(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, bool]:
    """One shifted step; also its last remainder, and whether the shift was small enough."""
    d, new_q, new_e = q[0] - shift, [], []
    for i in range(len(e)):
        if d < 0:
            return q, e, d, False
        top = d + e[i]
        new_q.append(top)
        ratio = q[i + 1] / top if top else 0.0
        new_e.append(e[i] * ratio)
        d = (d * ratio if top else q[i + 1]) - shift
    return [*new_q, d], new_e, d, d >= 0


def _bound(q: list[float], e: list[float]) -> float:
    """Smaller eigenvalue of the last two rows and columns: close to the smallest of all, and never below it."""
    low, high, cross = q[-1], q[-2] + e[-1], q[-1] * e[-1]
    half, middle = (high - low) / 2, (high + low) / 2
    root = math.hypot(half, math.sqrt(cross))
    return max((low * high - cross) / (middle + root), 0.0) if middle + root else 0.0


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of all singular values of a bidiagonal matrix, largest first."""
    found: list[float] = []
    parts = [((a**2).tolist(), (b**2).tolist(), 0.0)]
    while parts:
        q, e, taken = parts.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= NEGLIGIBLE * (taken + min(q[i], q[i + 1]))), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], taken))
                q, e = q[cut + 1 :], e[cut + 1 :]
                continue
            if q[0] < q[-1] / 2:  # small values leave at the end
                q, e = q[::-1], e[::-1]
            shift = _bound(q, e)
            for _ in range(4):
                new_q, new_e, last, fits = _transform(q, e, shift)
                if fits:
                    break
                # A remainder below 0 at the very end says how much the shift is too large.
                shift = shift + last if shift + last > shift / 4 else shift / 4
            else:
                shift = 0.0
                new_q, new_e, _, _ = _transform(q, e, shift)
            q, e, taken = new_q, new_e, taken + shift
        found.append(q[0] + taken)
    return np.sort(np.array(found))[::-1]


class _Twisted:
    """The Gram matrix of a bidiagonal one, minus ``value``, factorised from both ends to the row where they meet best."""

    def __init__(self, a: np.ndarray, b: np.ndarray, value: float):
        size, least = len(a), np.finfo(float).eps * value
        diagonal, step = a**2, b / np.where(a[:-1] == 0, least, a[:-1])

        def pivot(x: float) -> float:
            return x if abs(x) > least else least

        self.down, self.up = np.zeros(size), np.zeros(size)  # pivots from the top and from the bottom
        self.lower, self.upper = np.zeros(size - 1), np.zeros(size - 1)
        above, below = np.empty(size), np.empty(size)
        above[0], below[-1] = -value, diagonal[-1] - value
        for i in range(size - 1):
            self.down[i] = pivot(above[i] + diagonal[i])
            self.lower[i] = diagonal[i] * step[i] / self.down[i]
            above[i + 1] = self.lower[i] * step[i] * (self.down[i] - diagonal[i]) - value
        for i in range(size - 2, -1, -1):
            self.up[i + 1] = pivot(diagonal[i] * step[i] ** 2 + below[i + 1])
            ratio = diagonal[i] / self.up[i + 1]
            self.upper[i] = step[i] * ratio
            below[i] = (self.up[i + 1] - diagonal[i] * step[i] ** 2) * ratio - value
        middle = above + below + value
        self.twist = int(np.argmin(np.abs(middle)))
        self.pivot = pivot(middle[self.twist])

    def vector(self) -> np.ndarray:
        return self._spread(np.zeros(len(self.up)), 1.0)

    def _spread(self, y: np.ndarray, at_twist: float) -> np.ndarray:
        r = self.twist
        y[r] = at_twist
        for i in range(r - 1, -1, -1):
            y[i] -= self.lower[i] * y[i + 1]
        for i in range(r, len(y) - 1):
            y[i + 1] -= self.upper[i] * y[i]
        return y / np.linalg.norm(y)

    def solve(self, x: np.ndarray) -> np.ndarray:
        """Direction of the solution for the right-hand side ``x``."""
        r, w = self.twist, x.copy()
        for i in range(1, r + 1):
            w[i] -= self.lower[i - 1] * w[i - 1]
        for i in range(len(w) - 2, r - 1, -1):
            w[i] -= self.upper[i] * w[i + 1]
        at_twist = w[r] / self.pivot
        w[:r] /= self.down[:r]
        w[r + 1 :] /= self.up[r + 1 :]
        largest = max(np.abs(w).max(), abs(at_twist))
        return self._spread(w / largest, at_twist / largest)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues of ``matrix.T @ matrix``, at most ``count``, and their unit vectors as columns.

    Values that rounding alone can explain count as 0 and are left out.
    """
    a, b, right = bidiagonalise(matrix)
    values = squared_singular_values(a, b)
    values = values[values > values[0] * (len(values) * np.finfo(float).eps) ** 2][:count]
    vectors = np.zeros((len(a), len(values)))
    rng = np.random.default_rng(5)
    for k, value in enumerate(values):
        factors = _Twisted(a, b, value)
        near = vectors[:, :k][:, values[:k] - value <= CLOSE * values[0]]
        z = factors.vector()
        if near.shape[1]:  # values so close share a plane: pick directions in it that are at right angles
            z = rng.standard_normal(len(a))
            for _ in range(4):
                z = factors.solve(z / np.linalg.norm(z))
                z -= near @ (near.T @ z)
                z -= near @ (near.T @ z)
            z /= np.linalg.norm(z)
        vectors[:, k] = z
    return values, right @ vectors
