"""Leading eigenpairs of a symmetric matrix whose size is that of a vector, not of the data."""

from __future__ import annotations

import math

import numpy as np

EPSILON = float(np.finfo(np.float64).eps)
#: Eigenvalues closer than this share of the matrix's norm count as one cluster.
CLUSTER_GAP = 1e-3


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, off-diagonal, basis): ``basis.T @ matrix @ basis`` is tridiagonal, by Householder reflections."""
    a, basis = np.array(matrix, np.float64), np.eye(len(matrix))
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        length = np.linalg.norm(mirror)
        if length == 0:
            continue
        mirror[0] += math.copysign(length, mirror[0])
        mirror /= np.linalg.norm(mirror)
        a[k + 1:] -= 2 * np.outer(mirror, mirror @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ mirror, mirror)
        basis[:, k + 1:] -= 2 * np.outer(basis[:, k + 1:] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1).copy(), basis


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each ``x``: the negative pivots of its Sturm sequence."""
    least = np.finfo(np.float64).tiny * max(1.0, float(np.max(beside ** 2, initial=0)))
    pivot, below = diagonal[0] - x, np.zeros(len(x), np.int64)
    for k in range(len(diagonal)):
        if k:
            pivot = diagonal[k] - x - beside[k - 1] ** 2 / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def largest_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, all bisected at once down to neighbouring numbers."""
    reach = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    low = np.full(count, np.min(diagonal - reach))
    high = np.full(count, np.max(diagonal + reach))
    low, high = low - EPSILON * np.abs(low), high + EPSILON * np.abs(high)
    enough = len(diagonal) - np.arange(1, count + 1)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, beside, middle) <= enough
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def _solver(diagonal: np.ndarray, beside: np.ndarray, shift: float, least: float):
    """A function that solves (T - shift) x = b: elimination with row exchanges, zero pivots replaced by ``least``."""
    n = len(diagonal)
    main, upper, second = (diagonal - shift).tolist(), [*beside.tolist(), 0.0], [0.0] * n
    factors, swapped = [0.0] * n, [False] * n
    for k in range(n - 1):
        under = float(beside[k])
        if abs(under) > abs(main[k]):
            swapped[k] = True
            factors[k] = main[k] / under
            main[k], upper[k], second[k], main[k + 1], upper[k + 1] = (
                under, main[k + 1], upper[k + 1], upper[k] - factors[k] * main[k + 1], -factors[k] * upper[k + 1])
        else:
            main[k] = main[k] if abs(main[k]) > least else least
            factors[k] = under / main[k]
            main[k + 1] -= factors[k] * upper[k]
    main[-1] = main[-1] if abs(main[-1]) > least else least

    def solve(b: np.ndarray) -> np.ndarray:
        x = [*b.tolist(), 0.0, 0.0]
        for k in range(n - 1):
            if swapped[k]:
                x[k], x[k + 1] = x[k + 1], x[k]
            x[k + 1] -= factors[k] * x[k]
        for k in reversed(range(n)):
            x[k] = (x[k] - upper[k] * x[k + 1] - second[k] * x[k + 2]) / main[k]
        return np.array(x[:n])

    return solve


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    Each vector comes from inverse iteration and is kept orthogonal to those of the
    same cluster of eigenvalues, so repeated eigenvalues get independent vectors.
    """
    n = len(matrix)
    count = min(count, n)
    size = float(np.max(np.abs(matrix), initial=0))
    if size == 0 or count == 0:
        return np.zeros(count), np.eye(n)[:, :count]
    diagonal, beside, basis = tridiagonalise(matrix / size)
    values = largest_eigenvalues(diagonal, beside, count)
    norm = float(np.max(np.abs(diagonal) + np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))))
    random = np.random.default_rng(0)
    vectors, first, shift = np.zeros((n, count)), 0, math.inf
    for k in range(count):
        if k and values[k - 1] - values[k] > CLUSTER_GAP * norm:
            first = k
        # Equal eigenvalues get slightly different shifts, or their vectors would start alike.
        shift = min(values[k], shift - 4 * EPSILON * norm)
        solve, x = _solver(diagonal, beside, shift, EPSILON * norm), random.standard_normal(n)
        for _ in range(5):
            x = solve(x / np.linalg.norm(x))
            for _ in range(2):
                x -= vectors[:, first:k] @ (vectors[:, first:k].T @ x)
        vectors[:, k] = x / np.linalg.norm(x)
    return values * size, basis @ vectors
