"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration (FEAST).

The resolvent of the matrix, integrated around an interval of the real axis, is the projection onto the
eigenvectors whose values lie in it. A quadrature of a few complex shifted solves comes close to that
projection, so applying it to some vectors leaves little else in them; Rayleigh-Ritz then extracts
eigenpairs, and both are repeated until these are exact. How many eigenvalues the interval holds is known
beforehand from the inertia of the shifted matrix, so none can be missed.
"""

from __future__ import annotations

import numpy as np

#: Quadrature nodes on the upper half of the contour; the lower half is their mirror image.
NODES = 8
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = np.array(matrix, float)
    n = len(a)
    beside = np.zeros(max(n - 1, 0))
    for k in range(n - 1):
        mirror = a[k + 1:, k].copy()
        length = np.linalg.norm(mirror)
        beside[k] = -np.copysign(length, mirror[0])
        mirror[0] -= beside[k]
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            block = a[k + 1:, k + 1:]
            turned = 2 * (block @ mirror)
            turned -= (mirror @ turned) * mirror
            block -= np.outer(mirror, turned) + np.outer(turned, mirror)
    return np.diag(a).copy(), beside


def count_above(diagonal: np.ndarray, beside: np.ndarray, shift: float) -> int:
    """Eigenvalues above ``shift``: positive pivots of the shifted tridiagonal matrix (its inertia)."""
    above, pivot = 0, 1.0
    tiny = np.finfo(float).tiny / _EPS
    for d, b in zip(diagonal, np.append(0.0, beside)):
        pivot = d - shift - b * b / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def interval_of_largest(diagonal: np.ndarray, beside: np.ndarray, wanted: int) -> tuple[float, float, int]:
    """An interval that holds the ``wanted`` largest eigenvalues and few more, and how many it holds."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low, high = float((diagonal - reach).min()), float((diagonal + reach).max())
    margin = 1e-3 * (high - low) + 10 * _EPS * max(abs(low), abs(high))
    low, top = low - margin, high + margin
    high, held = top, len(diagonal)
    # Stop early where there is room between eigenvalues; equal ones can't be told apart.
    while held > wanted + 2 and high - low > 4 * _EPS * max(abs(low), abs(high)):
        middle = (low + high) / 2
        above = count_above(diagonal, beside, middle)
        if above >= wanted:
            low, held = middle, above
        else:
            high = middle
    return low, top, held


def largest_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit vectors as columns."""
    n = len(matrix)
    wanted = min(wanted, n)
    scale = float(np.abs(matrix).max(initial=0))
    if not wanted or not scale:
        return np.zeros(wanted), np.eye(n)[:, :wanted]
    a = matrix / scale
    low, top, held = interval_of_largest(*tridiagonal(a), wanted)
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    centre, radius = (low + top) / 2, (top - low) / 2
    turns = np.exp(0.5j * np.pi * (1 - nodes))
    shifted = [(centre + radius * t) * np.eye(n) - a for t in turns]
    random = np.random.default_rng(0)
    size = min(n, 2 * held + 4)
    basis = random.normal(size=(n, size))
    before = np.inf
    while True:
        projected = sum(w * (radius * t * np.linalg.solve(s, basis)).real
                        for w, t, s in zip(weights, turns, shifted)) / 2
        orthogonal, _ = np.linalg.qr(projected)
        values, small = np.linalg.eigh(orthogonal.T @ a @ orthogonal)
        basis = (orthogonal @ small)[:, ::-1]
        values = values[::-1]
        inside = int((values > low).sum())
        error = np.linalg.norm(a @ basis[:, :held] - basis[:, :held] * values[:held], axis=0).max()
        if inside == held and error <= 4 * n * _EPS:
            return values[:wanted] * scale, basis[:, :wanted]
        if error > before / 2:
            # No longer getting closer: as good as it gets, or the subspace is too small.
            if size == n or (inside == held and error <= 100 * n * _EPS):
                return values[:wanted] * scale, basis[:, :wanted]
            size, error = min(n, 2 * size), np.inf
            basis = np.column_stack([basis, random.normal(size=(n, size - basis.shape[1]))])
        before = error
