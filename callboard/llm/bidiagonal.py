"""Singular values and right singular vectors of a small square matrix, to high relative accuracy."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def right_singular_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All singular values from the largest down, and a matrix with their right vectors as columns.

    Householder reflections make the matrix bidiagonal, dqds finds the singular values of that, and
    twisted factorisations their vectors. Each has a single vector where the values differ; equal
    ones get some orthogonal set.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    diagonal, above, basis = bidiagonalise(matrix / scale)
    values, vectors = np.zeros(size), np.zeros((size, size))
    # Where an off-diagonal entry vanishes, the parts on both sides have vectors of their own.
    norm = np.abs(diagonal).max(initial=0.0) + np.abs(above).max(initial=0.0)
    cuts = [0, *(np.flatnonzero(np.abs(above) <= EPS * norm) + 1), size]
    for low, high in zip(cuts[:-1], cuts[1:], strict=True):
        # A zero on the diagonal has no factorisation; this is far below the accuracy of the rest.
        a = np.where(np.abs(diagonal[low:high]) < EPS**2 * norm, EPS**2 * norm, diagonal[low:high])
        b = above[low : high - 1]
        squares = dqds(a**2, b**2)
        values[low:high] = np.sqrt(squares)
        vectors[low:high, low:high] = orthogonal(squares, np.array([twisted(a, b, s) for s in squares]).T, a, b)
    order = np.argsort(-values, kind="stable")
    return values[order] * scale, basis @ vectors[:, order]


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper side diagonal of U' M V, and V."""
    work, basis = matrix.copy(), np.eye(len(matrix))
    for k in range(len(work)):
        mirror = reflector(work[k:, k])
        work[k:, k:] -= np.outer(mirror, 2 * (mirror @ work[k:, k:]))
        if k + 1 < len(work):
            mirror = reflector(work[k, k + 1 :])
            work[k:, k + 1 :] -= np.outer(2 * (work[k:, k + 1 :] @ mirror), mirror)
            basis[:, k + 1 :] -= np.outer(2 * (basis[:, k + 1 :] @ mirror), mirror)
    return np.diag(work).copy(), np.diag(work, 1).copy(), basis


def reflector(vector: np.ndarray) -> np.ndarray:
    """The unit vector whose mirror leaves only the first entry of ``vector``; zero if that is so already."""
    mirror = vector.copy()
    mirror[0] += np.copysign(np.linalg.norm(vector), vector[0])
    length = np.linalg.norm(mirror)
    return mirror / length if np.any(vector[1:]) else np.zeros(len(vector))


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Squared singular values of a bidiagonal matrix from its squared entries, by shifted differential qd steps.

    A step that would turn an entry negative used too large a shift and is made again with a smaller one.
    """
    q, e, total, found = q.tolist(), e.tolist(), 0.0, []
    while q:
        if len(q) == 1 or e[-1] <= EPS**2 * (total + q[-1]):
            found.append(total + q.pop())
            e = e[: len(q) - 1] if q else []
            continue
        if q[0] < q[-1]:
            q.reverse()
            e.reverse()
        shift = smaller_eigenvalue(q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1])
        step = qd_step(q, e, shift)
        while step is None:
            shift = shift / 4 if shift > EPS * (total + q[-1]) else 0.0
            step = qd_step(q, e, shift)
        q, e = step
        total += shift
    return np.array(found)


def smaller_eigenvalue(a: float, d: float, square: float) -> float:
    """Of the symmetric 2 x 2 matrix with diagonal a, d and this squared entry beside it, 0 at least."""
    half = (a + d) / 2
    return max((a * d - square) / (half + np.hypot((a - d) / 2, square**0.5)), 0.0) if half > 0 else 0.0


def qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One step, or None if the shift is larger than the smallest value."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return None
        pivot = d + off
        ratio = q[i + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(off * ratio)
        d = d * ratio - shift if pivot else q[i + 1] - shift
    return (new_q + [d], new_e) if d >= 0 else None


def twisted(a: np.ndarray, b: np.ndarray, square: float) -> np.ndarray:
    """The unit vector of B'B for an eigenvalue, B having diagonal ``a`` and ``b`` above it.

    B'B less the eigenvalue is factored from the top and from the bottom. Both meet where the
    remaining pivot is smallest, and from there the vector follows by multiplications alone.
    """
    size, tiny = len(a), np.finfo(float).tiny
    d, ratio = a**2, b / a[:-1]
    down, up = np.zeros(size), np.zeros(size)
    lower, upper = np.zeros(size - 1), np.zeros(size - 1)
    down[0], up[-1] = -square, d[-1] - square
    for i in range(size - 1):
        lower[i] = d[i] * ratio[i] / (down[i] + d[i] or tiny)
        down[i + 1] = lower[i] * ratio[i] * down[i] - square
    for i in range(size - 2, -1, -1):
        share = d[i] / (d[i] * ratio[i] ** 2 + up[i + 1] or tiny)
        upper[i] = ratio[i] * share
        up[i] = up[i + 1] * share - square
    middle = int(np.argmin(np.abs(down + up + square)))
    vector = np.zeros(size)
    vector[middle] = 1.0
    for i in range(middle - 1, -1, -1):
        vector[i] = -lower[i] * vector[i + 1]
    for i in range(middle, size - 1):
        vector[i + 1] = -upper[i] * vector[i]
    return vector / np.linalg.norm(vector)


def orthogonal(squares: np.ndarray, vectors: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The vectors, those of almost equal eigenvalues replaced by orthogonal ones of the same space."""
    order = np.argsort(squares)
    gaps = np.diff(squares[order]) > 1e-3 * squares[order][1:]
    for group in np.split(order, np.flatnonzero(gaps) + 1):
        if len(group) > 1:
            others = np.delete(vectors, group, axis=1)
            for number, column in enumerate(group):
                known = np.column_stack([others, vectors[:, group[:number]]]) if number else others
                vectors[:, column] = clear_of(vectors[:, column], known)
    return vectors


def clear_of(vector: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The unit part of ``vector`` at right angles to the ``known`` ones, or another such if none is left."""
    for start in [vector, *np.eye(len(vector))]:
        left = start - known @ (known.T @ start)
        if np.linalg.norm(left) > 1e-6:
            left -= known @ (known.T @ left)
            return left / np.linalg.norm(left)
    return vector
