"""Singular values and right singular vectors of a small matrix: bidiagonal form, qd transforms, twisted factorisations."""

from __future__ import annotations

import math

import numpy as np

EPS = float(np.finfo(float).eps)
#: Singular values whose squares lie within this share of each other have their vectors made orthogonal to each other.
CLOSE = 1e-3


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of U'rW for orthogonal U and W, and W, by Householder reflections."""
    a, n = np.array(r, float), r.shape[1]
    w = np.eye(n)

    def mirror(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection takes x to a multiple of the first axis; zero if x is one already."""
        v, size = x.copy(), np.linalg.norm(x)
        if not np.any(x[1:]):
            return np.zeros_like(x)
        v[0] += math.copysign(size, x[0])
        return v / np.linalg.norm(v)

    for k in range(n):
        v = mirror(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = mirror(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            w[:, k + 1:] -= 2 * np.outer(w[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def shifted(q: list[float], e: list[float], s: float) -> tuple[list[float], list[float]] | None:
    """One dqds transform: the same squares less ``s``; None if s exceeds the smallest."""
    d, new_q, new_e = q[0] - s, [], []
    for i, x in enumerate(e):
        if d < 0:
            return None
        t = q[i + 1] / (d + x)
        new_q.append(d + x)
        new_e.append(x * t)
        d = d * t - s
    return None if d < 0 else ([*new_q, d], new_e)


def lower_bound(q: list[float], e: list[float]) -> float:
    """At most the smallest square: one over the trace of the inverse, found without any subtraction."""
    d, total = q[0], 0.0
    for i, x in enumerate(q):
        d = d * x / (d + e[i - 1]) if i else x
        if d <= 0:
            return 0.0
        total += 1 / d
    return 1 / total


def squares(q: list[float], e: list[float]) -> list[float]:
    """Squared singular values, largest first, of a bidiagonal matrix given by the squares of its two diagonals.

    Uses dqds, so each value has a small error relative to itself, however small it is.
    """
    found, blocks = [], [(list(q), list(e), 0.0)]
    while blocks:
        q, e, shift = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in range(len(e) - 1, -1, -1) if e[i] <= EPS * EPS * (shift + q[i + 1])), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], shift))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            if q[0] * 1.5 < q[-1]:  # small values leave at the end
                q, e = q[::-1], e[::-1]
            s = lower_bound(q, e)
            while (new := shifted(q, e, s)) is None:  # rounding only
                s = s / 2 if s > 1e-300 else 0.0
            (q, e), shift = new, shift + s
        found.append(q[0] + shift)
    return sorted(found, reverse=True)


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors, as columns, of a bidiagonal matrix with diagonals a and b.

    ``values`` are squared singular values, largest first. A twisted
    factorisation of B'B - value joins one from the top and one from the
    bottom at a row; where its pivot there is smallest, it gives the vector.
    Vectors of close values are made orthogonal; if one falls within the
    others' span, the next best row is tried.
    """
    q, e, ab, n, m = a * a, b * b, a[:-1] * b, len(a), len(values)
    tiny = np.finfo(float).tiny

    def safe(x: np.ndarray) -> np.ndarray:
        return np.where(np.abs(x) < tiny, tiny, x)

    top, down, up = np.empty((n, m)), np.empty((n - 1, m)), np.empty((n - 1, m))
    top[0] = -values
    for k in range(n - 1):
        pivot = safe(q[k] + top[k])
        down[k] = ab[k] / pivot
        top[k + 1] = e[k] * top[k] / pivot - values
    bottom = np.empty((n, m))
    bottom[n - 1] = q[n - 1] - values
    for k in range(n - 2, -1, -1):
        below = safe(bottom[k + 1])
        pivot = safe(e[k] + below)
        up[k] = ab[k] / pivot
        bottom[k] = below / pivot * q[k] - values
    pivots = np.abs(top + bottom + values)
    rows, enough = np.argsort(pivots, axis=0, kind="stable"), 8 * n * EPS * (q.max(initial=0) + e.max(initial=0))

    out = np.zeros((n, m))
    for j in range(m):
        first = int(np.argmax(values <= values[j] * (1 + CLOSE) + tiny))
        others, best = out[:, first:j], -1.0
        for r in rows[:, j].tolist():
            z = np.zeros(n)
            z[r] = 1
            for k in range(r - 1, -1, -1):
                z[k] = -down[k, j] * z[k + 1]
            for k in range(r, n - 1):
                z[k + 1] = -up[k, j] * z[k]
            length = np.linalg.norm(z)
            if best >= 0 and pivots[r, j] > enough * length:  # not a singular vector
                continue
            z /= length
            for _ in range(2):
                z -= others @ (others.T @ z)
            size = np.linalg.norm(z)
            if size > best:
                best, out[:, j] = size, z / size if size else z
            if size > 0.5:
                break
    return out


def singular(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of a square matrix, largest first, and the right singular vectors of the positive ones.

    Values within rounding of zero have no vector.
    """
    # Scaled, so that very large and very small entries can be squared.
    scale = float(np.abs(r).max(initial=0)) or 1.0
    a, b, w = bidiagonal(r / scale)
    b[np.abs(b) <= EPS * np.abs(a).max(initial=0)] = 0
    values = np.array(squares((a * a).tolist(), (b * b).tolist()))
    positive = values[values > (len(values) * EPS) ** 2 * values.max(initial=0)]
    return np.sqrt(values) * scale, w @ right_vectors(a, b, positive) if len(positive) else np.zeros((len(a), 0))
