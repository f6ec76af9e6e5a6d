"""Singular values and right singular vectors of a triangular matrix, accurate to working precision.

Householder reflections make the matrix bidiagonal. Quotient-difference steps with safe shifts (dqds) then find
all singular values to high relative accuracy, the small ones too. A vector follows from its value by a twisted
factorisation: eliminations from both ends that meet where the remainder is smallest.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(float).eps)
_TINY = float(np.finfo(float).tiny)
#: Stands for a pivot of zero, in a matrix whose largest entry is 1.
_PIVOT = 1e-60


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and orthogonal ``v`` with ``matrix = u @ b @ v.T`` for some orthogonal ``u``."""
    a = np.array(matrix, dtype=float)
    n = len(a)
    v = np.eye(n)
    for k in range(n):
        _reflect(a[k:, k:])
        if k < n - 2:
            _reflect(a[k:, k + 1 :].T, v[:, k + 1 :].T)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _reflect(a: np.ndarray, *others: np.ndarray) -> None:
    """Reflect the rows of ``a``, in place, so that its first column is zero but for its first entry."""
    w = a[:, 0].copy()
    size = np.linalg.norm(w)
    if size == 0 or not w[1:].any():
        return
    w[0] += np.copysign(size, w[0])
    w /= np.linalg.norm(w)
    for x in (a, *others):
        x -= 2 * np.outer(w, w @ x)


def squared_values(q: list[float], e: list[float]) -> list[float]:
    """Squared singular values, for squared entries of the diagonal (``q``) and of the upper diagonal (``e``)."""
    found, parts = [], [(list(q), list(e), 0.0)]
    while parts:
        q, e, shift = parts.pop()
        small = (10 * _EPS) ** 2
        cut = next((i for i in range(len(e)) if e[i] <= small * (shift + min(q[i], q[i + 1]))), None)
        if not e:
            found += [shift + x for x in q]
        elif cut is not None:
            parts += [(q[: cut + 1], e[:cut], shift), (q[cut + 1 :], e[cut + 1 :], shift)]
        else:
            bound = _lower_bound(q, e)
            while (stepped := _step(q, e, bound)) is None:
                bound = bound / 2 if bound > _TINY else 0.0
            parts.append((*stepped, shift + bound))
    return sorted(found, reverse=True)


def _lower_bound(q: list[float], e: list[float]) -> float:
    """A number below all squared singular values: one over the sum of their inverses."""
    d = q[0]
    inverses = 1 / max(d, _TINY)
    for x, off in zip(q[1:], e, strict=True):
        d *= x / max(d + off, _TINY)
        inverses += 1 / max(d, _TINY)
    return 1 / inverses


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One quotient-difference step, or none if the shift is above the smallest value."""
    d, new_q, new_e = q[0] - shift, [], []
    for x, off in zip(q[1:], e, strict=True):
        if d < 0:
            return None
        new_q.append(max(d + off, _TINY))
        ratio = x / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    return None if d < 0 and shift else (new_q + [max(d, 0.0)], new_e)


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float, known: list[np.ndarray]) -> np.ndarray:
    """The right singular vector of a squared singular value, orthogonal to the known ones."""
    n = len(diagonal)
    d, low = diagonal**2, upper / diagonal[:-1]
    nonzero = lambda x: x if abs(x) > _PIVOT else _PIVOT
    s, p, down, up = np.full(n, -value), np.full(n, d[-1] - value), np.zeros(n - 1), np.zeros(n - 1)
    for i in range(n - 1):
        down[i] = d[i] * low[i] / nonzero(s[i] + d[i])
        s[i + 1] = down[i] * low[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        p[i + 1] = nonzero(p[i + 1])
        ratio = d[i] / nonzero(d[i] * low[i] ** 2 + p[i + 1])
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    for twist in np.argsort(np.abs(s + p + value)):
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -up[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):  # equal values have a common space, so what others cover is taken out
            for other in known:
                z = z - (other @ z) * other
        if (size := np.linalg.norm(z)) > 0.1:
            return z / size
    raise ArithmeticError("no direction is left for a repeated singular value")


def right_vectors(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values, falling, and the right singular vectors of the first ``most`` as columns."""
    scale = np.abs(matrix).max(initial=0.0)
    if scale == 0:
        return np.zeros(len(matrix)), np.eye(len(matrix))[:, :most]
    diagonal, upper, v = bidiagonal(matrix / scale)
    least = _EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0)) / len(diagonal)
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    values = squared_values((diagonal**2).tolist(), (upper**2).tolist())
    found: list[np.ndarray] = []
    for value in values[:most]:
        found.append(_twisted(diagonal, upper, value, found))
    return np.array(values) * scale**2, v @ np.stack(found, axis=1)
