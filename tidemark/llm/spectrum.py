"""Leading eigenvalues and eigenvectors of a symmetric matrix by spectrum slicing.

The signs in the LDL' factors of a matrix less a shift tell how many of its
eigenvalues lie above the shift. Bisection by these counts puts each leading
eigenvalue in an interval of its own; Rayleigh quotient iteration then closes in
on it, and the interval certifies which one was found.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BALANCE = (1 + 17**0.5) / 8
"""How small a single pivot may be beside its column before two rows are taken at once."""
EPS = float(np.finfo(float).eps)


def _swap(a: np.ndarray, i: int, j: int) -> None:
    a[[i, j]] = a[[j, i]]
    a[:, [i, j]] = a[:, [j, i]]


def _pivot(a: np.ndarray) -> int:
    """Move a safe pivot of one or two rows to the front, and say how many."""
    column = np.abs(a[1:, 0])
    if not len(column) or abs(a[0, 0]) >= BALANCE * column.max():
        return 1
    far = 1 + int(column.argmax())
    other = np.abs(a[far])
    other[far] = 0
    if abs(a[0, 0]) * other.max() >= BALANCE * column.max() ** 2:
        return 1
    if abs(a[far, far]) >= BALANCE * other.max():
        _swap(a, 0, far)
        return 1
    _swap(a, 1, far)
    return 2


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are larger than ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size = _pivot(rest)
        block, side = rest[:size, :size], rest[size:, :size]
        if size == 2:
            above += 1  # such a block has one eigenvalue of each sign
        elif block[0, 0] > 0:
            above += 1
        elif block[0, 0] == 0:  # its column is zero too
            rest = rest[1:, 1:]
            continue
        rest = rest[size:, size:] - side @ np.linalg.solve(block, side.T)
    return above


def _close_in(matrix: np.ndarray, guess: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``guess``, at right angles to the vectors found so far."""
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value, best = guess, None
    for step in range(12):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(shifted + scale * EPS * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        image = matrix @ vector
        quotient = float(vector @ image)
        off = float(np.linalg.norm(image - quotient * vector))
        if best is not None and off >= best[0]:
            break
        best = off, quotient, vector
        value = quotient if step else guess  # two steps at the guess settle which eigenvalue is met
    return best[1], best[2]


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues, falling, with their unit eigenvectors as rows.

    Eigenvalues that rounding cannot tell from zero, or below it, are left out.
    Equal eigenvalues get vectors at right angles to each other.
    """
    scale = float(np.trace(matrix)) if len(matrix) else 0.0
    if not scale > 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    floor, top = scale * EPS * 16 * len(matrix), scale * (1 + EPS * 16 * len(matrix))
    counts = {floor: count_above(matrix, floor), top: 0}
    values, vectors = [], np.zeros((0, len(matrix)))
    for number in range(1, min(most, counts[floor]) + 1):
        while True:
            low = max(s for s, above in counts.items() if above >= number)
            high = min(s for s, above in counts.items() if above < number)
            middle = (low + high) / 2
            apart = high - low > 16 * EPS * scale
            if not apart or (counts[low] == number and counts[high] == number - 1):
                value, vector = _close_in(matrix, middle, vectors, scale)
                if not apart or low < value <= high:
                    break
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors
