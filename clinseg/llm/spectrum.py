"""Leading eigenpairs of a symmetric matrix by spectrum slicing."""

from __future__ import annotations

import numpy as np

#: Bunch and Parlett's bound: a diagonal pivot has to be this large beside the largest other entry.
_PIVOT = (1 + 17**0.5) / 8
_EPS = np.finfo(float).eps


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    By Sylvester's law of inertia these are the positive pivots of an LDLᵀ factorisation of ``matrix - shift``.  Pivots
    are single entries, or blocks of two rows where the diagonal is small; such a block has one positive eigenvalue.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        i = int(diagonal.argmax())
        others = np.abs(np.triu(rest, 1))
        row, column = np.unravel_index(int(others.argmax()), others.shape)
        if diagonal[i] == 0 and others[row, column] == 0:
            break  # all that is left equals the shift
        if diagonal[i] >= _PIVOT * others[row, column]:
            pivots = [i]
            positive += bool(rest[i, i] > 0)
        else:
            pivots = [int(row), int(column)]
            positive += 1
        keep = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(keep, pivots)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return positive


def _towards_eigenvector(matrix: np.ndarray, value: float, found: np.ndarray, steps: int) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``value``, at right angles to the columns of ``found``."""

    def clean(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - found @ (found.T @ x)
        return x / np.linalg.norm(x)

    nudge = 16 * _EPS * float(np.abs(matrix).sum(axis=1).max())
    vector = clean(np.random.default_rng(len(matrix)).standard_normal(len(matrix)))
    best = (np.inf, value, vector)
    for step in range(steps):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            solved = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            solved = np.linalg.solve(shifted + nudge * np.eye(len(matrix)), vector)
        vector = clean(solved)
        quotient = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if residual >= best[0] and step > 2:
            break
        best = min(best, (residual, quotient, vector), key=lambda x: x[0])
        value = quotient if step else value  # the first step stays in the slice
    return best[1], best[2]


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues that are above zero, falling, and their unit eigenvectors as columns.

    Counts of the eigenvalues above a shift halve an interval until it holds the next eigenvalue alone, or until it is as
    narrow as rounding allows, as for equal eigenvalues.  Rayleigh quotient iteration starts there.  Its result is taken only
    if the counts just above and below it agree with its number; else the interval is halved further.
    """
    matrix = (matrix + matrix.T) / 2
    size = len(matrix)
    top = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    rounding = 8 * size * _EPS * top
    values: list[float] = []
    vectors = np.zeros((size, 0))
    while len(values) < min(most, size) and top > 0:
        number = len(values) + 1
        low, high = 0.0, (values[-1] if values else top) + 2 * rounding
        above_low, above_high = count_above(matrix, rounding), 0
        if above_low < number:
            break
        while True:
            alone = above_low == number and above_high == number - 1
            narrow = high - low <= rounding
            if narrow or (alone and high - low <= 0.05 * high):
                value, vector = _towards_eigenvector(matrix, (low + high) / 2, vectors, steps=12)
                certain = count_above(matrix, value - rounding) >= number > count_above(matrix, value + rounding)
                if certain or narrow:
                    break
            middle = (low + high) / 2
            count = count_above(matrix, middle)
            if count >= number:
                low, above_low = middle, count
            else:
                high, above_high = middle, count
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors
