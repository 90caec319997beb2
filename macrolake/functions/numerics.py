"""Two numerical routines that SQL cannot express. Both run on executors, on bounded arrays."""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_pickle_by_value(__name__)


def solve_banded(
    diagonal: np.ndarray,
    subdiagonal_1: np.ndarray,
    subdiagonal_2: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a symmetric positive definite banded system in linear time by LDL' factorisation.

    `subdiagonal_1[i]` and `subdiagonal_2[i]` are one and two columns left of `diagonal[i]`.
    """
    eliminated_rows = []
    pivot_1 = pivot_2 = math.inf
    factor_1 = reduced_1 = reduced_2 = 0.0
    for diag, subdiag_1, subdiag_2, rhs_value in zip(
        diagonal.tolist(), subdiagonal_1.tolist(), subdiagonal_2.tolist(), rhs.tolist()
    ):
        coupling = subdiag_1 - subdiag_2 * factor_1
        factor_1 = coupling / pivot_1
        factor_2 = subdiag_2 / pivot_2
        pivot_1, pivot_2 = diag - factor_1 * coupling - factor_2 * subdiag_2, pivot_1
        reduced_1, reduced_2 = (
            rhs_value - factor_1 * reduced_1 - factor_2 * reduced_2,
            reduced_1,
        )
        eliminated_rows.append((reduced_1 / pivot_1, factor_1, factor_2))

    solution = []
    correction_1 = correction_2 = 0.0
    for scaled_rhs, factor_1, factor_2 in reversed(eliminated_rows):
        value = scaled_rhs - correction_1
        correction_1 = correction_2 + factor_1 * value
        correction_2 = factor_2 * value
        solution.append(value)
    return np.array(solution[::-1])


class ClipResult(NamedTuple):
    """Count, sum and sum of squares of the sample's integers within [`floor`, `ceiling`]."""

    count: int
    total: int
    squares: int
    floor: int
    ceiling: int
    steps: int
    is_settled: bool


def clip_tails(
    count: int,
    total: int,
    sum_squares: int,
    lower_tail: Sequence[tuple[int, int]],
    upper_tail: Sequence[tuple[int, int]],
    n_sigma: int,
) -> ClipResult:
    """Iteratively drop values beyond `n_sigma` sample standard deviations, in exact arithmetic.

    `lower_tail` and `upper_tail` hold (value, frequency) pairs, most extreme first. If either
    is exhausted, `is_settled` is false and only the result's bounds and step count are valid.
    """
    lower_bound = lower_tail[0][0]
    upper_bound = upper_tail[0][0]
    steps = 0
    low = list(reversed(lower_tail))
    high = list(reversed(upper_tail))
    while low and high:
        scaled_variance = count * sum_squares - total * total
        scaled_margin = math.isqrt(
            n_sigma**2 * count * scaled_variance // max(count - 1, 1)
        )
        lower_bound = max(lower_bound, -((scaled_margin - total) // count))
        upper_bound = min(upper_bound, (total + scaled_margin) // count)
        outliers = []
        while low and low[-1][0] < lower_bound:
            outliers.append(low.pop())
        while high and high[-1][0] > upper_bound:
            outliers.append(high.pop())
        if not outliers:
            break
        steps += 1
        for value, frequency in outliers:
            count -= frequency
            total -= frequency * value
            sum_squares -= frequency * value**2
    return ClipResult(
        count, total, sum_squares, lower_bound, upper_bound, steps, bool(low and high)
    )
