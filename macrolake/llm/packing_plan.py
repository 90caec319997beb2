"""Bin-packing plans built from a length histogram using linear grouping.

This is the scheme of Fernandez de la Vega and Lueker (1981), with configurations chosen by column
generation (Gilmore and Gomory, 1961). Sequences with the same layout form one batch, so runtime
and plan size depend on the capacity and the number of groups, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from operator import attrgetter
from typing import NamedTuple, Self

import numpy as np

# Column generation stops at this relative gap to the lower bound, or after this many searches.
_TOLERANCE = 1e-4
_MAX_SEARCHES = 400


class Batch(NamedTuple):
    """A group of `count` sequences, each with the same chunk `lengths` and `free` unused tokens."""

    count: int
    free: int
    lengths: tuple[int, ...] = ()

    def add(self, count: int, length: int, repeats: int = 1) -> Self:
        """Return a batch of `count` sequences, each extended by `repeats` chunks of `length`."""
        return type(self)(
            count, self.free - length * repeats, self.lengths + (length,) * repeats
        )


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_length: int
) -> list[Batch]:
    """Build a plan from a {length: count} histogram, packing chunks up to `small_length` last."""
    large = {
        length: n for length, n in histogram.items() if small_length < length < capacity
    }
    pools = group_lengths(large, groups)
    sizes = np.array(list(pools), int)
    demand = np.array([sum(n for _, n in pool) for pool in pools.values()], float)

    batches = []
    for configuration, count in choose_configurations(sizes, demand, capacity):
        filled = [Batch(count, capacity)]
        for size in np.repeat(sizes, configuration):
            filled = [
                split
                for batch in filled
                for split in _assign_actual_lengths(batch, pools[size])
            ]
        batches += [batch for batch in filled if batch.lengths]

    remaining = Counter(
        {length: n for length, n in histogram.items() if length not in large}
    )
    for pool in pools.values():
        for length, count in pool:
            remaining[length] += count
    return best_fit(batches, remaining, capacity)


def group_lengths(
    histogram: Mapping[int, int], groups: int
) -> dict[int, deque[tuple[int, int]]]:
    """Split chunks, longest first, into equal-count groups, rounding up to each group's maximum.

    Returns a mapping from each rounded size to its original (length, count) pairs.
    """
    group_size = -(-sum(histogram.values()) // groups)
    pools: dict[int, deque[tuple[int, int]]] = {}
    free_slots = 0
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            if not free_slots:
                pool = pools.setdefault(length, deque())
                free_slots = group_size
            n_assigned = min(count, free_slots)
            pool.append((length, n_assigned))
            count = count - n_assigned
            free_slots = free_slots - n_assigned
    return pools


def choose_configurations(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return sequence configurations (chunks per size) and their usage counts, rounded down.

    Uses the simplex method to minimise the number of sequences. Every iterate is feasible.
    """
    if not len(sizes):
        return []
    basis = np.diag(capacity // sizes).astype(float)
    # Update the inverse incrementally: LAPACK's threaded factorisation can hang alongside Spark.
    inverse = np.diag(1 / basis.diagonal())
    # Perturb the demands so the simplex method does not stall on degenerate pivots.
    usage = inverse @ (
        demand * (1 + 1e-6 * np.random.default_rng(0).random(len(sizes)))
    )
    lower_bound = sizes @ demand / capacity
    for _ in range(_MAX_SEARCHES):
        prices = inverse.sum(axis=0)
        columns = _best_configurations(sizes, prices, capacity)
        lower_bound = max(lower_bound, usage.sum() / (columns @ prices).max())
        if usage.sum() <= (1 + _TOLERANCE) * lower_bound:
            break
        for _ in range(len(sizes) // 8 + 1):
            values = columns @ prices
            if values.max() <= 1 + _TOLERANCE / 2:
                break
            column = columns[values.argmax()]
            direction = inverse[:, column > 0] @ column[column > 0]
            candidates = np.flatnonzero(direction > 1e-7)
            leaving = candidates[np.argmin(usage[candidates] / direction[candidates])]
            step = usage[leaving] / direction[leaving]
            row = inverse[leaving] / direction[leaving]
            usage -= step * direction
            inverse -= np.outer(direction, row)
            prices -= (direction.sum() - 1) * row
            usage[leaving], inverse[leaving], basis[:, leaving] = step, row, column
    usage = inverse @ demand
    usage += inverse @ (demand - basis @ usage)
    counts = np.floor(usage + 1e-6)
    return [(column.astype(int), int(n)) for column, n in zip(basis.T, counts) if n > 0]


def _best_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value configuration containing each size."""
    value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for index in np.flatnonzero(prices > 0):
        size, price = sizes[index], prices[index]
        while size <= capacity:
            new_value = value[:-size] + price
            is_better = new_value > value[size:] + 1e-12
            value[size:][is_better], last_item[size:][is_better] = (
                new_value[is_better],
                index,
            )
            size, price = 2 * size, 2 * price
    columns = np.eye(len(sizes))
    free_space = capacity - sizes
    while (active_rows := np.flatnonzero(last_item[free_space] >= 0)).size:
        items = last_item[free_space[active_rows]]
        columns[active_rows, items] += 1
        free_space[active_rows] -= sizes[items]
    return columns


def _assign_actual_lengths(batch: Batch, pool: deque[tuple[int, int]]) -> list[Batch]:
    """Move one chunk from `pool` into each sequence, splitting the batch by actual chunk length."""
    splits, remaining = [], batch.count
    while remaining and pool:
        length, count = pool.popleft()
        if count > remaining:
            pool.appendleft((length, count - remaining))
        splits.append(batch.add(min(count, remaining), length))
        remaining -= splits[-1].count
    return [*splits, batch._replace(count=remaining)] if remaining else splits


def best_fit(
    batches: list[Batch], histogram: Mapping[int, int], capacity: int
) -> list[Batch]:
    """Pack chunks using best-fit decreasing, opening new sequences when none has enough space."""
    by_free_space = attrgetter("free")
    batches = sorted(batches, key=by_free_space)
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect_left(batches, length, key=by_free_space)
            is_new = index == len(batches)
            batch = Batch(count, capacity) if is_new else batches.pop(index)
            repeats = min(batch.free // length, count)
            n_sequences = min(batch.count, count // repeats)
            insort(batches, batch.add(n_sequences, length, repeats), key=by_free_space)
            if n_sequences < batch.count and not is_new:
                insort(
                    batches,
                    batch._replace(count=batch.count - n_sequences),
                    key=by_free_space,
                )
            count -= n_sequences * repeats
    return batches
