"""Compute an upper bound on the longest common subsequence (LCS) length of two texts.

Each character of the longer text outside the LCS costs an edit, so the bound prunes unrelated pairs
in fewer array operations than computing their edit distance.
"""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from macrolake.llm.batches import positions_within_groups, run_starts

# Characters are compared by their low bits only; collisions can only overestimate the LCS.
_LETTER_BITS = 5
_BLANK = 1 << _LETTER_BITS
_WINDOW = 64
# The highest bit of each lane is reserved for the carry.
_LANE_CHARS = _WINDOW - 1
_LANES_PER_BATCH = 4096


def make_lcs_upper_bound_fn(texts: list[str]) -> Callable[..., np.ndarray]:
    """Return a function that computes an upper bound on the LCS length for pairs of `texts`.

    It takes two arrays of indices into `texts` and the suffix length to trim from both texts.
    """
    lengths = np.fromiter(map(len, texts), np.int64)
    starts = np.cumsum(lengths) - lengths + _WINDOW
    low_bytes = b"".join(text.encode("utf-32-le")[::4] for text in texts)
    letters = np.pad(np.frombuffer(low_bytes, np.uint8) & (_BLANK - 1), _WINDOW)
    windows = sliding_window_view(letters, _WINDOW)

    def compute_bounds(
        left: np.ndarray, right: np.ndarray, trim_lengths: np.ndarray | int
    ) -> np.ndarray:
        left_lengths, right_lengths = (
            np.maximum(lengths[side] - trim_lengths, 0) for side in (left, right)
        )
        segments = np.stack([starts[left], left_lengths, starts[right], right_lengths])
        order = np.argsort(right_lengths)
        bounds = np.zeros(len(right_lengths), np.int64)
        batch_ids = np.cumsum(_lane_counts(left_lengths[order])) // _LANES_PER_BATCH
        for pair_indices in np.split(order, run_starts(batch_ids))[1:]:
            bounds[pair_indices] = _blocked_lcs_lengths(
                windows, *segments[:, pair_indices]
            )
        return bounds

    return compute_bounds


def _lane_counts(lengths: np.ndarray) -> np.ndarray:
    return np.maximum(-(-lengths // _LANE_CHARS), 1)


def _blocked_lcs_lengths(
    windows: np.ndarray,
    left_starts: np.ndarray,
    left_lengths: np.ndarray,
    right_starts: np.ndarray,
    right_lengths: np.ndarray,
) -> np.ndarray:
    """Compute LCS lengths in 64-bit lanes with the Crochemore et al. (2001) bit-vector algorithm.

    Each lane lags the previous one by a character because it needs that lane's carry. Positions
    outside the right text are padded with blanks, which leave the state unchanged.
    """
    lane_counts = _lane_counts(left_lengths)
    lane_indices = positions_within_groups(lane_counts)
    right_lengths = np.repeat(right_lengths, lane_counts)
    lane_sizes = np.minimum(
        np.repeat(left_lengths, lane_counts) - _LANE_CHARS * lane_indices, _LANE_CHARS
    )
    masks = _letter_masks(
        windows[np.repeat(left_starts, lane_counts) + _LANE_CHARS * lane_indices],
        lane_sizes,
    )
    starts = np.repeat(right_starts, lane_counts) - lane_indices
    ends = right_lengths + lane_indices
    prefix_padding = np.tri(_WINDOW + 1, _WINDOW, -1, np.uint8) * np.uint8(_BLANK)
    suffix_padding = prefix_padding ^ np.uint8(_BLANK)

    ones = np.full(len(lane_indices), (1 << _LANE_CHARS) - 1, np.uint64)
    # The last lane of a pair must not propagate its carry.
    shifts = np.where(np.roll(lane_indices, -1) > 0, _LANE_CHARS, _WINDOW).astype(
        np.uint64
    )
    state = np.stack([ones, ones, shifts])
    carries = np.zeros(len(lane_indices) + 1, np.uint64)
    for step in range(0, ends.max(), _WINDOW):
        first_active = np.argmax(ends > step)
        letters = windows[np.clip(starts[first_active:] + step, 0, len(windows) - 1)]
        np.maximum(
            letters,
            suffix_padding.take(ends[first_active:] - step, 0, mode="clip"),
            out=letters,
        )
        if step < lane_indices.max():
            padding = prefix_padding.take(
                lane_indices[first_active:] - step, 0, mode="clip"
            )
            np.maximum(letters, padding, out=letters)
        unmatched, active_ones, active_shifts = state[:, first_active:]
        offsets = np.arange(first_active, len(lane_indices)) * (_BLANK + 1)
        carry_in = carries[first_active:-1]
        carry_out = carries[first_active + 1 :]
        for column in letters.T[: ends.max() - step].copy():
            matches = masks.take(column + offsets, mode="clip")
            matches &= unmatched
            sums = unmatched + matches
            sums += carry_in
            np.right_shift(sums, active_shifts, out=carry_out)
            carry_in[0] = 0
            unmatched ^= matches
            unmatched |= sums
            unmatched &= active_ones
    match_counts = _LANE_CHARS - np.bitwise_count(state[0]).astype(np.int64)
    return np.add.reduceat(match_counts, np.cumsum(lane_counts) - lane_counts)


def _letter_masks(letters: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build position bitmasks over each row's first `sizes` characters, by row and then letter."""
    masks = np.zeros((_BLANK + 1, len(letters)), np.uint64)
    masks[0] = (1 << sizes.astype(np.uint64)) - 1
    for bit_value in (1 << bit for bit in range(_LETTER_BITS)):
        has_bit = np.packbits(letters & bit_value, bitorder="little").view("<u8")
        np.bitwise_and(masks[:bit_value], has_bit, out=masks[bit_value : 2 * bit_value])
        masks[:bit_value] &= ~has_bit
    return masks.T.ravel()
