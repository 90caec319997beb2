"""Levenshtein distance and edit distance threshold checks for pairs of strings."""

from bisect import bisect_left
from collections.abc import Callable
from functools import reduce
from itertools import chain, pairwise, starmap

import numpy as np

from macrolake.llm.subsequences import make_lcs_upper_bound_fn

_ANCHOR_LENGTH = 8
_STRIDE = 64
# With fewer or longer texts, bit-packing saves less time than the cheap bounds do.
_MIN_PACKED_TEXTS = 4
_MAX_PACKED_LENGTH = 2048
_LANE_BITS = 64
_PAIRS_PER_BATCH = 2048
# Below both thresholds, vectorising is not worth the per-character NumPy overhead.
MIN_BULK_PAIRS = 24
_MIN_BULK_CHARS = 1 << 15
_CHARS_PER_BATCH = 1 << 22
_LANES_PER_BATCH = 4096
_MAX_MASKS = 1 << 21
# Unrelated texts need about two edits per three characters.
_CHARS_PER_EDIT = 1.75
# Unrelated texts have about half of their characters in common.
_CHARS_PER_UNMATCHED = 2.1
# Prefix, suffix and full-text slices for a given trim length, in comparison order.
_SLICE_BUILDERS = (
    lambda trim: slice(-trim),
    lambda trim: slice(trim, None),
    lambda trim: slice(None),
)


def within_edits(first: str, second: str, limit: int) -> bool:
    """Check if the Levenshtein distance is at most `limit`. Cheap bounds resolve most pairs."""
    if abs(len(first) - len(second)) > limit:
        return False
    trim = _trim_length(max(len(first), len(second)), limit)
    return greedy_alignment_cost(first, second, limit) <= limit or all(
        edit_distance(first[make_slice(trim)], second[make_slice(trim)]) <= limit
        for make_slice in _SLICE_BUILDERS
    )


def each_within_edits(
    text: str, candidates: list[str], limits: np.ndarray
) -> np.ndarray:
    """Evaluate `within_edits` for one text against many candidates, each with its own limit."""
    if len(candidates) >= _MIN_PACKED_TEXTS and len(text) <= _MAX_PACKED_LENGTH:
        return edit_distances(text, candidates) <= limits
    return np.array(
        [within_edits(text, *args) for args in zip(candidates, limits.tolist())], bool
    )


def make_edit_matcher(
    texts: list[str],
) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
    """Build a batched `within_edits` that takes two arrays of text indices and one of limits.

    An LCS bound on the prefixes rejects most unrelated pairs, and greedy alignment accepts most
    related ones. The exact distance is computed only when these bounds are inconclusive.
    """
    lengths = np.fromiter(map(len, texts), np.int64)
    lcs_upper_bound = make_lcs_upper_bound_fn(texts)

    def match_pairs(
        left: np.ndarray, right: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        max_lengths = np.maximum(lengths[left], lengths[right])
        is_match = np.zeros(len(left), bool)

        def get_pairs(rows: np.ndarray) -> list[tuple[str, str]]:
            return [
                (texts[a], texts[b])
                for a, b in zip(left[rows].tolist(), right[rows].tolist())
            ]

        def filter_by_lcs(rows: np.ndarray, trims: np.ndarray | int) -> np.ndarray:
            min_edits = (
                max_lengths[rows]
                - trims
                - lcs_upper_bound(left[rows], right[rows], trims)
            )
            return rows[min_edits <= limits[rows]]

        is_candidate = np.abs(lengths[left] - lengths[right]) <= limits
        if (
            long_rows := np.flatnonzero(
                is_candidate & (max_lengths > _MAX_PACKED_LENGTH)
            )
        ).size:
            is_match[long_rows] = pairs_within_edits(
                get_pairs(long_rows), limits[long_rows]
            )
        rows = np.flatnonzero(is_candidate & (max_lengths <= _MAX_PACKED_LENGTH))
        prefix_lengths = np.int64(_CHARS_PER_UNMATCHED * limits[rows]) + _ANCHOR_LENGTH
        rows = filter_by_lcs(rows, np.maximum(max_lengths[rows] - prefix_lengths, 0))
        candidates = zip(get_pairs(rows), limits[rows].tolist())
        is_match[rows] = [
            greedy_alignment_cost(*pair, limit) <= limit for pair, limit in candidates
        ]
        rows = filter_by_lcs(rows[~is_match[rows]], 0)
        unresolved_pairs = list(starmap(_strip_common_affixes, get_pairs(rows)))
        is_match[rows] = bulk_distances(unresolved_pairs) <= limits[rows]
        return is_match

    return match_pairs


def pairs_within_edits(pairs: list[tuple[str, str]], limits: np.ndarray) -> np.ndarray:
    """Evaluate `within_edits` for many pairs, each with its own limit."""
    max_lengths = _longer_lengths(pairs)
    order = np.argsort(max_lengths)
    is_match = np.zeros(len(pairs), bool)
    batch_ids = np.cumsum(max_lengths[order]) // _CHARS_PER_BATCH
    for rows in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        is_match[rows] = _group_within_edits(
            [pairs[row] for row in rows.tolist()], limits[rows]
        )
    return is_match


def _group_within_edits(pairs: list[tuple[str, str]], limits: np.ndarray) -> np.ndarray:
    """Check a batch of pairs, running the cheapest tests first and a full comparison last.

    Greedy alignment is linear in the text length, while edit distance is quadratic, so only short
    pairs have their prefixes compared before alignment.
    """
    is_long = _longer_lengths(pairs) > _MAX_PACKED_LENGTH

    def filter_by_distance(
        rows: np.ndarray, make_slice: Callable[[int], slice]
    ) -> np.ndarray:
        candidates = [pairs[row] for row in rows.tolist()]
        spans = map(
            make_slice, _trim_length(_longer_lengths(candidates), limits[rows]).tolist()
        )
        sliced_pairs = [
            (first[span], second[span])
            for (first, second), span in zip(candidates, spans)
        ]
        return rows[bulk_distances(sliced_pairs) <= limits[rows]]

    rows = np.append(
        filter_by_distance(np.flatnonzero(~is_long), _SLICE_BUILDERS[0]),
        np.flatnonzero(is_long),
    )
    is_match = np.zeros(len(pairs), bool)
    for row, limit in zip(rows.tolist(), limits[rows].tolist()):
        pairs[row] = pair = _strip_common_affixes(*pairs[row])
        is_match[row] = (
            max(map(len, pair)) <= limit or greedy_alignment_cost(*pair, limit) <= limit
        )
    is_match[reduce(filter_by_distance, _SLICE_BUILDERS, rows[~is_match[rows]])] = True
    return is_match


def _longer_lengths(pairs: list[tuple[str, str]]) -> np.ndarray:
    return (
        np.fromiter(map(len, chain.from_iterable(pairs)), np.int64)
        .reshape(-1, 2)
        .max(axis=1)
    )


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    sizes = range(1, min(len(first), len(second)) + 1)
    prefix_len = bisect_left(
        sizes, True, key=lambda size: first[:size] != second[:size]
    )
    suffix_len = bisect_left(
        sizes,
        True,
        hi=len(sizes) - prefix_len,
        key=lambda size: first[-size:] != second[-size:],
    )
    return (
        first[prefix_len : len(first) - suffix_len],
        second[prefix_len : len(second) - suffix_len],
    )


def _trim_length(max_length: np.ndarray | int, limit: np.ndarray | int) -> np.ndarray:
    """Return how many characters to trim from two texts to get their prefixes or suffixes.

    Trimming the same number of characters from both texts never increases their distance, so a
    partial comparison rejects most unrelated pairs and only the rest are compared in full.
    """
    return np.maximum(max_length - np.int64(_CHARS_PER_EDIT * limit), 1)


def greedy_alignment_cost(first: str, second: str, limit: float = np.inf) -> int:
    """Return an upper bound on the edit distance by greedily matching words from left to right.

    Text between matches counts as replaced. After a mismatch, the texts realign at a nearby anchor:
    a word plus enough following text to rule out a chance match. Once the cost exceeds `limit`,
    all remaining text counts as replaced.
    """
    first, second = first + " ", second + " "
    max_drift = abs(len(first) - len(second)) + 4 * _ANCHOR_LENGTH
    cost = unmatched = first_pos = second_pos = 0
    first_len = len(first)
    first_bytes = first.encode("utf-32-le")
    second_bytes = second.encode("utf-32-le")
    while first_pos < first_len:
        if not unmatched:
            prefix_len = _common_prefix_length(
                first_bytes, first_pos, second_bytes, second_pos
            )
            if end := first.rfind(" ", first_pos, first_pos + prefix_len) + 1:
                first_pos, second_pos = end, second_pos + end - first_pos
        if first_pos == first_len or cost + unmatched > limit:
            break
        word_len = first.find(" ", first_pos) + 1 - first_pos
        anchor = first[
            first_pos : first_pos
            + (word_len if word_len > _ANCHOR_LENGTH else _ANCHOR_LENGTH)
        ]
        match_pos = second.find(
            anchor, second_pos, second_pos + unmatched + len(anchor) + max_drift
        )
        if match_pos < 0:
            unmatched += word_len
        else:
            cost += max(unmatched, match_pos - second_pos)
            unmatched, second_pos = 0, match_pos + word_len
        first_pos += word_len
    return cost + max(unmatched + first_len - first_pos, len(second) - second_pos)


def _common_prefix_length(
    first: bytes, first_pos: int, second: bytes, second_pos: int
) -> int:
    """Count the leading characters two UTF-32 texts share, starting at the given positions."""
    first_pos = 4 * first_pos
    second_pos = 4 * second_pos
    max_bytes = min(len(first) - first_pos, len(second) - second_pos)
    for start in range(0, max_bytes, 4 * _STRIDE):
        end = min(start + 4 * _STRIDE, max_bytes)
        first_chunk = first[first_pos + start : first_pos + end]
        second_chunk = second[second_pos + start : second_pos + end]
        if first_chunk != second_chunk:
            diff_bits = int.from_bytes(first_chunk) ^ int.from_bytes(second_chunk)
            return (8 * end - diff_bits.bit_length()) // 32
    return max_bytes // 4


def edit_distance(first: str, second: str) -> int:
    """Compute the Levenshtein distance with Myers' bit-vector algorithm (1999) on Python ints."""
    char_masks: dict[str, int] = {}
    for position, character in enumerate(first):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    valid_mask = (1 << len(first)) - 1
    # Bit vectors over the current column of the distance matrix: vp/vn mark vertical deltas of
    # +1/-1, hp/hn mark horizontal deltas of +1/-1, and d0 marks diagonal deltas of zero.
    vp, vn = valid_mask, 0
    for character in second:
        matches = char_masks.get(character, 0) | vn
        d0 = (((matches & vp) + vp) ^ vp) | matches
        hp = (vn | ~(d0 | vp)) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | ~(d0 | hp)) & valid_mask
        vn = hp & d0 & valid_mask
    return len(second) + vp.bit_count() - vn.bit_count()


def edit_distances(text: str, candidates: list[str]) -> np.ndarray:
    """Compute the `edit_distance` from `text` to each candidate.

    Candidates are packed into one integer, separated by guard bits that stop carry propagation.
    """

    def pack_bits(bits: np.ndarray) -> int:
        return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")

    def count_set_bits(bits: int) -> np.ndarray:
        data = np.frombuffer(
            bits.to_bytes(len(char_codes) // 8 + 1, "little"), np.uint8
        )
        return np.add.reduceat(
            np.unpackbits(data, bitorder="little"), ends - sizes, dtype=np.int32
        )

    char_codes = code_points(" ".join(candidates) + " ")
    sizes = np.fromiter(map(len, candidates), np.int64) + 1
    ends = np.cumsum(sizes)
    is_guard = np.zeros(len(char_codes), bool)
    is_guard[ends - 1] = True
    valid_mask = pack_bits(~is_guard)
    start_bits = pack_bits(is_guard) << 1 | 1
    char_masks = {
        character: pack_bits(char_codes == ord(character)) & valid_mask
        for character in set(text)
    }
    vp, vn = valid_mask, 0
    for character in text:
        matches = char_masks[character] | vn
        d0 = (((matches & vp) + vp) ^ vp) | matches
        hp = (vn | (valid_mask ^ (d0 | vp))) << 1 | start_bits
        hn = (vp & d0) << 1
        vp = (hn | (valid_mask ^ (d0 | hp))) & valid_mask
        vn = hp & d0 & valid_mask
    return len(text) + count_set_bits(vp) - count_set_bits(vn)


def make_pair_distance_fn(
    texts: list[str],
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a vectorised `edit_distance` for short texts that takes two arrays of text indices.

    Each pair uses one 64-bit lane, so a few array operations advance all pairs by one character.
    """
    lengths = np.fromiter(map(len, texts), np.int64)
    max_length = lengths.max(initial=0)
    if max_length > _LANE_BITS:
        return np.vectorize(
            lambda a, b: edit_distance(texts[a], texts[b]), otypes=[np.int64]
        )
    alphabet, char_ids = np.unique(code_points("".join(texts)), return_inverse=True)
    padded = np.zeros((len(texts), _LANE_BITS), np.min_scalar_type(len(alphabet)))
    is_valid = np.arange(_LANE_BITS) < lengths[:, None]
    padded[is_valid] = char_ids
    valid_masks = np.packbits(is_valid, bitorder="little").view("<u8")
    batch_size = min(_PAIRS_PER_BATCH, _MAX_MASKS // (len(alphabet) + 1))

    def compute_batch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        unique_left, inverse = np.unique(left, return_inverse=True)
        rows, bits = np.nonzero(is_valid[unique_left])
        masks = np.zeros(len(unique_left) * len(alphabet), np.uint64)
        np.add.at(
            masks,
            rows * len(alphabet) + padded[unique_left[rows], bits],
            1 << bits.view(np.uint64),
        )
        step_masks = masks.take(padded[right].T[:max_length] + inverse * len(alphabet))
        columns = np.zeros((max_length + 1, 2, len(left)), np.uint64)
        columns[0, 0] = valid_mask = valid_masks[left]
        for step in range(max_length):
            vp, vn = columns[step]
            matches = step_masks[step] | vn
            d0 = (((matches & vp) + vp) ^ vp) | matches
            hp = (vn | ~(d0 | vp)) << 1 | 1
            columns[step + 1] = (vp & d0) << 1 | ~(d0 | hp), hp & d0
        final_columns = columns[lengths[right], :, np.arange(len(left))]
        vp, vn = np.bitwise_count(final_columns.T & valid_mask)
        return lengths[right] + vp - vn

    def compute_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        splits = range(batch_size, len(left), batch_size)
        return np.concatenate(
            list(map(compute_batch, np.split(left, splits), np.split(right, splits)))
        )

    return compute_distances


def bulk_distances(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Compute `edit_distance` for many pairs of any length, batching pairs of similar length."""
    unique_pairs = sorted(set(pairs), key=lambda pair: len(pair[1]))
    lane_counts = (
        np.array([len(first) for first, _ in unique_pairs], np.int64) // _LANE_BITS + 1
    )
    splits = np.flatnonzero(np.diff(np.cumsum(lane_counts) // _LANES_PER_BATCH)) + 1
    distances: dict[tuple[str, str], int] = {}
    for start, end in pairwise([0, *splits, len(unique_pairs)]):
        batch = unique_pairs[start:end]
        distances.update(zip(batch, _blocked_myers_distances(batch).tolist()))
    return np.fromiter(map(distances.get, pairs), np.int64)


def _blocked_myers_distances(pairs: list[tuple[str, str]]) -> np.ndarray:
    """Run Myers' blocked algorithm, with one lane per 64 characters of each pair's first text.

    Each lane lags the previous one by a character because it needs that lane's carry bits. Finished
    lanes are dropped from the front, so pass the shortest second texts first for best performance.
    """
    if (
        len(pairs) < MIN_BULK_PAIRS
        and sum(len(first) for first, _ in pairs) < _MIN_BULK_CHARS
    ):
        return np.array([edit_distance(*pair) for pair in pairs], np.int64)
    first_lens, second_lens = (
        np.fromiter(map(len, side), np.int64) for side in zip(*pairs)
    )
    char_codes = code_points("".join(map("".join, zip(*pairs))))
    lane_counts = first_lens // _LANE_BITS + 1
    # Character ids start at 1, reserving 0 for padding that matches nothing.
    char_ids = np.cumsum(np.bincount(char_codes) > 0)[char_codes]
    alphabet_size = char_ids.max(initial=0) + 1
    lanes = np.arange(lane_counts.sum())
    if alphabet_size * len(lanes) > _MAX_MASKS:
        if len(pairs) == 1:
            return np.array([edit_distance(*pairs[0])])
        halves = pairs[: len(pairs) // 2], pairs[len(pairs) // 2 :]
        return np.concatenate(list(map(_blocked_myers_distances, halves)))
    first_chars, second_chars = np.split(char_ids, [first_lens.sum()])
    start_lanes = np.cumsum(lane_counts) - lane_counts
    block_indices = lanes - np.repeat(start_lanes, lane_counts)

    bits = np.arange(len(first_chars)) + np.repeat(
        start_lanes * _LANE_BITS - first_lens.cumsum() + first_lens, first_lens
    )
    masks = np.zeros(len(lanes) * alphabet_size, np.uint64)
    position_masks = 1 << (bits & (_LANE_BITS - 1)).view(np.uint64)
    np.add.at(masks, bits // _LANE_BITS * alphabet_size + first_chars, position_masks)
    valid_masks = np.bitwise_or.reduce(masks.reshape(-1, alphabet_size), axis=1)
    padded = np.zeros(len(second_chars) + len(lanes), np.int64)
    padded[
        np.arange(len(second_chars)) + np.repeat(start_lanes + lane_counts, second_lens)
    ] = second_chars
    starts = (
        np.repeat(np.cumsum(second_lens + lane_counts) - second_lens, lane_counts)
        - block_indices
    )
    step_counts = np.repeat(second_lens, lane_counts) + block_indices
    completion_order = np.argsort(step_counts)
    done_counts = np.cumsum(np.bincount(step_counts)).tolist()
    active_starts = np.searchsorted(
        np.maximum.accumulate(step_counts), range(len(done_counts)), "right"
    )

    ones = ~np.zeros_like(valid_masks)
    zeros = np.zeros_like(valid_masks)
    final_vp, final_vn = ones.copy(), zeros.copy()
    state = np.stack([ones, zeros, zeros, zeros, block_indices == 0, block_indices > 0])
    offsets = np.stack([starts, lanes * alphabet_size])
    msb_shift = np.uint64(_LANE_BITS - 1)
    prev_active_start = None
    for step, (active_start, (done_start, done_end)) in enumerate(
        zip(active_starts.tolist(), pairwise(done_counts))
    ):
        if active_start != prev_active_start:
            prev_active_start, (text_offsets, mask_offsets) = (
                active_start,
                offsets[:, active_start:],
            )
            vp, vn, hp_carry, hn_carry, is_first_block, has_prev_block = state[
                :, active_start:
            ]
        matches = masks.take(
            padded[step:].take(text_offsets, mode="clip") + mask_offsets, mode="clip"
        )
        hn_carry &= has_prev_block
        matches |= vn
        matches |= hn_carry
        d0 = matches & vp
        d0 += vp
        d0 ^= vp
        d0 |= matches
        hn = vp & d0
        vp |= d0
        hp = ~vp
        hp |= vn
        hp_shifted = hp + hp
        hp_shifted |= hp_carry
        hp_shifted |= is_first_block
        np.bitwise_and(hp_shifted, d0, out=vn)
        d0 |= hp_shifted
        np.invert(d0, out=vp)
        vp |= hn_carry
        vp |= hn + hn
        np.right_shift(hp[:-1], msb_shift, out=hp_carry[1:])
        np.right_shift(hn[:-1], msb_shift, out=hn_carry[1:])
        if done_end > done_start:
            done_lanes = completion_order[done_start:done_end]
            final_vp[done_lanes], final_vn[done_lanes] = state[:2, done_lanes]
    vp, vn = np.bitwise_count([final_vp & valid_masks, final_vn & valid_masks]).astype(
        np.int64
    )
    return second_lens + np.add.reduceat(vp - vn, start_lanes)


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
