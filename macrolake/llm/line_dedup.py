"""Remove exact and near-duplicate lines across a corpus.

Similar lines have some substring in common, so candidates are lines that share an n-gram (a seed).
SimHash (Charikar, 2002) over character n-grams filters out lines that share a seed by chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce
from itertools import pairwise, starmap
from math import log

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.batches import (
    Batches,
    binary_rows,
    binary_runs,
    byte_matrix,
    coalesce_batches,
    map_batches,
    positions_within_groups,
    run_starts,
    slice_by_text_size,
    rebatch_by_key,
)
from macrolake.llm.corpus import (
    filter_by_ids,
    annotate,
    bind,
    evaluate_once,
    select_texts,
)
from macrolake.llm.edit_distance import (
    MIN_BULK_PAIRS,
    code_points,
    each_within_edits,
    make_edit_matcher,
    make_pair_distance_fn,
)
from macrolake.llm.hashing import fold, hash_folded_words, mix64
from macrolake.llm.linking import (
    Comparison,
    connected_components,
    narrow_buckets,
    star_edges,
)
from macrolake.llm.workspace import Workspace, materialize_result

_FINGERPRINT_BYTES = 32
_FINGERPRINTS_PER_BLOCK = 1024
_SHORT_LINES_PER_BLOCK = 1024
# Each line in a skewed bucket is replicated once for each of the other blocks.
_LINES_PER_BLOCK = 512
_LINE_BYTES_PER_BLOCK = 16 << 20
_EVEN_BITS = np.uint64(0x5555555555555555)
_EVEN_BIT_PAIRS = np.uint64(0x3333333333333333)
_EVEN_NIBBLES = np.uint64(0x0F0F0F0F0F0F0F0F)
_NGRAM_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_NGRAMS_PER_BATCH = 1 << 15
# Maximum size ratio between lines fingerprinted in the same batch.
_SIZE_RATIO = 1.125
_SEED_BITS = 44
_SEED_SHARDS = 3
_SEED_BYTES_PER_BATCH = 8 << 20
_SEEDS_PER_ROW = 64
# Use several chunks per partition to balance partition sizes.
_CHUNKS_PER_PARTITION = 16
# Lengths are binned into log-scale grades. Similar lines are at most this many grades apart.
_MAX_GRADE_DISTANCE = 16
_GRADE_BITS = 16
_MAX_INTACT_CHARS = 8
_LINE_CACHE_SIZE = 1 << 18
# Sketches are mostly hashes, so dictionary encoding and compression only add overhead.
_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}
# Longer lines retain longer unedited substrings, and longer seeds produce fewer false positives.
_LONG_LINE_CHARS = 100


@dataclass(frozen=True)
class LineSettings:
    """Settings for line deduplication.

    Candidate lines are linked if 1 - edit distance / longer length is at least `similarity`.

    Similar lines of up to `exact_chars` characters are always candidates, wherever they differ,
    at a cost quadratic in their number. Longer lines are candidates if they share one of their
    `seeds` lowest-hash n-grams and at most `max_differing_share` of their fingerprint bits differ.
    This almost always catches changed, inserted and deleted words, but can miss a line with a
    typo in nearly every word.
    """

    similarity: float = 0.8
    exact_chars: int = 40
    seeds: int = 32
    max_differing_share: float = 0.375

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or min(self.exact_chars, self.seeds) < 1:
            raise ValueError(
                f"The similarity must be in (0, 1] and sizes positive: {self}"
            )

    def allowed_edits(self, longer_length: np.ndarray | int) -> np.ndarray | int:
        """Return the maximum edit distance between similar lines, given the longer one's length."""
        numerator, denominator = self._edit_rate
        return longer_length * numerator // denominator

    @property
    def intact_chars(self) -> int:
        """Length of the substring that similar lines are guaranteed to share.

        Lines are treated as circular, with a space joining the end to the start. By the
        pigeonhole principle, k edits leave all but k characters intact, in at most k runs.
        """
        numerator, denominator = self._edit_rate
        return (
            min(denominator // numerator, _MAX_INTACT_CHARS)
            if numerator
            else _MAX_INTACT_CHARS
        )

    @cached_property
    def _edit_rate(self) -> tuple[int, int]:
        return (
            1 - Fraction(self.similarity).limit_denominator(10**9)
        ).as_integer_ratio()


def remove_duplicate_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Keep the first occurrence, by id and then position, in each connected component of lines.

    Returns `docs` with the deduplicated `text`, the original `n_lines`, and `removed_lines`
    (zero-based). Comparison ignores case, ASCII punctuation and repeated spaces; lines that are
    blank after normalisation are always kept. A null text stays null and has no lines, and a text
    with all its lines removed becomes empty. Duplicate rows each get their document's result.

    Exact duplicates are collapsed by a 64-bit hash, and the distinct lines are bucketed by shared
    seed. Short lines are compared directly within each bucket. Longer lines are compared by
    fingerprint first, and only those with a match have their text fetched to check edit distance.
    """
    return annotate(
        docs,
        _find_duplicates(select_texts(docs), settings),
        lambda duplicates: {
            "text": _remaining_text(duplicates),
            "n_lines": F.coalesce(F.array_size(F.split("text", "\n")), F.lit(0)),
            "removed_lines": F.coalesce(
                duplicates["lines"], F.array().cast("array<int>")
            ),
        },
    )


def drop_duplicate_lines(
    docs: DataFrame, settings: LineSettings = LineSettings()
) -> DataFrame:
    """Deduplicate like `remove_duplicate_lines`, but add no columns and drop null or blank texts."""
    duplicates = _find_duplicates(select_texts(docs), settings)
    cleaned = annotate(
        docs,
        duplicates,
        lambda result: {"text": evaluate_once(_remaining_text(result))},
    )
    return cleaned.filter(F.col("text").rlike(r"\S"))


def simhash(token_hashes: np.ndarray, counts: np.ndarray, n_bytes: int) -> np.ndarray:
    """Compute an `n_bytes` fingerprint per line by bitwise majority of its distinct token hashes.

    `token_hashes` holds the concatenated hashes of all lines, and `counts` the number per line (at
    least one). Lines of similar size are batched into a matrix, each padded with its first hash.
    """
    fingerprints = np.empty((len(counts), n_bytes), np.uint8)
    order = np.argsort(counts)
    starts = np.cumsum(counts) - counts
    sizes = -(-counts // 15) * 15
    high_bits = np.pad(
        (token_hashes >> 32).astype(np.uint32), (0, sizes.max(initial=0))
    )
    batch_ids = (
        np.log(sizes[order]) // log(_SIZE_RATIO)
        + np.cumsum(sizes[order]) // _NGRAMS_PER_BATCH
    )
    for rows in np.split(order, run_starts(batch_ids))[1:]:
        hash_matrix = sliding_window_view(high_bits, sizes[rows[-1]])[starts[rows]]
        is_padding = np.arange(hash_matrix.shape[1]) >= counts[rows, None]
        np.copyto(hash_matrix, high_bits[starts[rows], None], where=is_padding)
        hash_matrix.sort(axis=1)
        fingerprints[rows] = _majority_bits(hash_matrix, n_bytes)
    return fingerprints


def _majority_bits(hash_matrix: np.ndarray, n_bytes: int) -> np.ndarray:
    """Compute the `simhash` of sorted rows whose length is a multiple of 15.

    Counters are packed into 64-bit integers and widened before they overflow: two bits hold the
    sum over 3 hashes, four bits over a group of 15, and a byte over 17 groups.
    """
    n_rows, n_cols = hash_matrix.shape
    is_new = np.ones(hash_matrix.shape, bool)
    np.not_equal(hash_matrix[:, 1:], hash_matrix[:, :-1], out=is_new[:, 1:])
    hashes, vote_mask = (
        matrix.reshape(-1, 15).T.astype(np.uint64, "C")
        for matrix in (hash_matrix, is_new)
    )
    vote_mask *= _EVEN_BITS
    starts = np.add.outer(
        np.arange(n_rows) * (n_cols // 15), np.arange(0, n_cols // 15, 17)
    ).ravel()

    packed = np.empty((len(starts), 8, n_bytes // 8), np.uint64)
    for lane in range(n_bytes // 8):
        hashes = mix64(hashes)
        hash_bits = _widen_counters(hashes, 1, vote_mask).reshape(2, 3, 5, -1)
        triple_sums = hash_bits[:, 0] + hash_bits[:, 1]
        triple_sums += hash_bits[:, 2]
        group_sums = _widen_counters(triple_sums, 2, _EVEN_BIT_PAIRS).sum(axis=2)
        byte_counters = _widen_counters(group_sums, 4, _EVEN_NIBBLES).reshape(8, -1)
        packed[:, :, lane] = np.add.reduceat(byte_counters, starts, axis=1).T
    count_type = np.min_scalar_type(n_cols)
    votes = (
        packed.view(np.uint8)
        .reshape(n_rows, -1, 8, n_bytes)
        .sum(axis=1, dtype=count_type)
    )
    is_set = (
        votes > is_new.view(np.uint8).sum(axis=1, dtype=count_type)[:, None, None] // 2
    )
    return sum(is_set.view(np.uint64)[:, bit] << bit for bit in range(8)).view(np.uint8)


def _widen_counters(
    counters: np.ndarray, bit_width: int, even_mask: np.ndarray
) -> np.ndarray:
    """Split packed counters into even and odd positions, doubling each counter's `bit_width`."""
    widened = np.empty((2, *counters.shape), np.uint64)
    np.bitwise_and(counters, even_mask, out=widened[0])
    np.right_shift(counters, bit_width, out=widened[1])
    widened[1] &= even_mask
    return widened


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorts `values` in place."""
    values.sort()
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return values[is_new]


def _find_duplicates(texts: DataFrame, settings: LineSettings) -> DataFrame:
    with Workspace(texts.sparkSession) as workspace:
        with Workspace(texts.sparkSession) as sketch_workspace:
            sketches = sketch_workspace.keep(
                _sketch_lines(texts, settings), **_UNCOMPRESSED_WRITE_OPTIONS
            )
            lines = workspace.keep(sketches.select("doc_id", "line", "node"))
            distinct_lines = workspace.keep(_distinct_lines(sketches))
            buckets = _seed_buckets(sketches, settings, workspace)
        candidates = _find_candidates(buckets, distinct_lines, settings)
        long_line_edges = _verify_candidates(
            candidates.join(distinct_lines, "node"), texts, settings, workspace
        )
        edges = long_line_edges.unionByName(
            _link_short_lines(distinct_lines, settings, workspace)
        )
        groups = connected_components(edges, workspace)
        return materialize_result(
            _later_occurrences(lines, distinct_lines, groups, workspace)
        )


def _distinct_lines(sketches: DataFrame) -> DataFrame:
    """Return one row per node with a non-null sketch, `first` occurrence and number of `copies`."""
    return sketches.groupBy("node").agg(
        *(F.max(name).alias(name) for name in ("length", "fingerprint", "short_text")),
        F.min(F.struct("doc_id", "line")).alias("first"),
        F.count("*").alias("copies"),
    )


def _non_blank_lines(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Return the document id, line number, hash and normalised text of each non-blank line."""
    texts = batch["text"].to_pylist()
    line_counts = np.array([text.count("\n") + 1 for text in texts])
    lines = _normalised_lines(texts)
    word_hashes, word_counts = hash_folded_words(b"\n".join(lines))
    has_words = word_counts > 0
    word_counts = word_counts[word_counts > 0]
    positional_hashes = mix64(
        mix64(word_hashes) + positions_within_groups(word_counts).view(np.uint64)
    )
    return (
        np.repeat(batch["doc_id"].to_numpy(), line_counts)[has_words],
        positions_within_groups(line_counts)[has_words],
        np.add.reduceat(positional_hashes, np.cumsum(word_counts) - word_counts).view(
            np.int64
        ),
        list(map(bytes.decode, filter(None, lines))),
    )


def _normalised_lines(texts: list[str]) -> list[bytes]:
    """Return the lines of all texts in order, normalised by `fold` and with spaces collapsed."""
    data = np.frombuffer(b"\n".join(map(fold, texts)), np.uint8)
    keep_mask = data != ord(" ")
    keep_mask[1:] |= data[:-1] > ord(" ")
    return list(map(bytes.rstrip, data[keep_mask].tobytes().split(b"\n")))


def _circular_ngram_hashes(
    lines: list[str], ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and their count per line. Each line wraps around through a space."""
    counts = np.fromiter(map(len, lines), np.int64) + 1
    unrolled = [
        f"{line} {(line if len(line) >= ngram_size else (line + ' ') * ngram_size)[:ngram_size]}"
        for line in lines
    ]
    char_codes = code_points("".join(unrolled) + " " * (ngram_size - 1)).astype(
        np.uint64
    )
    char_codes *= _NGRAM_HASH_BASE
    hashes = _rolling_hashes(char_codes, ngram_size)
    is_valid = np.ones(len(hashes), bool)
    is_valid[np.cumsum(counts + ngram_size)[:, None] - np.arange(1, ngram_size + 1)] = (
        False
    )
    return mix64(hashes[is_valid]), counts


def _rolling_hashes(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window by combining prefix and suffix hashes."""
    if window_size == 1:
        return values
    suffix_size = 1 if window_size % 2 else window_size // 2
    prefix_hashes = _rolling_hashes(values, window_size - suffix_size)
    hashes = prefix_hashes[:-suffix_size] * np.uint64(
        pow(int(_NGRAM_HASH_BASE), suffix_size, 1 << 64)
    )
    hashes += (values if window_size % 2 else prefix_hashes)[
        window_size - suffix_size :
    ]
    return hashes


def _sketch_lines(texts: DataFrame, settings: LineSettings) -> DataFrame:
    """Compute each line's fingerprint and sampled seeds, with one seed column per shard.

    Each task caches the line hashes it has seen and omits the fingerprint and seeds on a cache hit.
    """

    def sketch_batches(batches: Batches):
        seen: set[int] = set()
        for batch in slice_by_text_size(batches):
            *keys, nodes, lines = _non_blank_lines(batch)
            short_texts = [
                line if len(line) <= settings.exact_chars else None for line in lines
            ]
            unseen = {
                node: row for row, node in enumerate(nodes.tolist()) if node not in seen
            }
            seen.update(unseen)
            selected_rows = sorted(unseen.values())
            fingerprints = _fingerprint_column(lines, selected_rows, settings)
            seeds = _seed_shard_columns(lines, selected_rows, settings)
            yield *keys, nodes, list(map(len, lines)), fingerprints, short_texts, *seeds
            if len(seen) > _LINE_CACHE_SIZE:
                seen.clear()

    ddl = "doc_id long, line int, node long, length long, fingerprint binary, short_text string"
    shard_fields = (f"seeds_{shard} array<long>" for shard in range(_SEED_SHARDS))
    return map_batches(texts, sketch_batches, ", ".join([ddl, *shard_fields]))


def _cache_sized_slices(lines: list[str]) -> Iterator[slice]:
    """Return slices of `lines` whose n-grams fit in the CPU cache."""
    ends = np.cumsum(np.fromiter(map(len, lines), np.int64))
    return starmap(
        slice, pairwise([*run_starts(ends // _NGRAMS_PER_BATCH), len(lines)])
    )


def _fingerprints(lines: list[str], settings: LineSettings) -> np.ndarray:
    if not lines:
        return np.empty((0, _FINGERPRINT_BYTES), np.uint8)
    ngram_batches = [
        _circular_ngram_hashes(lines[span], settings.intact_chars)
        for span in _cache_sized_slices(lines)
    ]
    return simhash(*map(np.concatenate, zip(*ngram_batches)), _FINGERPRINT_BYTES)


def _fingerprint_column(
    lines: list[str], selected_rows: list[int], settings: LineSettings
) -> pa.Array:
    """Return a column with fingerprints for `selected_rows` and nulls for all other lines."""
    fingerprints = binary_rows(
        _fingerprints([lines[row] for row in selected_rows], settings)
    )
    indices = np.full(len(lines), -1)
    indices[selected_rows] = np.arange(len(selected_rows))
    return fingerprints.take(pa.array(indices, mask=indices < 0))


def _seed_shard_columns(
    lines: list[str], selected_rows: list[int], settings: LineSettings
) -> Iterator[pa.Array]:
    """Yield a list column per shard: sampled seeds for `selected_rows`, empty for other lines."""
    selected_lines = [lines[row] for row in selected_rows]
    seed_batches = [np.empty((2, 0), np.int64)]
    for span in _cache_sized_slices(selected_lines):
        for rows, seeds in line_seeds(selected_lines[span], settings, sampled=True):
            seed_batches.append(np.stack([np.array(selected_rows[span])[rows], seeds]))
    rows, seeds = np.hstack(seed_batches)
    shard_ids = seeds % _SEED_SHARDS
    for shard in range(_SEED_SHARDS):
        indices = np.flatnonzero(shard_ids == shard)
        indices = indices[np.argsort(rows[indices], kind="stable")]
        offsets = np.searchsorted(rows[indices], np.arange(len(lines) + 1))
        yield pa.ListArray.from_arrays(offsets, seeds[indices])


def line_seeds(
    lines: list[str], settings: LineSettings, *, sampled: bool = False
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and seeds for normalised lines, one n-gram size at a time.

    Seeds are all n-grams of short lines or, if `sampled`, the sample used to bucket longer lines.
    The longer line of a pair determines the n-gram size, so a line also gets seeds of the sizes
    used by longer lines it could match.
    """
    lengths = np.fromiter(map(len, lines), np.int64)
    exact_chars = settings.exact_chars
    intact_chars = settings.intact_chars
    long_threshold = max(exact_chars, _LONG_LINE_CHARS)
    sampled_tiers = (
        (exact_chars + 1, long_threshold, 2 * intact_chars + 2, settings.seeds),
        (long_threshold + 1, np.inf, 3 * intact_chars + 1, settings.seeds),
    )
    for min_len, max_len, ngram_size, max_seeds in (
        sampled_tiers if sampled else [(1, exact_chars, intact_chars, exact_chars + 1)]
    ):
        in_range = (lengths >= min_len - settings.allowed_edits(min_len)) & (
            lengths <= max_len
        )
        selected_rows = np.flatnonzero(in_range & (min_len <= max_len))
        # The line index and seed are packed into one integer so that a single sort orders both.
        batch_size = 1 << (63 - _SEED_BITS)
        for rows in (
            selected_rows[start : start + batch_size]
            for start in range(0, len(selected_rows), batch_size)
        ):
            hashes, counts = _circular_ngram_hashes(
                [lines[row] for row in rows], ngram_size
            )
            seed_counts, seeds = _lowest_seeds(
                (hashes >> (64 - _SEED_BITS)).view(np.int64), counts, max_seeds
            )
            yield np.repeat(rows, seed_counts), seeds


def _lowest_seeds(
    seeds: np.ndarray, counts: np.ndarray, max_seeds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select up to `max_seeds` lowest distinct seeds per line. Return their counts and values.

    Only seeds below a threshold are sorted. The threshold is removed for lines left with too few.
    """
    line_keys = np.arange(len(counts)) << _SEED_BITS
    seed_limit = 1 << _SEED_BITS
    keys = np.repeat(line_keys, counts) | seeds
    thresholds = (np.minimum(2 * max_seeds / counts, 1) * seed_limit).astype(np.int64)
    while True:
        sorted_keys = _sorted_unique(
            keys[np.flatnonzero(seeds < np.repeat(thresholds, counts))]
        )
        starts = np.searchsorted(sorted_keys, line_keys)
        sizes = np.minimum(np.append(starts[1:], len(sorted_keys)) - starts, max_seeds)
        needs_retry = (sizes < max_seeds) & (thresholds < seed_limit)
        if not needs_retry.any():
            return sizes, sorted_keys[
                np.repeat(starts, sizes) + positions_within_groups(sizes)
            ] & (seed_limit - 1)
        thresholds[needs_retry] = seed_limit


def _link_short_lines(
    distinct_lines: DataFrame, settings: LineSettings, workspace: Workspace
) -> DataFrame:
    """Return edges that connect all similar lines of up to `exact_chars` characters."""

    def explode_seeds(batches: Batches):
        for batch in slice_by_text_size(batches, 1 << 15):
            for rows, seeds in line_seeds(batch["text"].to_pylist(), settings):
                yield seeds, batch["node"].take(rows), batch["text"].take(rows)

    short_lines = distinct_lines.filter("short_text IS NOT NULL").selectExpr(
        "node", "short_text AS text"
    )
    members = workspace.keep(
        map_batches(
            short_lines, explode_seeds, "bucket long, node long, payload string"
        )
    )
    matcher = partial(_match_short_lines, settings)
    block_fraction = F.lit(1 / _SHORT_LINES_PER_BLOCK)
    return workspace.keep(
        star_edges(members, matcher, block_fraction, workspace, in_bulk=True)
    )


def _shared_seeds(seeds: DataFrame) -> DataFrame:
    """Return `bucket` and `node` rows for each seed shared by lines of similar length.

    `crowded` flags skewed buckets. `name` is the smallest node of a skewed bucket, or a hash of
    the nodes of any other bucket.

    `seeds` has `node` and `key`, which packs the seed followed by the line's length grade. Per-row
    overhead dominates the shuffle, so seeds are packed into chunks (`parcel`) by their low bits.
    """
    skew_threshold = 2 * _FINGERPRINTS_PER_BLOCK
    n_partitions = int(seeds.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = _CHUNKS_PER_PARTITION * max(n_partitions, len(seeds.inputFiles()))

    def pack_seeds(batches: Batches):
        for batch in coalesce_batches(batches, _SEED_BYTES_PER_BATCH):
            keys = batch["key"].to_numpy()
            nodes = batch["node"].to_numpy()
            chunk_ids = ((keys >> _GRADE_BITS) & 0xFFFFFFFF) * n_chunks >> 32
            chunk_ids = chunk_ids.astype(np.min_scalar_type(n_chunks))
            order = np.argsort(chunk_ids, kind="stable")
            starts = np.union1d(
                run_starts(chunk_ids[order]), np.arange(0, len(keys), _SEEDS_PER_ROW)
            )
            pairs = np.column_stack([keys, nodes]).take(order, axis=0)
            yield chunk_ids[order[starts]], binary_runs(pairs, starts)

    def filter_shared_seeds(batches: Batches):
        for batch in rebatch_by_key(batches, "parcel", 1 << 20):
            pairs = np.frombuffer(
                b"".join(batch["pairs"].to_pylist()), np.int64
            ).reshape(-1, 2)
            pairs = pairs.take(
                _candidate_duplicate_indices(pairs[:, 0] >> _GRADE_BITS), axis=0
            )
            pairs = _filter_by_grade_distance(
                pairs.take(np.argsort(pairs[:, 0]), axis=0)
            )
            buckets, nodes = _filter_by_grade_distance(_deduplicate_pairs(pairs)).T
            buckets = buckets >> _GRADE_BITS
            starts = run_starts(buckets)
            sizes = np.diff(starts, append=len(buckets))
            hashes = np.add.reduceat(mix64(nodes.view(np.uint64)), starts).view(
                np.int64
            )
            canonical_ids = np.where(
                sizes > skew_threshold, np.minimum.reduceat(nodes, starts), hashes
            )
            yield buckets, nodes, np.repeat(sizes > skew_threshold, sizes), np.repeat(
                canonical_ids, sizes
            )

    packed = map_batches(seeds, pack_seeds, "parcel long, pairs binary")
    partitioned = packed.repartition("parcel").sortWithinPartitions("parcel")
    return map_batches(
        partitioned,
        filter_shared_seeds,
        "bucket long, node long, crowded boolean, name long",
    )


def _candidate_duplicate_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of all duplicated values, with occasional false positives.

    Each index is packed with its value's low bits into one integer, which sorts faster than a pair.
    """
    index_bits = len(values).bit_length()
    packed = values << index_bits | np.arange(len(values))
    packed.sort()
    is_same = np.zeros(len(values) + 1, bool)
    is_same[1:-1] = (packed[1:] ^ packed[:-1]) >> index_bits == 0
    return packed.compress(is_same[1:] | is_same[:-1]) & ((1 << index_bits) - 1)


def _filter_by_grade_distance(pairs: np.ndarray) -> np.ndarray:
    """Filter key-sorted (key, node) pairs to those within `_MAX_GRADE_DISTANCE` of a neighbour."""
    is_close = np.zeros(len(pairs) + 1, bool)
    is_close[1:-1] = np.diff(pairs[:, 0]) <= _MAX_GRADE_DISTANCE
    return pairs.compress(is_close[1:] | is_close[:-1], axis=0)


def _deduplicate_pairs(pairs: np.ndarray) -> np.ndarray:
    """Deduplicate (key, node) pairs that are sorted by key."""
    key_ranks = np.cumsum(np.diff(pairs[:, 0], prepend=0) > 0)
    ranks = key_ranks * len(pairs) + np.unique(pairs[:, 1], return_inverse=True)[1]
    order = np.argsort(ranks)
    return pairs.take(order[run_starts(ranks[order])], axis=0)


def _seed_buckets(
    sketches: DataFrame, settings: LineSettings, workspace: Workspace
) -> DataFrame:
    """Bucket lines by shared seed. Return the canonical `bucket` id, `node` and `crowded` flag.

    The seeds are about as large as the text, so they are shuffled one shard at a time.
    """
    grade_step = max(-log(settings.similarity), 0.01) / (_MAX_GRADE_DISTANCE - 1)
    graded = sketches.withColumn("grade", F.floor(F.log("length") / grade_step))
    key = (F.shiftleft("seed", _GRADE_BITS) + F.col("grade")).alias("key")

    def build_shard_buckets(shard: int) -> DataFrame:
        seeds = graded.select(
            F.explode(f"seeds_{shard}").alias("seed"), "grade", "node"
        )
        shared = _shared_seeds(seeds.select(key, "node"))
        return workspace.keep(
            shared.selectExpr("name AS bucket", "node", "crowded"), small_rows=True
        )

    return reduce(DataFrame.unionByName, map(build_shard_buckets, range(_SEED_SHARDS)))


def _find_candidates(
    buckets: DataFrame, distinct_lines: DataFrame, settings: LineSettings
) -> DataFrame:
    """Return lines that share a seed with a line of similar fingerprint, and their `buckets`.

    Lines with a common passage share many seeds. To avoid comparing them once per seed, buckets
    with identical members are narrowed once, and buckets with the same smallest node are merged.
    """
    sketches = distinct_lines.select(
        "node", F.struct("length", "fingerprint").alias("payload")
    )
    # Repartition by node so that the join needs no additional shuffle.
    non_skewed = (
        buckets.filter("NOT crowded").drop("crowded").repartition("node").distinct()
    )
    stars = narrow_buckets(
        non_skewed.join(sketches, "node"), partial(_match_fingerprints, settings)
    )
    merged = stars.unionByName(buckets.filter("crowded").drop("crowded"))
    return merged.groupBy("node").agg(F.collect_set("bucket").alias("buckets"))


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    settings: LineSettings,
    workspace: Workspace,
) -> DataFrame:
    """Fetch the candidates' text and return edges for the matches confirmed by edit distance."""
    sketch = F.struct("length", "fingerprint").alias("sketch")
    # This step also runs the candidate search, which sends only fingerprints to Python.
    candidates_by_doc = workspace.keep(
        candidates.groupBy(F.col("first.doc_id").alias("doc_id")).agg(
            F.collect_list(F.struct("buckets", "node", sketch, "first.line")).alias(
                "wanted"
            )
        ),
        small_rows=True,
    )

    def build_member(line: Column) -> Column:
        text = F.coalesce(F.get("lines", line["line"]), F.lit(""))
        payload = line["sketch"].withField("text", text)
        return F.struct(
            line["buckets"].alias("buckets"),
            line["node"].alias("node"),
            payload.alias("payload"),
        )

    members = (
        filter_by_ids(texts, candidates_by_doc)
        .join(candidates_by_doc, "doc_id")
        .select("wanted", evaluate_once(F.split("text", "\n")).alias("lines"))
        .select(F.inline(F.transform("wanted", build_member)))
        .select(F.explode("buckets").alias("bucket"), "node", "payload")
    )
    block_fraction = F.greatest(
        F.lit(1 / _LINES_PER_BLOCK),
        F.octet_length("payload.text") / _LINE_BYTES_PER_BLOCK,
    )
    matcher = partial(_match_lines, settings)
    return workspace.keep(
        star_edges(
            workspace.keep(members), matcher, block_fraction, workspace, in_bulk=True
        )
    )


def _match_short_lines(settings: LineSettings, texts: pa.Array) -> Comparison:
    """Build an edit distance comparison for short lines, prefiltered by length and n-gram overlap.

    An edit changes at most n n-grams, so counting missing n-grams rules out most pairs.
    """
    encoded = texts.dictionary_encode()
    lines = encoded.dictionary.to_pylist()
    line_indices = encoded.indices.to_numpy().astype(np.intp)
    lengths = np.fromiter(map(len, lines), np.int64)
    distance_fn = make_pair_distance_fn(lines)
    max_edits = settings.allowed_edits(lengths)
    signatures = {
        ngram_size: _ngram_bitsets(lines, ngram_size) for ngram_size in (2, 3)
    }

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = line_indices[left]
        right = line_indices[right]
        limits = np.maximum(max_edits[left], max_edits[right])
        candidates = np.flatnonzero(np.abs(lengths[left] - lengths[right]) <= limits)
        for ngram_size, (lanes, bit_counts) in signatures.items():
            a, b = left[candidates], right[candidates]
            overlap = sum(
                np.bitwise_count(lane[a] & lane[b]).astype(np.int16) for lane in lanes
            )
            candidates = candidates[
                np.maximum(bit_counts[a], bit_counts[b]) - overlap
                <= ngram_size * limits[candidates]
            ]
        is_similar = np.zeros(len(left), bool)
        if candidates.size:
            is_similar[candidates] = (
                distance_fn(left[candidates], right[candidates]) <= limits[candidates]
            )
        return is_similar

    return compare


def _ngram_bitsets(lines: list[str], ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each line's n-grams into a 256-bit bitset. Return its four lanes and its popcount."""
    hashes, counts = _circular_ngram_hashes(lines, ngram_size)
    bits = np.zeros((len(lines), 256), bool)
    bits[np.repeat(np.arange(len(lines)), counts), hashes >> 56] = True
    return np.packbits(bits, axis=1).view(np.uint64).T.copy(), bits.sum(axis=1)


def _match_fingerprints(settings: LineSettings, lines: pa.StructArray) -> Comparison:
    lanes = (
        byte_matrix(lines.field("fingerprint"), _FINGERPRINT_BYTES)
        .view(np.uint64)
        .T.copy()
    )
    lengths = lines.field("length").to_numpy()
    min_lengths = lengths - settings.allowed_edits(lengths)
    max_hamming_distance = settings.max_differing_share * 8 * _FINGERPRINT_BYTES

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_similar = (lengths[left] >= min_lengths[right]) & (
            lengths[right] >= min_lengths[left]
        )
        candidates = np.flatnonzero(is_similar)
        left, right = left[candidates], right[candidates]
        lane_distances = (
            np.bitwise_count(lane[left] ^ lane[right]).astype(np.int16)
            for lane in lanes
        )
        both_short = np.maximum(lengths[left], lengths[right]) <= settings.exact_chars
        is_similar[candidates] = both_short | (
            sum(lane_distances) <= max_hamming_distance
        )
        return is_similar

    return compare


def _match_lines(settings: LineSettings, lines: pa.StructArray) -> Comparison:
    compare_fingerprints = _match_fingerprints(settings, lines)
    max_edits = settings.allowed_edits(lines.field("length").to_numpy())
    texts = list(map(bytes.decode, _normalised_lines(lines.field("text").to_pylist())))
    edit_matcher = make_edit_matcher(texts)

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_similar = compare_fingerprints(left, right)
        candidates = np.flatnonzero(is_similar)
        left, right = left[candidates], right[candidates]
        limits = np.maximum(max_edits[left], max_edits[right])
        if len(candidates) >= MIN_BULK_PAIRS:
            is_similar[candidates] = edit_matcher(left, right, limits)
            return is_similar
        for pairs in np.split(np.arange(len(candidates)), run_starts(left))[1:]:
            right_texts = [texts[row] for row in right[pairs]]
            is_similar[candidates[pairs]] = each_within_edits(
                texts[left[pairs[0]]], right_texts, limits[pairs]
            )
        return is_similar

    return compare


def _later_occurrences(
    lines: DataFrame, distinct_lines: DataFrame, groups: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return each document's `lines` that are not the first occurrence in their component."""
    exact_duplicates = distinct_lines.filter("copies > 1").selectExpr(
        "node", "node AS component"
    )
    # A component's id is its smallest node, so min() prefers it over an exact duplicate's own id.
    duplicate_nodes = workspace.keep(
        exact_duplicates.unionByName(groups)
        .groupBy("node")
        .agg(F.min("component").alias("component"))
    )
    occurrences = workspace.keep(lines.join(duplicate_nodes, "node"))
    first = F.min(F.struct("doc_id", "line")).alias("first")
    first_occurrences = occurrences.groupBy("component").agg(first).select("first.*")
    return (
        occurrences.join(first_occurrences, ["doc_id", "line"], "left_anti")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def _remaining_text(duplicates: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), duplicates["lines"]
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(duplicates.isNull(), F.col("text")).otherwise(
        bind(F.split("text", "\n"), join_remaining_lines)
    )
