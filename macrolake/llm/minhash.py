"""Near-duplicate detection using one-permutation MinHash with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012), and Shrivastava, "Optimal Densification
for Fast and Accurate Minwise Hashing" (2017).
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from macrolake.llm.batches import (
    Batches,
    byte_matrix,
    map_batches,
    run_starts,
    slice_by_text_size,
)
from macrolake.llm.corpus import deduplicate_by_id, select_texts, exclude_by_ids
from macrolake.llm.hashing import hash_words, mix64
from macrolake.llm.linking import Comparison, linked_groups
from macrolake.llm.workspace import Workspace, materialize_result

_SIGNATURES_PER_BLOCK = 256
_TEXTS_PER_BLOCK = 64
_TEXT_BYTES_PER_BLOCK = 16 << 20


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. `similarity` is the Jaccard threshold for sets of word shingles.

    A pair of similarity s shares no band with probability (1 - s ** rows) ** bands. The defaults
    miss five in a million pairs at exactly 0.8, and fewer than one in a hundred million at 0.85.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 40
    rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.rows) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                f"Sizes must be positive and the similarity in (0, 1]: {self}"
            )

    @property
    def bins(self) -> int:
        return self.bands * self.rows

    @property
    def min_equal_bins(self) -> float:
        """Matching bins required: six standard deviations below the mean at the threshold."""
        expected = self.bins * self.similarity
        return expected - 6 * math.sqrt(expected * (1 - self.similarity))


def near_duplicate_groups(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than one shingle
    yields a single shingle; null or blank text yields none and never matches. `component_id` is
    the smallest id in the connected component, and that document is the one kept. Duplicate input
    rows each receive their document's result.

    Identical shingle sets are deduplicated first. Star comparisons within LSH buckets then build
    candidate groups from signatures alone, and star comparisons within those groups verify every
    edge against the full shingle sets.
    """
    texts = select_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        signatures = workspace.keep(_compute_signatures(texts, settings))
        distinct_sets = workspace.keep(
            signatures.filter("n_shingles > 0")
            .groupBy("digest", "signature")
            .agg(F.min("doc_id").alias("node"))
        )
        components = _verify_candidates(
            _candidate_groups(distinct_sets, settings, workspace),
            texts,
            settings,
            workspace,
        )
        component_id = F.coalesce("component", "node")
        return materialize_result(
            signatures.join(distinct_sets.select("digest", "node"), "digest", "left")
            .withColumn("node", F.coalesce("node", "doc_id"))
            .join(components, "node", "left")
            .select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per group found by `near_duplicate_groups`, preserving all columns."""
    return deduplicate_by_id(
        exclude_by_ids(docs, near_duplicate_groups(docs, settings).filter("NOT kept"))
    )


def shingle_set(text: str, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles."""
    word_hashes = hash_words(text.encode().lower().split())
    width = min(shingle_words, len(word_hashes))
    count = len(word_hashes) - width + 1
    shingles = word_hashes[:count]
    for offset in range(1, width):
        shingles = mix64(shingles) + word_hashes[offset : offset + count]
    shingles = np.sort(mix64(shingles))
    return shingles[run_starts(shingles)]


def probe_table(n_bins: int) -> np.ndarray:
    """Build each bin's random probe sequence for densification, starting with the bin itself.

    Entry [j, i] is `attempt * n_bins + j` for the attempt at which bin i probes bin j.
    """
    hashes = mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(n_bins, n_bins)
    np.fill_diagonal(hashes, 0)
    attempts = hashes.argsort(axis=0).argsort(axis=0)
    return (attempts * n_bins + np.arange(n_bins)[:, None]).astype(
        np.min_scalar_type(n_bins * n_bins)
    )


def signature(shingles: np.ndarray, probes: np.ndarray) -> bytes | None:
    """Compute a MinHash signature with one byte per bin, or None if there are no shingles.

    An empty bin uses the minimum hash of the first non-empty bin it probes. The bin index is mixed
    into each byte, so collisions between two single-shingle sets are independent across bins.
    """
    if not shingles.size:
        return None
    n_bins = len(probes)
    bin_ids = ((shingles >> 32) * np.uint64(n_bins)) >> 32
    bin_starts = run_starts(bin_ids)
    nonempty_bins = bin_ids[bin_starts].astype(np.intp)
    minima = np.zeros(n_bins, np.uint64)
    minima[nonempty_bins] = shingles[bin_starts]
    densified = minima[probes[nonempty_bins].min(axis=0) % n_bins]
    return (
        mix64(densified + np.arange(n_bins, dtype=np.uint64)).astype(np.uint8).tobytes()
    )


def _compute_signatures(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    def hash_batches(batches: Batches):
        probes = probe_table(settings.bins)
        for batch in slice_by_text_size(batches):
            sets = [
                shingle_set(text, settings.shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield (
                batch["doc_id"],
                [len(shingles) for shingles in sets],
                [xxh3_128_digest(shingles) for shingles in sets],
                [signature(shingles, probes) for shingles in sets],
            )

    return map_batches(
        texts,
        hash_batches,
        "doc_id long, n_shingles long, digest binary, signature binary",
    )


def _candidate_groups(
    distinct_sets: DataFrame, settings: MinHashSettings, workspace: Workspace
) -> DataFrame:
    """Group shingle sets that share an LSH band and have enough matching signature bins."""
    band_starts = F.sequence(F.lit(1), F.lit(settings.bins), F.lit(settings.rows))
    band = F.substring("signature", F.col("start"), F.lit(settings.rows))
    banded = distinct_sets.select(
        "node", "signature", F.explode(band_starts).alias("start")
    ).select(F.xxhash64("start", band).alias("bucket"), "node")
    # Most buckets are singletons, so filter those out before joining the signatures.
    shared_buckets = workspace.keep(
        banded.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    members = banded.join(shared_buckets, "bucket", "left_semi").join(
        distinct_sets.select("node", F.col("signature").alias("payload")), "node"
    )
    matcher = partial(_match_signatures, settings)
    return linked_groups(
        workspace.keep(members), matcher, F.lit(1 / _SIGNATURES_PER_BLOCK), workspace
    )


def _verify_candidates(
    candidates: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    workspace: Workspace,
) -> DataFrame:
    """Split each candidate group into connected components using exact Jaccard similarity."""
    members = candidates.withColumnRenamed("component", "bucket").join(
        texts.toDF("node", "payload"), "node"
    )
    block_fraction = F.greatest(
        F.lit(1 / _TEXTS_PER_BLOCK), F.octet_length("payload") / _TEXT_BYTES_PER_BLOCK
    )
    return linked_groups(
        workspace.keep(members),
        partial(_match_sets, settings),
        block_fraction,
        workspace,
    )


def _match_signatures(settings: MinHashSettings, signatures: pa.Array) -> Comparison:
    bins = byte_matrix(signatures, settings.bins)
    return (
        lambda left, right: (bins[left] == bins[right]).sum(axis=1)
        >= settings.min_equal_bins
    )


def _match_sets(settings: MinHashSettings, texts: pa.Array) -> Comparison:
    numerator, denominator = Fraction(str(settings.similarity)).as_integer_ratio()
    get_shingles = cache(
        lambda row: shingle_set(texts[row].as_py(), settings.shingle_words)
    )

    def is_similar(left: int, right: int) -> bool:
        combined = np.concatenate((get_shingles(left), get_shingles(right)))
        combined.sort()
        intersection_size = int(np.count_nonzero(combined[1:] == combined[:-1]))
        return denominator * intersection_size >= numerator * (
            len(combined) - intersection_size
        )

    return lambda left, right: np.fromiter(
        map(is_similar, left.tolist(), right.tolist()), bool
    )
