"""Deduplicate passages across a corpus using sliding windows of sentences and words."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from macrolake.llm.batches import Batches, map_batches, run_starts, slice_by_text_size
from macrolake.llm.corpus import (
    filter_by_ids,
    annotate,
    merge_spans,
    replace_spans,
    select_texts,
)
from macrolake.llm.hashing import hash_words, mix64
from macrolake.llm.workspace import Workspace, materialize_result

# Terminal punctuation followed by whitespace, CJK terminal punctuation, or a line break.
_SENTENCE_END = re.compile(
    r"""([.!?…。！？\n](?:(?<=[。！？\n])\s*|["'”’»)\]]*(?:\s+|\Z)))"""
)
_WORD_AND_GAP = re.compile(r"\S+\s*")
_ANCHOR_WORDS = 20
_HASH_SHARDS = 2

# Span start offsets, end offsets and 128-bit hashes, in text order.
Spans = tuple[np.ndarray, np.ndarray, list[bytes]]


@dataclass(frozen=True)
class SpanSettings:
    """Size thresholds for the spans that are checked for duplicates.

    A span has at least `sentences` consecutive sentences and `min_words` words. The word minimum
    prevents false positives on text such as "Yes. No. Thanks." A run of `long_words` words
    qualifies regardless of its sentence count. Every window of `passage_words` words (a passage)
    is also a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 15
    long_words: int = 30
    passage_words: int = 50

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words, self.passage_words) < 1:
            raise ValueError(f"Sizes must be positive: {self}")


def remove_repeated_spans(
    docs: DataFrame, settings: SpanSettings = SpanSettings()
) -> DataFrame:
    """Remove all text covered by a duplicate of an earlier span, ordered by id and position.

    Returns `docs` with the remaining `text`, `removed_spans` (code point offsets in the original
    text, end exclusive) and `n_removed_chars`. Sentence matching ignores case, whitespace and
    terminal punctuation. Passages are matched word by word, ignoring case and whitespace.
    Duplicates within a document are also removed.

    Null text stays null, text shorter than a span is unchanged, and a later copy of a longer text
    becomes empty. Duplicate rows each get their document's result.
    """
    texts = select_texts(docs)
    with Workspace(docs.sparkSession) as work:
        duplicate_sentences = _find_duplicate_spans(
            _hash_spans(texts, partial(text_spans, settings=settings)), work
        )
        candidates = _find_candidate_passages(texts, settings.passage_words, work)
        find_passages = partial(_passage_spans, size=settings.passage_words)
        duplicate_passages = _find_duplicate_spans(
            _hash_spans(candidates, find_passages), work
        )
        removals = materialize_result(
            merge_spans(duplicate_sentences.unionByName(duplicate_passages))
            .groupBy("doc_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
                F.sum(F.col("end") - F.col("start")).alias("length"),
            )
        )
    return annotate(docs, removals, _span_removal_columns)


def text_spans(text: str, settings: SpanSettings) -> Spans:
    """Return the start offsets, end offsets and 128-bit hashes of a text's sentence spans.

    Only the shortest span starting at each sentence and the shortest ending at each are included.
    Together they cover any longer duplicated run.
    """
    parts = _SENTENCE_END.split(text)
    sentences = [body.lower().split() for body in parts[::2]]
    offsets = np.append(np.cumsum([0, *map(len, parts)])[::2], len(text))
    if not parts[-1]:
        sentences.pop()
    count = len(sentences)
    word_counts = np.fromiter(map(len, sentences), np.int64)

    starts, stops = _minimal_sentence_spans(word_counts, settings)
    backward_stops, backward_starts = count - _minimal_sentence_spans(
        word_counts[::-1], settings
    )
    keys = np.union1d(
        starts * (count + 1) + stops, backward_starts * (count + 1) + backward_stops
    )
    starts, stops = np.divmod(keys, count + 1)

    hashes = hash_words(" ".join(sentence).encode() for sentence in sentences).tobytes()
    byte_ranges = zip((8 * starts).tolist(), (8 * stops).tolist())
    return (
        offsets[starts],
        offsets[stops],
        [xxh3_128_digest(hashes[a:b]) for a, b in byte_ranges],
    )


def _minimal_sentence_spans(
    word_counts: np.ndarray, settings: SpanSettings
) -> np.ndarray:
    """Return a 2 x N array of valid start sentences and the stop index of each shortest span."""
    word_offsets = np.concatenate(([0], np.cumsum(word_counts)))
    starts = np.arange(len(word_counts))
    min_word_stops = np.searchsorted(
        word_offsets, word_offsets[:-1] + settings.min_words
    )
    long_word_stops = np.searchsorted(
        word_offsets, word_offsets[:-1] + settings.long_words
    )
    stops = np.minimum(
        np.maximum(starts + settings.sentences, min_word_stops), long_word_stops
    )
    return np.array([starts, stops])[:, stops <= len(word_counts)]


def _hash_text_words(text: str) -> np.ndarray:
    return hash_words(map(str.encode, text.lower().split()))


@cache
def _position_weights(count: int) -> np.ndarray:
    return mix64(np.arange(count, dtype=np.uint64)) | 1


def _find_anchors(text: str, size: int) -> np.ndarray:
    """Return a 3 x N array of anchors and the word index ranges in which their passages start.

    A passage's anchor is its minimum n-gram hash (winnowing; Schleimer, Wilkerson and Aiken,
    2003). Adjacent passages usually share an anchor, and identical passages always do.
    """
    word_hashes = _hash_text_words(text)
    ngram_size = min(_ANCHOR_WORDS, size)
    if len(word_hashes) < size:
        return np.empty((3, 0), np.int64)
    ngram_hashes = np.correlate(word_hashes, _position_weights(ngram_size)).view(
        np.int64
    )
    positions = sliding_window_view(ngram_hashes, size - ngram_size + 1).argmin(axis=1)
    positions += np.arange(len(positions))
    starts = run_starts(positions)
    return np.array(
        [ngram_hashes[positions[starts]], starts, np.append(starts[1:], len(positions))]
    )


def _find_candidate_passages(texts: DataFrame, size: int, work: Workspace) -> DataFrame:
    """Return texts with a duplicate anchor, and the start `ranges` of the passages that use one."""

    def find_anchors(batches: Batches):
        for batch in slice_by_text_size(batches):
            doc_anchors = [
                _find_anchors(text, size) for text in batch["text"].to_pylist()
            ]
            doc_ids = np.repeat(
                batch["doc_id"].to_numpy(), [arr.shape[1] for arr in doc_anchors]
            )
            yield doc_ids, *np.hstack(doc_anchors)

    with Workspace(texts.sparkSession) as scratch:
        schema = "doc_id long, anchor long, first int, stop int"
        anchors = scratch.keep(map_batches(texts, find_anchors, schema))
        duplicate_anchors = scratch.keep(
            anchors.groupBy("anchor").count().filter("count > 1").select("anchor")
        )
        candidate_ranges = work.keep(
            anchors.join(duplicate_anchors, "anchor", "left_semi")
            .groupBy("doc_id")
            .agg(F.flatten(F.collect_list(F.array("first", "stop"))).alias("ranges"))
        )
    return filter_by_ids(texts, candidate_ranges).join(candidate_ranges, "doc_id")


def _passage_spans(text: str, ranges: list[int], size: int) -> Spans:
    """Return the passages starting in `ranges`, a flat list of (start, stop) word index pairs."""
    cumulative_lengths = np.cumsum([0, *map(len, _WORD_AND_GAP.findall(text))])
    offsets = cumulative_lengths + (len(text) - cumulative_lengths[-1])
    is_candidate = np.zeros(len(offsets[size:]), bool)
    for start, stop in zip(ranges[::2], ranges[1::2]):
        is_candidate[start:stop] = True
    starts = np.flatnonzero(is_candidate)
    hashes = _hash_text_words(text).tobytes()
    digests = [xxh3_128_digest(hashes[a : a + 8 * size]) for a in (8 * starts).tolist()]
    return offsets[starts], offsets[starts + size], digests


def _hash_spans(texts: DataFrame, find_spans: Callable[..., Spans]) -> DataFrame:
    """Return one row per hashed span. `is_echo` flags spans already seen in the same document.

    `find_spans` receives every column except `doc_id` as a keyword argument.
    """

    def flag_duplicates(digests: list[bytes]) -> list[bool]:
        first_seen: dict[bytes, int] = {}
        return [
            first_seen.setdefault(digest, i) < i for i, digest in enumerate(digests)
        ]

    def hash_spans(batches: Batches):
        for batch in slice_by_text_size(batches):
            doc_spans = (
                find_spans(**row) for row in batch.drop_columns("doc_id").to_pylist()
            )
            starts, ends, digests = zip(*doc_spans)
            hash_halves = np.frombuffer(b"".join(map(b"".join, digests)), np.int64)
            yield (
                np.repeat(batch["doc_id"].to_numpy(), list(map(len, digests))),
                np.concatenate(starts),
                np.concatenate(ends),
                hash_halves[0::2],
                hash_halves[1::2],
                [
                    flag
                    for doc_digests in digests
                    for flag in flag_duplicates(doc_digests)
                ],
            )

    schema = "doc_id long, start int, end int, high long, low long, is_echo boolean"
    return map_batches(texts, hash_spans, schema)


def _find_duplicate_spans(spans: DataFrame, work: Workspace) -> DataFrame:
    """Return the text ranges covered by duplicates of earlier spans. Ranges may overlap.

    The span data is larger than the text, so it is shuffled one hash shard at a time.
    """
    with Workspace(spans.sparkSession) as scratch:
        spans, shard = scratch.keep(spans), F.pmod("low", F.lit(_HASH_SHARDS))
        shard_results = (
            _later_stretches(spans.filter(shard == i), work)
            for i in range(_HASH_SHARDS)
        )
        return reduce(DataFrame.unionByName, shard_results)


def _later_stretches(spans: DataFrame, work: Workspace) -> DataFrame:
    with Workspace(spans.sparkSession) as scratch:
        duplicate_hashes = scratch.keep(
            spans.groupBy("high", "low")
            .agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        duplicates = spans.join(duplicate_hashes, ["high", "low"]).filter(
            "doc_id > first_doc_id OR is_echo"
        )
        return work.keep(merge_spans(duplicates.select("doc_id", "start", "end")))


def _span_removal_columns(found: Column) -> dict[str, Column]:
    text = F.col("text")

    def preserve_line_break(span: Column) -> Column:
        """Keep the newline when removing the end of a line, so it does not merge with the next."""
        ends_line = F.substring(text, span["end"], F.lit(1)) == "\n"
        starts_mid_line = (span["start"] > 0) & (
            F.substring(text, span["start"], F.lit(1)) != "\n"
        )
        return F.when(ends_line & starts_mid_line, "\n").otherwise("")

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return {
        "text": replace_spans(text, found["spans"], preserve_line_break),
        "removed_spans": F.coalesce(found["spans"], empty_spans),
        "n_removed_chars": F.coalesce(found["length"], F.lit(0)),
    }
