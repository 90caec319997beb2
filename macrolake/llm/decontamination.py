"""Detection and removal of benchmark text in training documents, using only Spark SQL."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.corpus import (
    annotate,
    bind,
    evaluate_once,
    tokenize_words,
    select_texts,
    exclude_by_ids,
)
from macrolake.llm.workspace import materialize_result
from macrolake.operators.skew import BROADCAST_LIMIT_BYTES, broadcast_if_small

# Long texts are scanned in chunks of this many n-grams to keep intermediate rows small.
_CHUNK_WORDS = 512
# Matches the start of each `tokenize_words` token in text that has not been lowercased.
_WORD_START_PATTERN = r"(?<=[\p{ASCII}&&[^0-9A-Za-z]])(?=[0-9A-Za-z\P{ASCII}])"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words` (0-based) and matched `item_ids` per document.

    `benchmark` has `item_id` and `text`. Each item is split into n-grams of `ngram_size` words; a
    shorter item yields one n-gram, and an item without words yields none. A word is a hit if any
    matching n-gram covers it. Items with a null id produce hits but are not listed. Duplicate
    rows in either input count once.

    The hashed benchmark n-grams are broadcast if they fit in `broadcast_limit_bytes`; otherwise a
    shuffle join is used. Hash matches are verified against the words to rule out collisions.
    """
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    ngrams = materialize_result(_item_windows(benchmark, ngram_size))
    widths = ngrams.agg(F.collect_set(F.size("window"))).first()[0] or [ngram_size]
    row_bytes = F.octet_length(F.array_join("window", "")) + 16 * (
        F.size("window") + F.size("item_ids") + 4
    )
    doc_ngrams = _document_windows(select_texts(docs), sorted(widths))
    is_hit = F.col("words") == F.col("window")
    hit_indices = F.transform("hits", lambda hit: F.sequence(hit["start"], hit["last"]))
    return (
        doc_ngrams.join(
            broadcast_if_small(ngrams, row_bytes, broadcast_limit_bytes), "key", "left"
        )
        # Always keep the first n-gram so documents without hits still appear in the output.
        .filter((F.col("start") == 0) | (F.col("window").isNotNull() & is_hit))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.collect_set(F.when(is_hit, F.struct("start", "last"))).alias("hits"),
            F.collect_set(F.when(is_hit, F.col("item_ids"))).alias("item_ids"),
        )
        .select(
            "doc_id",
            "n_words",
            _sorted_union(hit_indices).alias("hit_words"),
            _sorted_union(F.col("item_ids")).alias("item_ids"),
        )
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 13,
    remove: Literal["documents", "spans"] = "documents",
) -> DataFrame:
    """Drop documents flagged by `find_contamination`, or remove only the matched words.

    Removing a word also removes its trailing punctuation and whitespace. All other columns,
    duplicate rows and null texts are preserved.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Cannot remove {remove!r}")
    report = find_contamination(docs, benchmark, ngram_size)
    hits = materialize_result(
        report.filter(F.size("hit_words") > 0).select("doc_id", "hit_words")
    )
    if remove == "spans":
        return annotate(
            docs, hits, lambda hit: {"text": _remove_words(hit["hit_words"])}
        )
    return exclude_by_ids(docs, hits)


def _item_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    return (
        benchmark.select(
            "item_id", evaluate_once(tokenize_words(F.col("text"))).alias("words")
        )
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(ngrams).alias("window"))
        .groupBy("window")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("key", F.xxhash64("window"))
    )


def _document_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Generate n-grams of each width, truncated at the document end; at least one per document."""
    last_start = F.greatest(F.col("n_words") - 1, F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), last_start, F.lit(_CHUNK_WORDS)),
        lambda base: F.struct(
            base.alias("base"),
            F.slice("all", base + 1, _CHUNK_WORDS + widths[-1] - 1).alias("stretch"),
        ),
    )
    starts = F.sequence("base", F.least(F.col("base") + _CHUNK_WORDS - 1, last_start))
    words = F.slice("stretch", F.col("start") - F.col("base") + 1, F.col("width"))
    return (
        texts.select(
            "doc_id", evaluate_once(tokenize_words(F.col("text"))).alias("all")
        )
        .withColumn("n_words", F.size("all"))
        .select("doc_id", "n_words", F.inline(chunks))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("start", F.explode(starts))
        .select("doc_id", "n_words", "start", words.alias("words"))
        .withColumns(
            {"last": F.col("start") + F.size("words") - 1, "key": F.xxhash64("words")}
        )
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(arrays)))


def _remove_words(word_indices: Column) -> Column:
    """Remove the words at `word_indices` from `text`; null indices leave it unchanged."""

    def join_remaining(parts: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(-1), F.size(parts) - 2), word_indices
        )
        return F.substr(
            F.array_join(F.transform(kept_indices, lambda i: parts[i + 1]), ""),
            F.lit(2),
        )

    # Prepend a space so the first part is always the prefix before the first word.
    parts = F.split(F.concat(F.lit(" "), "text"), _WORD_START_PATTERN)
    return F.when(word_indices.isNull(), F.col("text")).otherwise(
        bind(parts, join_remaining)
    )
