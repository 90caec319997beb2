"""Column expressions and joins shared by the corpus operators."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.operators.skew import broadcast_if_small

# Every ASCII character except digits and lowercase letters is a word delimiter.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`."""
    return docs.filter(F.col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and any extra `columns`, dropping null ids."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return drop_null_ids(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), text, *columns
    )


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing A-Z and leaving non-ASCII characters unchanged."""
    is_ascii = F.length(text) == F.octet_length(text)
    lowercased = F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def evaluate_once(expr: Column) -> Column:
    """Wrap a costly expression so the optimizer cannot inline it into later filters or lambdas."""
    return F.explode(F.array(expr))


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once however often `func` references it."""
    return F.transform(F.array(expr), func)[0]


def annotate(
    docs: DataFrame,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `annotations` to `docs` and set columns from them, avoiding name collisions.

    `build_columns` receives the matching row as a struct, which is null for unmatched documents.
    """
    tmp_col = "_" * max(map(len, docs.columns)) + "found"
    lookup = annotations.select(
        F.col("doc_id").alias(f"{tmp_col}_id"), F.struct("*").alias(tmp_col)
    )
    joined = drop_null_ids(docs).join(
        lookup, F.col("doc_id") == F.col(f"{tmp_col}_id"), "left"
    )
    return joined.withColumns(dict(build_columns(F.col(tmp_col)))).drop(
        tmp_col, f"{tmp_col}_id"
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep documents whose id is in `ids`. Small id sets are broadcast to avoid shuffling text."""
    return docs.join(
        broadcast_if_small(ids.select("doc_id"), F.lit(16)), "doc_id", "left_semi"
    )


def exclude_by_ids(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents listed in `excluded`. Small id sets are broadcast to avoid shuffling text."""
    ids = broadcast_if_small(excluded.select("doc_id"), F.lit(16))
    return drop_null_ids(docs).join(ids, docs["doc_id"] == ids["doc_id"], "left_anti")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per `doc_id`. Full rows are shuffled only if there are duplicate ids."""
    is_unique = docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    return docs if is_unique else docs.dropDuplicates(["doc_id"])


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge adjacent or overlapping [start, end) spans per document, with `aggregates` for each."""
    span_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
        )
        .withColumn("stretch", F.count_if("opens").over(span_window))
        .groupBy("doc_id", "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("stretch")
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace sorted, disjoint spans of code points. Return `text` unchanged if `spans` is null."""

    def build_segment(span: Column, index: Column) -> Column:
        offset = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
        return F.concat(
            F.substring(text, offset + 1, span["start"] - offset), replacement(span)
        )

    suffix = F.substr(text, F.try_element_at(spans, F.lit(-1))["end"] + 1)
    return F.coalesce(
        F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix), text
    )
