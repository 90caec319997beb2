"""Detect license statements with prioritised signature rules, using only Spark SQL."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.llm.corpus import evaluate_once, tokenize_words, select_texts
from macrolake.llm.license_rules import RULES, Rule
from macrolake.sources.readers import create_literal_df


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per document with `doc_id`, `n_words`, `detections`, `labels` and `score`.

    A rule is evaluated only on texts that contain its keyword. It matches whole words in the
    output of `tokenize_words`, joined by single spaces. Each detection has a `first_word` and
    `last_word` (zero-based), a `rule` index, a `label` and a `priority`. It is `suppressed` if it
    overlaps a higher-priority detection or is contained in another of the same priority. Ties go
    to the earliest rule. `labels` lists the labels of unsuppressed detections, and `score` is their
    highest priority divided by 100, or 0 if there are none. Duplicate input rows count once.
    """
    detection = F.struct(
        "first_word", "last_word", "rule", "label", "priority", "suppressed"
    )
    has_match = F.col("first_word").isNotNull()
    is_unsuppressed = ~F.col("suppressed")
    return (
        _matches(select_texts(docs), rules)
        .repartition("doc_id")
        .distinct()
        .withColumn("suppressed", _is_suppressed({rule.priority for rule in rules}))
        .groupBy("doc_id")
        .agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_list(F.when(has_match, detection))).alias(
                "detections"
            ),
            F.sort_array(F.collect_set(F.when(is_unsuppressed, F.col("label")))).alias(
                "labels"
            ),
            F.max(
                F.when(has_match & is_unsuppressed, F.col("priority") / 100).otherwise(
                    0.0
                )
            ).alias("score"),
        )
    )


def _matches(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per rule match, and at least one per document (match fields may be null)."""
    rules_df = create_literal_df(
        texts.sparkSession,
        [
            (
                i,
                rule.label,
                rule.priority,
                rule.keyword,
                f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
            )
            for i, rule in enumerate(rules)
        ],
        "rule int, label string, priority int, keyword string, pattern string",
    )
    keywords = F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    # Words never contain angle brackets, so they can delimit a match without shifting word indices.
    marked = F.regexp_replace("joined", F.col("pattern"), F.lit("<$0>"))

    def find_marker_indices(marker: str) -> Column:
        words = F.when(F.col("marked").contains(marker), F.split("marked", " "))
        return F.array_compact(
            F.transform(words, lambda word, i: F.when(word.contains(marker), i))
        )

    def build_match(first: Column, last: Column) -> Column:
        span = first.alias("first_word"), last.alias("last_word")
        return F.struct(*span, "rule", "label", "priority")

    return (
        texts.select(
            "doc_id", evaluate_once(tokenize_words(F.col("text"))).alias("words")
        )
        .select(
            "*", evaluate_once(F.array_intersect("words", keywords)).alias("keywords")
        )
        .select(
            "doc_id",
            "keywords",
            F.size("words").alias("n_words"),
            F.when(F.size("keywords") > 0, F.concat_ws(" ", "words")).alias("joined"),
        )
        .withColumn("keyword", F.explode_outer("keywords"))
        .join(F.broadcast(rules_df), "keyword", "left")
        .withColumn("marked", evaluate_once(marked))
        .select(
            "doc_id",
            "n_words",
            F.inline_outer(
                F.zip_with(
                    find_marker_indices("<"), find_marker_indices(">"), build_match
                )
            ),
        )
    )


def _is_suppressed(priorities: set[int]) -> Column:
    """Flag suppressed detections with a running min/max per priority, in both sort directions."""
    first = F.col("first_word")
    last = F.col("last_word")
    priority = F.col("priority")
    doc_window = Window.partitionBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    preceding = doc_window.orderBy(first, last.desc(), "rule")
    following = doc_window.orderBy(first.desc(), last, F.desc("rule"))

    def is_suppressed_at(level: int) -> Column:
        is_contained = F.max(F.when(priority == level, last)).over(preceding) >= last
        overlaps_preceding = (
            F.max(F.when(priority > level, last)).over(preceding) >= first
        )
        overlaps_following = (
            F.min(F.when(priority > level, first)).over(following) <= last
        )
        return (priority == level) & (
            is_contained | overlaps_preceding | overlaps_following
        )

    return F.coalesce(
        reduce(or_, map(is_suppressed_at, sorted(priorities)), F.lit(False)),
        F.lit(False),
    )
