"""Redact PII, and the terms that indirectly disclose it, using only Spark SQL.

Masking an address is not enough if a rare name always co-occurs with it. The disclosure score of a
term t for an entity c is PMI(c; t) / IC(c): the fraction of c's information content that t reveals.
See Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization".
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.corpus import (
    annotate,
    merge_spans,
    deduplicate_by_id,
    replace_spans,
    select_texts,
)
from macrolake.llm.identifiers import (
    PII_TYPES,
    TERM_PATTERN,
    TERM_CHARACTER,
    PiiType,
    find_mentions,
)
from macrolake.llm.workspace import Workspace, materialize_result
from macrolake.operators.skew import broadcast_if_small

REDACTION_PLACEHOLDER = "[REDACTED]"

# A broader form covers all its narrower terms, so it is counted separately from the literal term.
_FORM_KEYS = ["form", "is_broader"]


@dataclass(frozen=True)
class DisclosureSettings:
    """Disclosure detection settings. Each distinct value matched by `kinds` is a protected entity.

    A term co-occurs with an entity when it appears within `context_terms` terms of it. It is
    sanitised if its disclosure score reaches `threshold` and it co-occurs in at least
    `min_contexts` distinct contexts, so that duplicated passages do not count as extra evidence.
    """

    kinds: Sequence[PiiType] = PII_TYPES
    threshold: float = 0.95
    context_terms: int = 8
    min_contexts: int = 3


def sanitise(
    docs: DataFrame,
    settings: DisclosureSettings = DisclosureSettings(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return `docs` with a sanitised `text` and the `spans` that were replaced in it.

    A span has `start` and `end` (code point offsets in the original text, end exclusive), `kind`
    and `replacement`; spans are sorted by start, then kind. An entity is masked with its kind in
    brackets. Every occurrence of a disclosing term (kind "term") is generalised to its most
    specific non-disclosing broader form, or redacted if there is none.

    The optional `taxonomy` supplies those forms, with one row per lower-case `term` and an array
    `broader` ordered from specific to general. Numbers have a default form: "1987" becomes "19xx".

    Overlapping or adjacent spans are merged and use the replacement of the earliest, longest span.
    Null text stays null. Duplicate rows are counted once, and each gets its document's result.
    """
    texts = deduplicate_by_id(select_texts(docs))
    with Workspace(docs.sparkSession) as work:
        if taxonomy is not None:
            taxonomy = work.keep(_add_self_mappings(taxonomy))
        mentions = work.keep(
            find_mentions(texts, settings.kinds, settings.context_terms)
        )
        placeholder = F.concat(F.lit("["), F.upper("kind"), F.lit("]"))
        entities = mentions.select(
            "doc_id", "start", "end", "kind", placeholder.alias("replacement")
        )
        spans = entities.unionByName(
            _disclosing_spans(texts, mentions, settings, taxonomy, work)
        )
        redactions = materialize_result(
            _group_spans_by_document(
                spans, [kind.name for kind in settings.kinds] + ["term"]
            )
        )
    empty_spans = F.array().cast(redactions.schema["spans"].dataType)
    return annotate(
        docs,
        redactions,
        lambda result: {
            "text": replace_spans(
                F.col("text"), result["edits"], lambda edit: edit["replacement"]
            ),
            "spans": F.coalesce(result["spans"], empty_spans),
        },
    )


def _disclosing_spans(
    texts: DataFrame,
    mentions: DataFrame,
    settings: DisclosureSettings,
    taxonomy: DataFrame | None,
    work: Workspace,
) -> DataFrame:
    """Return the span and replacement for every occurrence of a term that discloses an entity."""
    doc_terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
    )
    postings = texts.select("doc_id", F.explode(doc_terms).alias("term"))
    pairs = _co_occurrences(mentions, settings, taxonomy)
    disclosing_forms = work.keep(
        _add_disclosure_scores(
            pairs, mentions, _form_counts(postings, taxonomy), texts.count(), work
        )
        .filter(F.col("disclosure") >= settings.threshold)
        .select(_FORM_KEYS)
        .distinct()
    )
    replacements = work.keep(_replacements(disclosing_forms, taxonomy))
    target_terms = broadcast_if_small(
        replacements.select("term"), F.octet_length("term") + 32
    )
    alternation = F.array_join(F.collect_list("term"), "|")
    pattern = F.format_string(
        f"(?iu)(?<!{TERM_CHARACTER})(?:%s)(?!{TERM_CHARACTER})", alternation
    )
    doc_patterns = work.keep(
        postings.join(target_terms, "term")
        .groupBy("doc_id")
        .agg(pattern.alias("pattern"))
    )
    matched_texts = texts.join(
        broadcast_if_small(doc_patterns, F.octet_length("pattern") + 32), "doc_id"
    )
    return (
        find_mentions(matched_texts, [PiiType("term", F.col("pattern"))])
        .withColumn("term", F.lower("value"))
        .join(replacements, "term")
        .select("doc_id", "start", "end", "kind", "replacement")
    )


def _entity_key() -> Column:
    """Hash a mention's kind and normalised value into a compact entity join key."""
    return F.xxhash64("kind", F.regexp_replace(F.lower("value"), r"[\s()-]", "")).alias(
        "entity"
    )


def _add_self_mappings(taxonomy: DataFrame) -> DataFrame:
    """Extend the taxonomy so that each broader form, when used as a term, also maps to itself."""
    hierarchy = taxonomy.selectExpr("term", "array_compact(broader) AS broader")
    broader_terms = hierarchy.selectExpr("explode(broader) AS term").distinct()
    return hierarchy.join(
        broader_terms.withColumn("own", F.array("term")), "term", "full"
    ).selectExpr("term", "coalesce(concat(broader, own), broader, own) AS broader")


def _expand_term_forms(terms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Explode each `term` into one row per `form`: the term at `level` 0, then broader forms."""
    term, length = F.col("term"), F.length("term")
    # ":" sorts right after "9", so the comparison short-circuits the regex for nearly all terms.
    is_number = (term < ":") & term.rlike("^[0-9]{3,}$")
    masked_number = F.rpad(F.left(term, (length / 2).cast("int")), length, F.lit("x"))
    forms = F.when(is_number, F.array(term, masked_number)).otherwise(F.array(term))
    if taxonomy is not None:
        terms = terms.join(taxonomy, "term", "left")
        forms = F.coalesce(F.concat(F.array(term), "broader"), forms)
    exploded = terms.select("*", F.posexplode(forms).alias("level", "form"))
    return exploded.withColumn("is_broader", F.col("level") > 0)


def _form_counts(postings: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Compute each form's document frequency (`with_form`), pre-aggregating before the shuffle.

    Only broader forms can repeat within a document, so only they are deduplicated by `doc_id`.
    """
    dedup_key = F.when(F.col("is_broader"), F.col("doc_id"))
    return (
        _expand_term_forms(postings, taxonomy)
        .groupBy(*_FORM_KEYS, dedup_key)
        .count()
        .groupBy(_FORM_KEYS)
        .agg(F.expr("sum(IF(is_broader, 1, count)) AS with_form"))
    )


def _co_occurrences(
    mentions: DataFrame, settings: DisclosureSettings, taxonomy: DataFrame | None
) -> DataFrame:
    """Count documents per entity-form pair, keeping pairs with at least `min_contexts` contexts."""
    context_terms = mentions.select(
        "doc_id",
        _entity_key(),
        F.xxhash64("context").alias("surroundings"),
        F.explode("context").alias("term"),
    )
    return (
        _expand_term_forms(context_terms, taxonomy)
        .groupBy("entity", *_FORM_KEYS)
        .agg(
            F.count_distinct("doc_id").alias("with_both"),
            F.count_distinct("surroundings").alias("contexts"),
        )
        .filter(F.col("contexts") >= settings.min_contexts)
    )


def _add_disclosure_scores(
    pairs: DataFrame,
    mentions: DataFrame,
    form_counts: DataFrame,
    num_docs: int,
    work: Workspace,
) -> DataFrame:
    """Add `disclosure` (PMI / IC). It is null for an entity found in every document (IC = 0)."""
    entity_counts = mentions.groupBy(_entity_key()).agg(
        F.count_distinct("doc_id").alias("with_entity")
    )
    information_content = F.log2(num_docs / F.col("with_entity"))
    pmi = information_content + F.log2(F.col("with_both") / F.col("with_form"))
    return (
        pairs.join(work.keep(entity_counts), "entity")
        .join(work.keep(form_counts), _FORM_KEYS)
        .withColumn("disclosure", F.try_divide(pmi, information_content))
    )


def _replacements(disclosing_forms: DataFrame, taxonomy: DataFrame | None) -> DataFrame:
    """Map each disclosing `term` to its most specific safe form, or the redaction placeholder."""
    forms = _expand_term_forms(
        disclosing_forms.filter("NOT is_broader").selectExpr("form AS term"), taxonomy
    )
    safe_level = F.expr("IF(discloses IS NULL AND form != term, level, NULL)")
    return (
        forms.join(
            disclosing_forms.withColumn("discloses", F.lit(True)), _FORM_KEYS, "left"
        )
        .groupBy("term")
        .agg(
            F.coalesce(
                F.min_by("form", safe_level), F.lit(REDACTION_PLACEHOLDER)
            ).alias("replacement")
        )
    )


def _group_spans_by_document(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Collect each document's sorted `spans` and their merged, non-overlapping `edits`."""
    span = F.struct("start", "end", "kind", "replacement").alias("span")
    sortable_span = F.struct(
        "start", F.array_position(F.lit(kinds), F.col("kind")), span
    )
    first_span = F.min(
        F.struct("start", -F.col("end"), F.col("kind") == "term", "replacement")
    )
    return (
        merge_spans(
            spans,
            first_span["replacement"].alias("replacement"),
            F.collect_list(sortable_span).alias("parts"),
        )
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.flatten(F.collect_list("parts")))["span"].alias("spans"),
            F.sort_array(F.collect_list(F.struct("start", "end", "replacement"))).alias(
                "edits"
            ),
        )
    )
