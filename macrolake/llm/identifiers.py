"""Pattern-based detection of e-mail addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.llm.corpus import bind

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER}+"


class PiiType(NamedTuple):
    """A PII type: its regex, a match validator, and a substring that every match contains."""

    name: str
    pattern: str | Column
    is_valid: Callable[[Column], Column] = lambda value: F.lit(True)
    marker: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return F.concat(F.lit("."), value).rlike(
        r"^(?:\.0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})){4}$"
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            weighted = F.substring(reversed_digits, position, F.lit(1)).cast("int") * (
                2 - position % 2
            )
            return acc + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(reversed_digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(reversed_digits).between(12, 19), checksum % 10 == 0
        ).otherwise(False)

    return bind(F.reverse(_extract_digits(value)), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep scan time linear
# and stack depth constant.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
    ),
    PiiType("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    PiiType("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    PiiType("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, marker="+"),
)


def find_mentions(
    texts: DataFrame, pii_types: Sequence[PiiType], context_terms: int = 0
) -> DataFrame:
    """Return one row per valid match: `doc_id`, `kind`, `start`, `end`, `value` and `context`.

    Matches are leftmost and non-overlapping within a PII type; invalid ones are not retried.
    Offsets are in code points, end exclusive. `context` holds up to `context_terms` lower-case terms
    from each side, stopping at the adjacent match of the same pattern. Duplicate rows count once.
    """
    matches_by_type = F.array(
        *(
            _extract_matches(F.col("text"), pii_type, context_terms)
            for pii_type in pii_types
        )
    )
    match_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    return (
        texts.select("doc_id", F.inline(F.flatten(F.array_compact(matches_by_type))))
        .repartition("doc_id")
        .distinct()
        .withColumn("end", F.sum("advance").over(match_window).cast("int"))
        .filter(F.col("value").isNotNull())
        .withColumn("start", F.col("end") - F.length("value"))
        .select("doc_id", "kind", "start", "end", "value", "context")
    )


def _extract_matches(text: Column, pii_type: PiiType, context_terms: int) -> Column:
    """Extract matches of one PII type, each with its end offset from the previous match's end."""

    def tokenise(gap: Column) -> Column:
        return F.regexp_extract_all(F.lower(gap), F.lit(TERM_PATTERN), 0)

    def build_match_structs(matches: Column, gaps: Column) -> Column:
        def to_struct(value: Column, index: Column) -> Column:
            terms_before = F.slice(F.reverse(tokenise(gaps[index])), 1, context_terms)
            terms_after = F.slice(tokenise(gaps[index + 1]), 1, context_terms)
            needs_context = value.isNotNull() & F.lit(context_terms > 0)
            return F.struct(
                F.lit(pii_type.name).alias("kind"),
                index.alias("number"),
                (F.length(gaps[index]) + F.length(matches[index])).alias("advance"),
                value.alias("value"),
                F.when(needs_context, F.concat(terms_before, terms_after)).alias(
                    "context"
                ),
            )

        return F.transform(
            F.transform(matches, lambda m: F.when(pii_type.is_valid(m), m)), to_struct
        )

    def annotate_matches(matches: Column) -> Column:
        gaps = F.split(text, pii_type.pattern)
        return F.when(
            F.size(matches) > 0,
            bind(gaps, lambda bound_gaps: build_match_structs(matches, bound_gaps)),
        )

    matches = F.regexp_extract_all(text, F.lit(pii_type.pattern), 0)
    return F.when(text.contains(pii_type.marker), bind(matches, annotate_matches))
