"""PII sanitisation tests. All names, addresses, card numbers and phone numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from macrolake.llm import queries
from macrolake.llm.sanitisation import DisclosureSettings, sanitise
from macrolake.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    generate_text,
    read_column,
    write_corpus,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        digit * (1 + pos % 2)
        for pos, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        12 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in luhn_terms) % 10 == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    spans = sorted(
        (match.start(), rule_idx, kind, match.end())
        for rule_idx, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialised_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = Counter(span[2] for span in spans)
    return (
        *(counts[kind] for kind in REFERENCE_PII_RULES),
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
    )


def test_pii_report_matches_reference_patterns(spark, corpus_dir, tmp_path):
    rng = random.Random(9)
    fragments = [
        "a@b.c",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "0",
        "1",
        "25",
        "256",
        "😀",
        "(",
        "1.2.3.",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "00000000000",
        "\n",
        "0.09.199",
    ]
    texts = [*read_column(corpus_dir, "documents", "text").values(), None, ""]
    texts += ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    texts += [
        "1 " * 50_000,
        "a@b" + ".c" * 50_000,
        "+1" + "-" * 50_000,
        "1.1.1.1, " * 5000,
    ]
    input_dir = write_corpus(tmp_path, documents=enumerate(texts))
    results = index_by_doc_id(queries.personal_data(spark, input_dir))
    assert [results[n][1:6] for n in range(len(texts))] == list(map(brute_force, texts))


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    identifying_text = "the oboist Zorblat of Quillby born 1987"
    texts = {
        n: f"{generate_text(n, 3)} {identifying_text} z@example.com" for n in range(8)
    }
    texts |= {n: "the copied note of copy@example.com" for n in range(10, 15)}
    texts |= {
        n: f"the village musician {generate_text(n, 5)} of 19{n} born"
        for n in range(20, 80)
    }
    texts |= {8: "Ask ZORBLAT.", 9: "Call +4111 1111 1117 now", **EDGE_CASE_TEXTS}
    taxonomy_rows = [("oboist", ["wind player", "musician"]), ("quillby", ["village"])]
    taxonomy_df = create_literal_df(
        spark, taxonomy_rows, "term string, broader array<string>"
    )
    results = index_by_doc_id(
        sanitise(
            create_documents_df(spark, texts),
            DisclosureSettings(threshold=0.9),
            taxonomy_df,
        )
    )

    sanitised_text = "the musician [REDACTED] of village born 19xx [EMAIL]"
    expected_changes = {n: f"{generate_text(n, 3)} {sanitised_text}" for n in range(8)}
    expected_changes |= {n: "the copied note of [EMAIL]" for n in range(10, 15)}
    expected_changes |= {8: "Ask [REDACTED].", 9: "Call [PHONE] now"}
    assert {
        doc_id: row.text for doc_id, row in results.items()
    } == texts | expected_changes
    assert [span.kind for span in results[9].spans] == ["phone", "card"]
    assert (results[8].spans, results[-5].spans) == (
        [(4, 11, "term", "[REDACTED]")],
        [],
    )


@pytest.mark.usefixtures("many_tasks")
def test_disclosure_risk_uses_corpus_wide_counts(spark):
    rng, corpus = random.Random(10), {}
    for doc_id in range(300):
        entity = rng.randrange(12)
        terms = [
            f"t{int(rng.gauss(4 * entity, 1 + entity / 2)) % 48}" for _ in range(4)
        ]
        corpus[doc_id] = (entity if doc_id % 5 else None, terms)
    entity_doc_counts = Counter(entity for entity, _ in corpus.values())
    term_doc_counts = Counter(
        term for _, terms in corpus.values() for term in set(terms)
    )
    cooccurrences = defaultdict(list)
    for entity, terms in corpus.values():
        for term in set(terms) if entity is not None else ():
            cooccurrences[entity, term].append(tuple(terms))
    expected = {
        term
        for (entity, term), contexts in cooccurrences.items()
        if len(set(contexts)) >= 3
        and math.log(
            300 * len(contexts) / entity_doc_counts[entity] / term_doc_counts[term]
        )
        >= 0.7 * math.log(300 / entity_doc_counts[entity])
    }
    texts = {
        doc_id: " ".join(terms)
        + (f" user{entity}@example.com" if entity is not None else "")
        for doc_id, (entity, terms) in corpus.items()
    }
    results = index_by_doc_id(
        sanitise(create_documents_df(spark, texts), DisclosureSettings(threshold=0.7))
    )
    for doc_id, (_, terms) in corpus.items():
        flagged = [
            texts[doc_id][s.start : s.end]
            for s in results[doc_id].spans
            if s.kind == "term"
        ]
        assert flagged == [term for term in terms if term in expected]
    assert 0 < len(expected) < len(term_doc_counts)
