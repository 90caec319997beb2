import random

import pytest

from macrolake.llm import substring_dedup
from macrolake.llm.substring_dedup import remove_repeated_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    generate_text,
    generate_words,
)


def brute_force_substring_dedup(corpus):
    """Return each document's deduplicated text by checking every span of consecutive sentences."""
    seen, deduplicated = set(), {}
    for doc_id, sentences in sorted(corpus.items()):
        duplicate_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:stop])
                num_words = sum(len(sentence.split()) for sentence in span)
                if span in seen and (
                    len(span) >= 3 and num_words >= 15 or num_words >= 30
                ):
                    duplicate_indices.update(range(start, stop))
                seen.add(span)
        deduplicated[doc_id] = "".join(
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
    return deduplicated


@pytest.mark.usefixtures("many_tasks")
def test_minimal_sentence_spans_match_brute_force(spark):
    rng = random.Random(5)
    sentence_pool = [
        f"{generate_text(size, size)}. " for size in (1, 2, 3, 6, 9, 17, 31)
    ]
    corpus = {
        doc_id: rng.choices(sentence_pool, k=rng.randrange(14)) for doc_id in range(80)
    }
    docs_df = create_documents_df(
        spark, {doc_id: "".join(sentences) for doc_id, sentences in corpus.items()}
    )
    results = index_by_doc_id(remove_repeated_spans(docs_df))
    assert {
        doc_id: row.text for doc_id, row in results.items()
    } == brute_force_substring_dedup(corpus)


def test_removes_later_duplicate_passages_and_preserves_other_text(spark):
    passage = f"{generate_text(1, 6)}. {generate_text(2, 6)}! {generate_text(3, 6)}?"
    texts = {
        1: f"First. {passage}",
        2: f"😀 Own. {passage.upper()}\nNext line. {passage} End.",
        3: passage.replace(" ", "  "),
        4: "Yes. No. Thanks.",
        5: "Yes. No. Thanks.",
        6: f"{generate_text(4, 5)}. " * 20_000,
        **EDGE_CASE_TEXTS,
    }
    results = index_by_doc_id(remove_repeated_spans(create_documents_df(spark, texts)))
    expected_changes = {
        2: "😀 Own. \nNext line. End.",
        3: "",
        6: f"{generate_text(4, 5)}. ",
    }
    assert {
        doc_id: row.text for doc_id, row in results.items()
    } == texts | expected_changes
    assert results[2].removed_spans[0] == (7, 8 + len(passage))
    assert (results[3].n_removed_chars, results[3].start) == (len(texts[3]), "other")


def test_removes_duplicate_passage_not_aligned_to_sentence_boundaries(spark):
    passage = f"{generate_text(1, 22)}. {generate_text(2, 8)}. {generate_text(3, 21)}"
    texts = {
        1: f"Before {passage} after.",
        2: f" İ😀 own {passage.upper().replace(' ', '  ')} end.",
        3: f"Line {passage}\nnext line.",
        4: f"Shorter {' '.join(passage.split()[:49])} stays.",
    }
    results = index_by_doc_id(remove_repeated_spans(create_documents_df(spark, texts)))
    expected_changes = {2: " İ😀 own end.", 3: "Line \nnext line."}
    assert {
        doc_id: row.text for doc_id, row in results.items()
    } == texts | expected_changes


@pytest.mark.usefixtures("many_tasks")
def test_anchor_based_dedup_matches_brute_force(spark):
    rng = random.Random(8)
    sources = [generate_words("source", 900), ["same"] * 900, ["a", "b", "c"] * 300]
    corpus = {doc_id: [] for doc_id in range(30)}
    seen = set()
    expected = {}
    for doc_id, words in corpus.items():
        for source in rng.choices(sources, [8, 1, 1], k=rng.randrange(4)):
            words += source[rng.randrange(800) :][
                : rng.randint(45, 90)
            ] + generate_words(rng.random(), 2)
        duplicate_indices = set()
        for start in range(len(words) - 49):
            if (span := tuple(words[start : start + 50])) in seen:
                duplicate_indices.update(range(start, start + 50))
            seen.add(span)
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]
    docs_df = create_documents_df(
        spark, {doc_id: " ".join(words) for doc_id, words in corpus.items()}
    )
    results = index_by_doc_id(remove_repeated_spans(docs_df))
    assert (
        {doc_id: row.text.split() for doc_id, row in results.items()}
        == expected
        != corpus
    )


def test_spans_are_shuffled_in_multiple_passes(spark, monkeypatch):
    span_counts = []
    original_later_stretches = substring_dedup._later_stretches

    def spy_later_stretches(spans_df, workspace):
        span_counts.append(spans_df.count())
        return original_later_stretches(spans_df, workspace)

    monkeypatch.setattr(substring_dedup, "_later_stretches", spy_later_stretches)
    text = " ".join(generate_words("passage", 400))
    results = index_by_doc_id(
        remove_repeated_spans(create_documents_df(spark, {1: text, 2: text}))
    )
    assert (results[1].text, results[2].text) == (text, "")
    assert max(span_counts) < 0.6 * sum(span_counts)
