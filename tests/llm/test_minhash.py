import random

import numpy as np
import pytest

from macrolake.llm import minhash, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    find_connected_components,
    create_documents_df,
    generate_text,
    read_column,
    generate_words,
)
from tests.support import collect_sorted_tuples


def brute_force_clusters(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }

    def are_similar(a, b):
        overlap = len(shingles[a] & shingles[b])
        return overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        )

    labels = find_connected_components(texts, are_similar)
    return {n: (n, len(shingles[n]), labels[n], labels[n] == n) for n in texts}


def test_near_duplicates_report_matches_brute_force(spark, corpus_dir):
    expected = brute_force_clusters(read_column(corpus_dir, "documents", "text"), 2)
    assert index_by_doc_id(queries.near_duplicates(spark, corpus_dir)) == expected


def test_clusters_borderline_transitive_skewed_and_edge_case_texts(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_SIGNATURES_PER_BLOCK", 8)
    monkeypatch.setattr(minhash, "_TEXTS_PER_BLOCK", 8)
    chain_words = generate_words("chain", 400)
    original = generate_words("crowd", 100)
    rng = random.Random(3)
    texts = {
        1: "a b c d e",
        2: "A\tb  c\nd e f",
        3: "g h i j",
        4: "g h i j k",
        5: "Word",
        6: "word ",
        7: "É x",
        8: "é x",
        9: "p\xa0q",
        10: "p q",
        **EDGE_CASE_TEXTS,
        **{100 - n: " ".join(chain_words[8 * n :][:100]) for n in range(30)},
    }
    for doc_id in range(200, 300):
        edited = [f"new{doc_id}" if rng.random() < 0.04 else word for word in original]
        texts[doc_id] = " ".join(edited)
    settings = minhash.MinHashSettings(shingle_words=2)
    results = index_by_doc_id(
        minhash.near_duplicate_groups(create_documents_df(spark, texts), settings)
    )
    assert results == brute_force_clusters(texts, 2)
    assert [results[n].component_id for n in (2, 4, 6, 8, 10, 100, -4)] == [
        1,
        4,
        5,
        8,
        10,
        71,
        -4,
    ]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    docs_df = create_documents_df(
        spark, {1: text, 2: f"{text} more", 3: generate_text(2, 200), 4: None, 5: None}
    )
    deduplicated_df = minhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [(1,), (3,), (4,), (5,)]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signatures_estimate_jaccard_similarity_even_when_most_bins_are_empty(size):
    probes, matches = minhash.probe_table(240), []
    for trial in range(40):
        words = [f"{trial}.{n}" for n in range(4 * size)]
        texts = " ".join(words[: 3 * size]), " ".join(words[size:])
        first, second = (
            minhash.signature(minhash.shingle_set(t, 1), probes) for t in texts
        )
        matches += [a == b for a, b in zip(first, second)]
    assert np.mean(matches) == pytest.approx(0.5, abs=0.03)
