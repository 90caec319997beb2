import random

import numpy as np
import pytest

from macrolake.llm.logistic import Linear, sigmoid
from macrolake.llm.quality import CoTrainingSettings, score_documents
from macrolake.llm.queries import read_corpus_table
from macrolake.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    read_column,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_accuracy_meets_threshold(spark, corpus_dir):
    docs_df, labels_df = (
        read_corpus_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    results = index_by_doc_id(
        score_documents(
            docs_df, labels_df.filter("doc_id % 4 != 0"), ("quality", "toxic")
        )
    )
    assert len(results) == docs_df.count()
    for target, min_accuracy in ("quality", 0.97), ("toxic", 0.93):
        true_labels = read_column(corpus_dir, "labels", target)
        is_correct = [
            (results[n][f"{target}_score"] > 0.5) == true_labels[n]
            for n in true_labels
            if n % 4 == 0
        ]
        assert np.mean(is_correct) >= min_accuracy


def test_co_training_uses_metadata_to_learn_words_absent_from_labelled_data(spark):
    rng, rows = random.Random(11), []
    for doc_id in range(600):
        vocabulary = generate_words((doc_id % 2, doc_id < 200), 12)
        rows.append((doc_id, " ".join(rng.sample(vocabulary, 6)), f"site{doc_id % 2}"))
    docs_df = create_literal_df(spark, rows, "doc_id long, text string, source string")
    labels_df = create_literal_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )

    def compute_accuracy(rounds):
        settings = CoTrainingSettings(
            metadata=("source",), rounds=rounds, max_labelled=150
        )
        results = index_by_doc_id(
            score_documents(docs_df, labels_df, settings=settings)
        )
        return np.mean(
            [(results[n].quality_content_score > 0.5) == n % 2 for n in range(200, 600)]
        )

    assert compute_accuracy(rounds=0) == 0.5 and compute_accuracy(rounds=1) > 0.95


@pytest.mark.parametrize("usable", [[], [(-4, 1), (-4, 1), (-1, 1)]])
def test_scoring_handles_edge_case_texts_and_invalid_labels(spark, usable):
    invalid_labels = [(-5, None), (-3, 0), (-3, 1), (None, 1), (77, 0)]
    labels_df = create_literal_df(spark, invalid_labels + usable, LABELS_SCHEMA)
    settings = CoTrainingSettings(metadata=(), rounds=1)
    results = index_by_doc_id(
        score_documents(
            create_documents_df(spark, EDGE_CASE_TEXTS), labels_df, settings=settings
        )
    )
    assert set(results) == set(EDGE_CASE_TEXTS)
    (score,) = {row.quality_score for row in results.values()}
    assert score > 0.5 if usable else score == 0.5


def test_logistic_regression_recovers_known_coefficients():
    rng = np.random.default_rng(12)
    features = rng.normal(size=(20_000, 2))
    model = Linear.fit(
        features, rng.random(20_000) < sigmoid(features @ [2, -1] + 0.5), ridge=1
    )
    assert [*model.weights, model.bias] == pytest.approx([2, -1, 0.5], abs=0.08)
