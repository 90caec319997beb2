import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from macrolake.llm import language_id, queries
from macrolake.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    generate_text,
    read_column,
    generate_words,
    write_corpus,
)

LANGUAGES = [f"l{i}" for i in range(11)]


def generate_language_text(language, seed, num_words=60):
    return " ".join(
        random.Random(seed).choices(generate_words(language, 80), k=num_words)
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (n, generate_language_text(LANGUAGES[n % 11], n), LANGUAGES[n % 11])
        for n in range(111)
    ]
    rows += [(200, None, "silent"), (201, generate_text(1, 50), None)]
    return create_literal_df(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def filters(training):
    return language_id.train_filters(training)


def test_predicts_language_of_held_out_documents(spark, corpus_dir):
    true_labels = read_column(corpus_dir, "documents", "lang")
    predictions = index_by_doc_id(queries.document_languages(spark, corpus_dir))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert (
        np.mean(
            [
                predictions[doc_id].lang_pred == true_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        > 0.98
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, generate_text(n, 9), f"fold{zlib.crc32(b'%d' % n) % 4}") for n in range(40)
    ]
    predictions = index_by_doc_id(
        queries.document_languages(spark, write_corpus(tmp_path, documents=rows))
    )
    assert {row.lang_pred for row in predictions.values()} == {
        "fold0",
        "fold1",
        "fold3",
    }


def test_handles_more_than_eight_languages_and_edge_case_texts(spark, filters):
    texts = {
        n: generate_language_text(language, -n, 8).upper()
        for n, language in enumerate(LANGUAGES)
    }
    mixed_language_text = f"{generate_language_text('l1', 1, 5000)} {generate_language_text('l9', 1, 9000)}"
    docs_df = create_documents_df(
        spark, texts | EDGE_CASE_TEXTS | {20: mixed_language_text, 21: "12 345"}
    )
    predictions = index_by_doc_id(language_id.identify_languages(docs_df, filters))
    assert [predictions[n].lang_pred for n in [*texts, 20]] == [*LANGUAGES, "l9"]
    assert {predictions[n][1:] for n in (-5, -4, -3, -2, 21)} == {("und", 0)}
    assert predictions[-1][1:] == ("l0", 0) and sorted(filters.languages) == sorted(
        LANGUAGES
    )
    assert predictions[20].score < 9000 / 14_000
    identified_df = language_id.drop_unidentified(
        docs_df, filters, predictions[20].score
    )
    assert (
        set(index_by_doc_id(identified_df)) == {*texts, 20}
        and identified_df.columns == docs_df.columns
    )


def test_scores_correct_for_false_positives_in_small_filters(training, filters):
    small_filters = language_id.train_filters(
        training, language_id.FilterSettings(slot_bits=12)
    )
    # Avoid repeated words: a repeated n-gram gets the same filter result, correlating the errors.
    texts = [
        generate_text("foreign", 3000),
        f"{generate_text('l3', 80)} {generate_text('foreign', 240)}",
    ]
    assert (
        small_filters.false_positive_rates.min()
        > 0.2
        > 1000 * filters.false_positive_rates.max()
    )
    assert small_filters.shares(texts) == pytest.approx(filters.shares(texts), abs=0.05)


def test_scores_are_independent_of_other_texts_in_batch(filters):
    texts = ["ab", "", generate_language_text("l2", 3), "z"]
    assert filters.shares(texts).tolist() == [
        filters.shares([text])[0].tolist() for text in texts
    ]


def test_language_is_undetermined_without_training_labels(spark):
    docs_df = create_documents_df(spark, {1: "text"}).withColumn(
        "lang", F.lit(None).cast("string")
    )
    predictions_df = language_id.identify_languages(
        docs_df, language_id.train_filters(docs_df)
    )
    assert index_by_doc_id(predictions_df) == {1: (1, "und", 0)}
