import pytest
from pyspark.sql import functions as F

from macrolake.definitions import sql_definition
from macrolake.llm import queries
from macrolake.llm.decontamination import decontaminate, find_contamination
from macrolake.sources.readers import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    reference_tokenize,
    generate_text,
    run_corpus_sql,
)
from tests.support import collect_sorted_tuples

BENCHMARK_ITEMS = [
    (1, "one two three four five"),
    (1, "one two three four five"),
    (2, "Three, four; five six"),
    (3, "ha ha"),
    (4, "École"),
    (None, "no id"),
    (5, "..."),
    (6, None),
]
TEXTS = {
    1: "So: ONE two-three four five six, seven.",
    2: "one two three",
    3: "ha ha ha, école",
    4: "😀 École 😀 no id",
    5: f"{generate_text(1, 510)} two three four five {generate_text(2, 30_000)} ha ha",
    **EDGE_CASE_TEXTS,
}


@pytest.fixture
def items(spark):
    return create_literal_df(
        spark, BENCHMARK_ITEMS, "item_id long, text string"
    ).withColumn("words", F.lit(1))


def brute_force_overlap(text):
    tokens = reference_tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = reference_tokenize(item)
        for ngram in (item[n : n + 4] for n in range(max(len(item) - 3, 1)) if item):
            for start in (
                n for n in range(len(tokens)) if tokens[n : n + len(ngram)] == ngram
            ):
                matched_positions.update(range(start, start + len(ngram)))
                matched_item_ids.add(item_id)
    return len(tokens), sorted(matched_positions), sorted(matched_item_ids - {None})


def test_benchmark_overlap_matches_sql_definition(spark, corpus_dir):
    expected = sorted(run_corpus_sql(corpus_dir, sql_definition("benchmark_overlap")))
    assert (
        collect_sorted_tuples(queries.benchmark_overlap(spark, corpus_dir)) == expected
    )
    assert any(row[-1] for row in expected)


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("limit", [0, 1 << 20])
def test_contamination_matches_brute_force_with_and_without_broadcast(
    spark, items, limit
):
    result_df = find_contamination(create_documents_df(spark, TEXTS), items, 4, limit)
    assert index_by_doc_id(result_df) == {
        doc_id: (doc_id, *brute_force_overlap(text)) for doc_id, text in TEXTS.items()
    }
    assert (
        "Broadcast" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == (limit > 0)


def test_hash_collisions_do_not_cause_false_matches(spark, items, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.size)
    results = index_by_doc_id(
        find_contamination(
            create_documents_df(spark, {2: TEXTS[2], 3: TEXTS[3]}), items, 4
        )
    )
    assert (results[2].hit_words, results[3].hit_words) == ([], [0, 1, 2])


def test_decontaminate_removes_documents_or_spans(spark, items):
    docs_df = create_documents_df(spark, TEXTS)
    clean_df = decontaminate(docs_df, items, 4)
    assert (
        set(index_by_doc_id(clean_df)) == {2, *EDGE_CASE_TEXTS}
        and clean_df.columns == docs_df.columns
    )
    cleaned_texts = {
        doc_id: row.text
        for doc_id, row in index_by_doc_id(
            decontaminate(docs_df, items, 4, "spans")
        ).items()
    }
    remaining_text = f"{generate_text(1, 510)} {generate_text(2, 30_000)} "
    assert cleaned_texts == TEXTS | {
        1: "So: seven.",
        3: "école",
        4: "😀 😀 ",
        5: remaining_text,
    }
