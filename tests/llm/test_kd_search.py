import math

import numpy as np
import pytest

from macrolake.definitions import sql_definition
from macrolake.llm import kd_search, queries
from macrolake.llm.kd_search import SearchSettings, top_k
from macrolake.sources.readers import create_literal_df
from tests.llm.support import run_corpus_sql, write_corpus
from tests.support import collect_sorted_tuples


def test_nearest_vectors_matches_sql_definition(spark, corpus_dir):
    expected = sorted(run_corpus_sql(corpus_dir, sql_definition("nearest_vectors")))
    assert (
        collect_sorted_tuples(queries.nearest_vectors(spark, corpus_dir))
        == expected
        != []
    )


def test_invalid_vectors_are_excluded_and_quantization_rounds_down(spark, tmp_path):
    rows = [(0, [1, -0.001]), (1, [0.5, 1]), (2, [0.5, 1]), (3, [0, 0]), (None, [1, 1])]
    rows += [(50, None), (100, [1, None]), (150, [math.nan, 1]), (4, [math.inf, 1])]
    results = collect_sorted_tuples(
        queries.nearest_vectors(spark, write_corpus(tmp_path, embeddings=rows))
    )
    assert results == [(0, 1, 1, 32512), (0, 2, 2, 32512), (0, 3, 3, 0)]


@pytest.mark.parametrize(
    ("metric", "number"), [("inner_product", "int"), ("euclidean", "double")]
)
def test_top_k_matches_brute_force_with_many_shards_and_ties(spark, metric, number):
    points = np.random.default_rng(6).integers(-3, 4, (600, 3))
    points[::3] = points[0]
    rows = [(vec_id, point.tolist(), 0) for vec_id, point in enumerate(points)]
    schema = f"vec_id long, embedding array<{number}>, shard int"
    vectors_df = create_literal_df(spark, rows + rows[:9], schema)
    settings = SearchSettings(4, metric, shard_rows=30, query_rows=25, leaf_rows=4)
    expected = []
    for query_id in range(0, 600, 10):
        distances = ((points - points[query_id]) ** 2).sum(axis=1)
        scores = points @ points[query_id] if metric == "inner_product" else -distances
        neighbor_ids = sorted(
            set(range(600)) - {query_id}, key=lambda n: (-scores[n], n)
        )[:4]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(neighbor_ids, 1)
        ]
    assert (
        collect_sorted_tuples(
            top_k(vectors_df.filter("vec_id % 10 = 0"), vectors_df, settings)
        )
        == expected
    )


def test_scores_are_exact_for_large_values_and_ragged_vectors(spark):
    large_value = 2**31
    rows = [
        (0, [large_value, 1]),
        (1, [large_value, 1]),
        (2, [large_value, 2]),
        (3, [2**40]),
        (4, []),
        (5, [0, -1, 9]),
    ]
    vectors_df = create_literal_df(spark, rows, "vec_id long, embedding array<long>")
    results = collect_sorted_tuples(
        top_k(vectors_df.filter("vec_id = 0"), vectors_df), "rank", "vec_id", "score"
    )
    expected_scores = [
        (3, 2**63 - 1),
        (2, large_value**2 + 2),
        (1, large_value**2 + 1),
        (4, 0),
        (5, -1),
    ]
    assert [row[1:] for row in results] == expected_scores


@pytest.mark.parametrize("metric", ["inner_product", "euclidean"])
def test_search_prunes_most_leaves_in_low_dimensions(monkeypatch, metric):
    leaf_scans = []
    original_score_fn = kd_search._scores
    monkeypatch.setattr(
        kd_search,
        "_scores",
        lambda *args: leaf_scans.append(1) or original_score_fn(*args),
    )
    points = np.random.default_rng(7).normal(size=(8192, 3))
    settings = SearchSettings(5, metric, leaf_rows=16)
    kd_search.search_tree(points, points[:1], np.array([-math.inf]), settings)
    assert 0 < len(leaf_scans) < 512 / 10
