import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macrolake.llm.batches import rebatch_by_key
from macrolake.llm.linking import (
    connected_components,
    grow_stars,
    grow_stars_in_bulk,
    star_edges,
)
from macrolake.llm.workspace import Workspace
from macrolake.sources.readers import create_literal_df
from tests.llm.support import find_connected_components
from tests.support import collect_sorted_tuples


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 30)), min_size=1))
def test_grow_stars_matches_all_pairs_components(rows):
    tiles, values = np.array(sorted(rows, key=lambda row: row[0])).T

    def are_similar(left, right):
        return (tiles[left] == tiles[right]) & (abs(values[left] - values[right]) <= 2)

    roots = grow_stars(tiles, np.zeros(len(rows), bool), are_similar)
    assert dict(enumerate(roots)) == find_connected_components(
        range(len(rows)), are_similar
    )


def test_grow_stars_compares_each_duplicate_once():
    compared_indices = []

    def always_match(left, right):
        compared_indices.extend(right)
        return np.ones(len(right), bool)

    assert not grow_stars(np.zeros(500, int), np.zeros(500, bool), always_match).any()
    assert len(compared_indices) == 499


@given(st.lists(st.integers(0, 9), min_size=1), st.integers(1, 5))
def test_rebatch_never_splits_a_key_across_chunks(keys, batch_size):
    batches = pa.table({"key": sorted(keys)}).to_batches(batch_size)
    chunks = [
        chunk["key"].to_pylist() for chunk in rebatch_by_key(iter(batches), "key", 24)
    ]
    assert sum(chunks, []) == sorted(keys)
    assert sum(len(set(chunk)) for chunk in chunks) == len(set(keys))


@pytest.mark.usefixtures("many_tasks")
def test_skewed_bucket_preserves_connectivity_with_few_edges(spark):
    rng = random.Random(1)
    values = [0] * 200 + [rng.randrange(150) for _ in range(60)] + [900, 901, 999]
    rows = [(int(value >= 900), node, value) for node, value in enumerate(values)]

    def make_matcher(payloads):
        payload_values = payloads.to_numpy()
        return (
            lambda left, right: abs(payload_values[left] - payload_values[right]) <= 3
        )

    with Workspace(spark) as workspace:
        members_df = create_literal_df(
            spark, rows, "bucket long, node long, payload long"
        )
        edges = {
            frozenset(e)
            for e in collect_sorted_tuples(
                star_edges(members_df, make_matcher, F.lit(0.1), workspace)
            )
        }
    nodes = range(len(values))
    expected = find_connected_components(
        nodes, lambda a, b: abs(values[a] - values[b]) <= 3
    )
    assert find_connected_components(nodes, lambda a, b: {a, b} in edges) == expected
    assert len(edges) < 2 * len(values)


@pytest.mark.usefixtures("many_tasks")
def test_connected_components_labels_chains_and_stars_with_min_node(spark):
    chain = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (500, 500),
    ]
    with Workspace(spark) as workspace:
        components_df = connected_components(
            create_literal_df(spark, edges, "node long, parent long"), workspace
        )
        labels = collect_sorted_tuples(components_df, "node", "component")
    star_labels = [(node, 1000) for node in [*range(1000, 1500), 2000]]
    assert labels == [(node, -100) for node in range(-100, 100)] + star_labels


@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.integers(0, 60), st.booleans()), min_size=1
    )
)
def test_grow_stars_in_bulk_matches_all_pairs_components_with_prelinked_nodes(rows):
    tiles, values, prelinked = np.array(sorted(rows, key=lambda row: row[0])).T
    prelinked = prelinked.astype(bool)

    def are_similar(left, right):
        assert (tiles[left] == tiles[right]).all() and not (
            prelinked[left] & prelinked[right]
        ).any()
        return abs(values[left] - values[right]) <= 2

    def are_linked(a, b):
        return tiles[a] == tiles[b] and (
            prelinked[a] and prelinked[b] or are_similar(a, b)
        )

    roots = grow_stars_in_bulk(tiles, prelinked, are_similar)
    assert dict(enumerate(roots)) == find_connected_components(
        range(len(rows)), are_linked
    )


@pytest.mark.parametrize("are_copies, pairs", [(True, 1999), (False, 2000 * 1999 // 2)])
def test_large_tile_is_compared_in_few_batches_of_bounded_size(are_copies, pairs):
    batch_sizes = []

    def are_similar(left, right):
        batch_sizes.append(len(right))
        return np.full(len(right), are_copies)

    roots = grow_stars_in_bulk(np.zeros(2000, int), np.zeros(2000, bool), are_similar)
    assert len(set(roots)) == (1 if are_copies else 2000)
    assert (
        sum(batch_sizes) == pairs
        and len(batch_sizes) <= 12
        and max(batch_sizes) < 600_000
    )
