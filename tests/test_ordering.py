"""Block-partitioned window operations match a single pass over each full group."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from macrolake.operators import ordering
from tests.support import sort_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def events():
    rng = random.Random(3)
    ids = [-(2**62), *sorted(rng.sample(range(10**13), 900)), 2**62, 2**62 + 1]
    keys = ["hot"] * 20 + [f"k{i}" for i in range(20)]
    return [(rng.choice(keys), id_, rng.choice([1] * 8 + [2, None])) for id_ in ids]


@pytest.fixture(scope="module")
def blocked(spark, events):
    df = spark.createDataFrame(events, "key string, id bigint, value int")
    return ordering.assign_range_blocks(df, F.col("id"))


def groups(events):
    return [list(rows) for _, rows in groupby(sorted(events), key=lambda row: row[0])]


def test_range_blocks_split_skewed_key_evenly_despite_outlier_ids(blocked, events):
    max_block_size = (
        blocked.groupBy("key", ordering.BLOCK).count().agg(F.max("count")).first()[0]
    )
    assert max_block_size < len(events) / 16


def test_running_total(blocked, events):
    expected = [
        (*row, total)
        for rows in groups(events)
        for row, total in zip(rows, accumulate(row[2] or 0 for row in rows))
    ]
    totals_df = ordering.with_running_total(
        blocked, "total", F.zeroifnull("value"), ["key"], ["id"]
    )
    assert collect_sorted_tuples(totals_df, "key", "id", "value", "total") == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "number", [ordering.with_stretches, ordering.with_stretches_by_block]
)
def test_numbers_runs_of_consecutive_equal_values(blocked, events, number):
    expected = []
    for rows in groups(events):
        runs = [list(run) for _, run in groupby(rows, key=lambda row: row[2])]
        previous_by_id = dict(
            zip((row[1] for row in rows), [None] + [row[2] for row in rows])
        )
        for run_number, run in enumerate(runs, 1):
            expected += [
                (row[1], run_number, len(runs), previous_by_id[row[1]]) for row in run
            ]
    numbered_df = number(blocked, F.struct("value"), ["key"], "id")
    columns = ("id", "stretch_no", "stretch_count", "previous_state.value")
    assert collect_sorted_tuples(numbered_df, *columns) == sort_rows(expected)
