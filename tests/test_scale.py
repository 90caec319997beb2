"""Tests for physical plan properties that affect performance on a cluster."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from macrolake.analytics.seasonality import seasonal_adjustment
from macrolake.definitions import sql_definition
from macrolake.operators import observations, responses, skew, staging
from macrolake.registry import available_queries
from macrolake.reports.queries import SPOT_CHECK_SLICES
from macrolake.reports.series import get_slice_observations
from macrolake.sources.readers import read_table, read_tables
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import CATALOG, FETCH_RESPONSES, OBSERVATIONS, PAYLOADS
from tests.support import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    run_sql,
    settings,
    collect_sorted_tuples,
)

QUERIES = available_queries()
READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if not re.search("plans|streaming", query.__module__)
]

# Spark defaults, with size thresholds scaled down to match the test data.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


def get_shuffle_partitionings(column: str, df) -> list[str]:
    """Return the partitioning of each shuffle whose input includes `column`."""
    formatted_plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return re.findall(
        rf"\) Exchange\nInput .*\b{column}#.*\nArguments: (\w+\(?\w*)", formatted_plan
    )


@pytest.fixture
def plan(spark, data_dirs):
    """Yield a function that returns a query's physical plan.

    Automatic broadcast joins are disabled to simulate large tables.
    """
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, large_table_conf):
        yield lambda name: get_physical_plan(QUERIES[name](spark, data_dirs["awkward"]))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_has_no_cartesian_joins_or_row_wise_python_udfs(plan, name):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan(name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "bad_payloads",
        "series_metadata",
        "revision_history",
        "release_delay",
        "lineage_audit",
    ],
)
def test_response_json_is_parsed_once(plan, name):
    assert plan(name).count("from_json(") == 1


@pytest.mark.parametrize("name", ["pending_runs", "constraint_violations"])
def test_unused_response_json_column_is_pruned(plan, name):
    assert "response_json" not in plan(name)


@pytest.mark.parametrize(
    "name",
    ["recent_run_log", "stress_ranking", "spot_check_sample", "final_status_by_run"],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.usefixtures("plan")
def test_date_range_filters_are_pushed_down(spark, data_dirs):
    tables = read_tables(spark, data_dirs["awkward"], OBSERVATIONS, CATALOG)
    observations_df = get_slice_observations(*tables, SPOT_CHECK_SLICES)
    assert "GreaterThanOrEqual(observation_date,2025-01-01)" in get_physical_plan(
        observations_df
    )


def test_join_aggregate_splits_skewed_key(spark):
    df = spark.range(0, 90_000, 1, 8).select(
        "id", F.expr("IF(id % 3 = 0, 0, id % 999) AS key")
    )
    with settings(spark, SMALL_CLUSTER_CONF):
        joined_df = skew.join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name", ["revision_history", "silver_load_counts", "silver_replay_run"]
)
def test_skewed_series_results_match_reference_sql(spark, data_dirs, monkeypatch, name):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 20)
    expected = run_sql(data_dirs["awkward"], sql_definition(name))[1]
    assert_same_rows(
        collect_sorted_tuples(QUERIES[name](spark, data_dirs["awkward"])), expected
    )


def test_skew_detection_by_date_flags_only_series_with_a_skewed_date(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 20)
    df = spark.range(100).selectExpr(
        "IF(id < 50, 'long', 'repeated') AS series_id", "least(id, 50) AS day"
    )
    with ScratchDir(spark) as scratch:
        assert collect_sorted_tuples(skew.find_skewed_series(df, scratch)) == [
            ("long",),
            ("repeated",),
        ]
        assert collect_sorted_tuples(skew.find_skewed_series(df, scratch, "day")) == [
            ("repeated",)
        ]
        assert skew.find_skewed_series(df.filter("day < 50"), scratch, "day") is None


def test_series_filter_is_pushed_down_or_broadcast_only_when_small(spark, monkeypatch):
    monkeypatch.setattr(observations, "MAX_SERIES_FILTER_BYTES", 20_000)
    df = spark.range(1000).selectExpr("string(id) AS series_id")
    with ScratchDir(spark) as scratch:
        pushdown_df, broadcast_df, unfiltered_df = (
            observations.build_series_filter(df.limit(size), scratch)(df)
            for size in (10, 200, 900)
        )
        assert pushdown_df.count() == 10 and "Join" not in get_physical_plan(
            pushdown_df
        )
        assert broadcast_df.count() == 200 and "BroadcastHashJoin" in get_physical_plan(
            broadcast_df
        )
        assert unfiltered_df is df


def test_rebuild_distributes_skewed_series_across_partitions(spark):
    payloads_df = spark.range(0, 3000, 1, 8).selectExpr(
        "id AS raw_id",
        "string(id div 10) AS run_id",
        "string(IF(id % 3 = 0, 0, id)) AS series_id",
        """format_string('{"observations": [{"date": "%s"}]}', string(date_from_unix_date(int(id))))
            AS response_json""",
    )
    with settings(spark, SMALL_CLUSTER_CONF), ScratchDir(spark) as scratch:
        parsed_df = scratch.keep(staging.parse_payloads(PAYLOADS.conform(payloads_df)))
        rebuilt_df = staging.rebuild_observations(
            parsed_df, create_df(spark, CATALOG, [{"series_id": "0"}])
        )
        assert get_shuffle_partitionings("dates", rebuilt_df) == [
            "hashpartitioning(coalesce"
        ]
        current_df = staging.get_current_observations(parsed_df).select(
            "*", F.spark_partition_id()
        )
        assert (
            len({row[-1] for row in current_df.collect() if row.series_id == "0"}) > 8
        )


def test_seasonal_adjustment_splits_skewed_series(spark):
    observations_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS obs_id",
        "string(IF(id % 3 = 0, 0, id % 500)) AS series_id",
        "date_from_unix_date(int(id % 40)) AS observation_date",
        "decimal(id) AS observation_value",
        "false AS is_missing",
    )
    catalog_rows = [
        {"series_id": str(i), "seasonal_adjustment": "NSA"} for i in range(500)
    ]
    with settings(spark, SMALL_CLUSTER_CONF):
        adjusted_df = seasonal_adjustment(
            observations_df, create_df(spark, CATALOG, catalog_rows)
        )
        assert adjusted_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(adjusted_df)


@pytest.mark.usefixtures("plan")
def test_parsed_arrays_shuffle_once_and_only_duplicate_responses_shuffle_bodies(
    spark, data_dirs, monkeypatch
):
    staged_df = QUERIES["staged_observations"](spark, data_dirs["awkward"])
    assert get_shuffle_partitionings("dates", staged_df) == [
        "hashpartitioning(source_raw_id"
    ]
    monkeypatch.setattr(responses, "spread_scan", lambda df: df)
    with ScratchDir(spark) as scratch:
        responses_df = read_table(spark, data_dirs["awkward"], FETCH_RESPONSES)
        deduplicated_df = responses.deduplicate_responses(responses_df, scratch)
        assert get_shuffle_partitionings(
            "(?:response_json|first)", deduplicated_df
        ) == ["hashpartitioning(response_id"]
        assert re.search(
            r"(?s)LeftAnti.*Exchange hashpartitioning.*LeftSemi",
            get_physical_plan(deduplicated_df),
        )


@pytest.mark.usefixtures("plan")
@pytest.mark.parametrize(
    "name", ["month_mean_vs_last", "monthly_grain_check", "reconcile_measures"]
)
def test_month_and_series_filters_are_pushed_down(spark, data_dirs, name):
    filtered_df = QUERIES[name](
        spark, data_dirs["awkward"], ["a", "b"], date(2024, 12, 31)
    )
    assert "LessThan(observation_date,2025-01-01)" in get_physical_plan(filtered_df)
    assert "In(series_id, [a,b])" in get_physical_plan(filtered_df)
