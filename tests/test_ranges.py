"""Large tables are merged and written in partitions of bounded size, with few shuffles."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from macrolake.analytics import baseline
from macrolake.definitions import sql_definition
from macrolake.operators import merge, skew, staging
from macrolake.plans.repair import compute_repair_actions
from macrolake.plans.silver import preview_load
from macrolake.quality import constraints, fact
from macrolake.registry import available_queries
from macrolake.sources import ranges, specs
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.table import Table
from tests.support import (
    assert_same_rows,
    make_response_body,
    make_daily_rows,
    create_df,
    get_physical_plan,
    run_sql,
    settings,
    collect_sorted_tuples,
)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 200)


@pytest.fixture
def history(spark):
    """Return 20 series of 100 daily observations each, in a single partition."""
    df = spark.range(0, 2000, 1, 1).selectExpr(
        "id AS obs_id",
        "string(id div 100) AS series_id",
        "date_from_unix_date(int(id % 100)) AS observation_date",
        "id AS observation_value",
        "'D' AS native_frequency",
        "'a' AS run_id",
    )
    return specs.OBSERVATIONS.conform(df)


def get_max_partition_size(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("small_tasks")
def test_merge_colocates_adjacent_keys_in_bounded_partitions(history):
    staged_df = history.drop("obs_id").withColumns(
        {"source_raw_id": F.lit(1).cast("bigint"), "element_pos": F.lit(0)}
    )
    decisions_df = merge.compute_merge_decisions(history, staged_df, None)
    series_partitions = collect_sorted_tuples(
        decisions_df.select("series_id", F.spark_partition_id())
    )
    assert len(series_partitions) == 2000 and len(set(series_partitions)) < 200
    assert len({partition_id for _, partition_id in series_partitions}) >= 20


def test_upsert_shuffles_table_once(warehouse, history):
    merged_df = warehouse.table(specs.OBSERVATIONS)._merged(
        history, history.filter("obs_id < 9"), None
    )
    assert get_physical_plan(merged_df).count(
        "Exchange"
    ) == 1 and "Join" not in get_physical_plan(merged_df)


@pytest.mark.parametrize("rows_per_task", [2, 100])
def test_merge_by_key_preserves_null_keys_and_unmatched_duplicates(
    spark, monkeypatch, rows_per_task
):
    def create_notes_df(values):
        return spark.sql(f"SELECT * FROM VALUES {values} AS notes(id, note)")

    monkeypatch.setattr(ranges, "ROWS_PER_TASK", rows_per_task)
    target_df = create_notes_df(
        "(1, 'a'), (1, 'b'), (2, 'c'), (2, 'd'), (3, 'e'), (NULL, 'f')"
    )
    upserts_df = create_notes_df("(2, 'g'), (4, 'h'), (NULL, 'i')")
    deletes_df = create_notes_df("(3, ''), (4, ''), (5, '')")
    result = collect_sorted_tuples(
        ranges.merge_by_key(target_df, upserts_df, ["id"], [], deletes_df)
    )
    assert result == [(1, "a"), (1, "b"), (2, "g"), (4, "h"), (None, "f"), (None, "i")]


@pytest.mark.usefixtures("small_tasks")
def test_join_merge_actions_bounds_partition_size(history):
    changes_df = history.filter("obs_id < 9").withColumn(
        "merge_action", F.lit("UPDATE")
    )
    joined_df = merge.join_merge_actions(history, changes_df, ["obs_id"])
    expected = [(obs_id, "UPDATE" if obs_id < 9 else "NONE") for obs_id in range(2000)]
    assert collect_sorted_tuples(joined_df, "obs_id", "merge_action") == expected
    assert get_max_partition_size(joined_df) < 300


@pytest.mark.parametrize(
    "name",
    [
        "stream_silver_load",
        "warehouse_full_refresh",
        "silver_load_counts",
        "silver_replay_run",
    ],
)
def test_range_partitioned_loads_match_reference_sql(
    spark, data_dirs, monkeypatch, name
):
    monkeypatch.setattr(ranges, "task_count", lambda df: 3)
    expected = run_sql(data_dirs["awkward"], sql_definition(name))[1]
    assert_same_rows(
        collect_sorted_tuples(available_queries()[name](spark, data_dirs["awkward"])),
        expected,
    )


@pytest.mark.parametrize("group_rows", [1, 1000])
def test_repair_of_few_invalid_records_avoids_full_row_shuffle(
    spark, monkeypatch, group_rows
):
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", group_rows)
    rows = (
        make_daily_rows("x", [1, 2])
        + make_daily_rows("x", [3])
        + make_daily_rows("y", [4])
    )
    observations_df = create_df(spark, specs.OBSERVATIONS, rows)
    payloads_df = create_df(spark, specs.PAYLOADS, [])
    actions_df = compute_repair_actions(observations_df, payloads_df)
    assert "Exchange hashpartitioning" not in get_physical_plan(actions_df)
    expected = [(1, "duplicate"), (2, "kept"), (3, "kept"), (4, "kept")]
    assert collect_sorted_tuples(actions_df, "obs_id", "repair_action") == expected


@pytest.mark.usefixtures("small_tasks")
def test_preview_load_uses_range_partitioning(spark, warehouse, history):
    warehouse.table(specs.OBSERVATIONS).replace(history)
    revision = {
        "series_id": "0",
        "response_json": make_response_body(("1970-01-01", "7")),
    }
    warehouse.table(specs.PAYLOADS).append(create_df(spark, specs.PAYLOADS, [revision]))
    preview_df = preview_load(warehouse, create_df(spark, specs.CATALOG, []))
    assert "rangepartitioning(series_id" in get_physical_plan(preview_df)
    assert collect_sorted_tuples(preview_df, "obs_id", "observation_value") == [
        (n, n or 7) for n in range(2000)
    ]


@pytest.mark.usefixtures("small_tasks")
@pytest.mark.parametrize("write", ["append", "replace"])
def test_sorted_bucket_writes_bound_rows_per_file(warehouse, history, write):
    table = warehouse.table(specs.OBSERVATIONS)
    getattr(table, write)(history.withColumn("series_id", F.lit("x")))
    row_counts = [
        fragment.count_rows() for fragment in pq.ParquetDataset(table.path).fragments
    ]
    assert sum(row_counts) == 2000 and max(row_counts) < 300


@pytest.mark.usefixtures("small_tasks")
def test_rebuild_selects_latest_versions_in_bounded_partitions(spark):
    points = [
        (row["observation_date"].isoformat(), "1")
        for row in make_daily_rows("x", range(1000))
    ]
    payloads_df = create_df(
        spark, specs.PAYLOADS, [{"response_json": make_response_body(*points)}] * 2
    )
    current_df = staging.get_current_observations(staging.parse_payloads(payloads_df))
    assert (
        collect_sorted_tuples(current_df, "source_raw_id", "payload_count")
        == [(2, 2)] * 1000
    )
    assert get_max_partition_size(current_df) < 300


@pytest.mark.usefixtures("small_tasks")
def test_baseline_shuffles_once_unless_series_is_skewed(spark, history, monkeypatch):
    df = history.withColumn("series_id", F.least("series_id", F.lit("5")))
    with ScratchDir(spark) as scratch:
        assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
            baseline._summarise_with_skew_handling(df, 5, 1, scratch)
        )
    expected = collect_sorted_tuples(baseline.robust_baseline(df))
    monkeypatch.setattr(skew, "MAX_GROUP_ROWS", 100)
    assert collect_sorted_tuples(baseline.robust_baseline(df)) == expected


def test_duplicate_date_count_is_prefiltered_by_bitmask(spark, history):
    extra_keys = [
        ("0", 63),
        ("0", 64),
        ("0", 64),
        ("x", -1),
        ("x", -1),
        ("x", 63),
        ("x", -65),
    ]
    extra_keys += [(None, 1), (None, 1), ("x", None), ("x", None)]
    extra_df = spark.createDataFrame(extra_keys, "series_id string, day int")
    observations_df = history.select(staging.OBSERVATION_KEY).union(
        extra_df.select("series_id", F.date_from_unix_date("day"))
    )

    def read_table(spec):
        return (
            observations_df
            if spec == specs.OBSERVATIONS
            else create_df(spark, spec, [])
        )

    report_df = constraints.constraint_violations(read_table, ["observation_key"])
    assert "LeftSemi, BuildRight" in get_physical_plan(report_df)
    assert collect_sorted_tuples(report_df, "rows_checked", "violations") == [(2011, 7)]


@pytest.mark.usefixtures("small_tasks")
def test_monthly_reconciliation_partition_count_scales_with_table_size(spark, history):
    catalog_row = {"series_id": "0", "measure": "dff_avg"}
    fact_df = create_df(spark, specs.FACT, [])
    catalog_df = create_df(spark, specs.CATALOG, [catalog_row])
    reconciled_df = fact.reconcile_measures(fact_df, history, catalog_df)
    assert f", {ranges.task_count(history)}), REPARTITION_BY_NUM" in get_physical_plan(
        reconciled_df
    )
    assert collect_sorted_tuples(reconciled_df, "silver_value") == [
        (15,),
        (44.5,),
        (74,),
        (94.5,),
    ]


def test_flatten_for_merge_keeps_positions_only_for_payloads_with_duplicate_dates(
    spark,
):
    first = ("1970-01-01", "1")
    second = ("1970-01-02", "2")
    duplicate = ("1970-01-01", "3")
    rows = [
        {"response_json": make_response_body(first, second)},
        {"response_json": make_response_body(first, duplicate)},
    ]
    staged_df = staging.flatten_for_merge(
        staging.parse_payloads(create_df(spark, specs.PAYLOADS, rows))
    )
    expected = [(1, 1, 0), (1, 2, 0), (2, 1, 0), (2, 3, 1)]
    assert (
        collect_sorted_tuples(
            staged_df, "source_raw_id", "observation_value", "element_pos"
        )
        == expected
    )


def test_increasing_ids_compress_below_one_byte_each_in_tables_and_scratch_files(
    spark, warehouse, history
):
    table = warehouse.table(specs.OBSERVATIONS)
    table.replace(history, buckets=1)
    with ScratchDir(spark) as scratch:
        for df in (table.read(), scratch.keep(history)):
            id_chunks = [
                pq.read_metadata(path).row_group(0).column(0)
                for path in df.inputFiles()
            ]
            assert sum(chunk.num_values for chunk in id_chunks) == 2000
            assert sum(chunk.total_compressed_size for chunk in id_chunks) < 2000
