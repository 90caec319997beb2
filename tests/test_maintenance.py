"""Test archiving, repair and sign-off on tables small enough to verify by hand."""

from datetime import date, datetime

import pytest

from macrolake.plans import silver
from macrolake.plans.gold import EXTRACT_EXPORT
from macrolake.plans.refresh import refresh_with_sign_off
from macrolake.plans.repair import repair_silver
from macrolake.sources import specs
from macrolake.sources.table import Table
from tests.support import (
    make_response_body,
    create_df,
    collect_sorted_tuples,
    write_file,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
CATALOG_ROWS = [{"series_id": "x", "economy_id": 1, "measure": "unemployment_rate"}]


@pytest.fixture
def catalog(spark):
    return create_df(spark, specs.CATALOG, CATALOG_ROWS)


def append_rows(warehouse, spec, rows):
    warehouse.table(spec).append(create_df(warehouse.spark, spec, rows))


def payload(run_id, day, *points):
    ingestion_ts = datetime(2026, 1, day)
    return {
        "run_id": run_id,
        "ingestion_ts_utc": ingestion_ts,
        "response_json": make_response_body(*points),
    }


def test_repair_is_lossless_and_idempotent(warehouse, catalog):
    append_rows(
        warehouse,
        specs.PAYLOADS,
        [payload("x", 1, ("2024-01-01", "4"), ("2024-02-01", "."))],
    )
    append_rows(warehouse, specs.SERIES, [{"series_id": "x"}])
    rows = [
        {"observation_date": JANUARY, "observation_value": 9, "source_raw_id": 1},
        {"observation_date": JANUARY, "observation_value": 4, "source_raw_id": 1},
        {"observation_date": FEBRUARY, "observation_value": 5, "source_raw_id": 1},
        {
            "series_id": "new",
            "observation_date": MARCH,
            "observation_value": 6,
            "source_raw_id": 7,
        },
        {"series_id": "lost"},
    ]
    append_rows(warehouse, specs.OBSERVATIONS, rows)
    actions = collect_sorted_tuples(
        repair_silver(warehouse, catalog), "obs_id", "repair_action", "series_added"
    )
    assert [row[1] for row in actions] == [
        "duplicate",
        "kept",
        "restored",
        "kept",
        "undated",
    ]
    assert [obs_id for obs_id, _, series_added in actions if series_added] == [4]
    repaired_rows = collect_sorted_tuples(
        warehouse.read(specs.OBSERVATIONS), "obs_id", "observation_value", "is_missing"
    )
    assert repaired_rows == [(2, 4, False), (3, None, True), (4, 6, False)]
    quarantine_df = warehouse.read(specs.QUARANTINED_OBSERVATIONS)
    assert collect_sorted_tuples(quarantine_df, "obs_id", "observation_value") == [
        (1, 9),
        (5, None),
    ]
    assert collect_sorted_tuples(warehouse.read(specs.SERIES), "series_id") == [
        ("new",),
        ("x",),
    ]
    rerun_df = repair_silver(warehouse, catalog)
    assert (
        collect_sorted_tuples(rerun_df, "repair_action", "series_added")
        == [("kept", False)] * 3
    )


def test_strict_refresh_stops_on_failed_check_and_preserves_existing_extract(
    spark, warehouse, catalog, tmp_path
):
    warehouse.export(EXTRACT_EXPORT).publish(spark.range(1), "id")
    points = ("2024-01-01", "4"), ("2024-02-01", "n/a")
    response = {"http_status_code": 200, "response_json": make_response_body(*points)}
    landing_path = write_file(
        tmp_path / "landing.parquet", specs.FETCH_RESPONSES, [response]
    )

    def read_extract_columns():
        return spark.read.csv(
            warehouse.export(EXTRACT_EXPORT).path, header=True
        ).columns

    report_df, published = refresh_with_sign_off(
        warehouse, landing_path, catalog, strict=True
    )
    assert (
        not published and read_extract_columns() == ["id"] and report_df.count() == 13
    )
    assert collect_sorted_tuples(report_df.filter("NOT passed")) == [
        ("unflagged_nulls", "silver", 0, 1, False)
    ]
    assert (
        collect_sorted_tuples(report_df.filter("passed IS NULL"), "stage")
        == [("gold",)] * 4
    )

    report_df, published = refresh_with_sign_off(warehouse, None, catalog)
    assert published and "stress_index" in read_extract_columns()
    failed_df = report_df.filter("passed IS NOT TRUE")
    assert collect_sorted_tuples(failed_df) == [
        ("unflagged_nulls", "silver", 1, 1, False)
    ]
    assert warehouse.read(specs.SIGN_OFFS).count() == 26
