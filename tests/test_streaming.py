"""Streaming queries produce correct results after mid-batch failures and out-of-order input."""

from datetime import datetime
from functools import partial
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from macrolake.sources import specs
from macrolake.sources.readers import stream_files
from macrolake.sources.table import Table
from macrolake.streaming import monitors, monthly_means
from macrolake.streaming.bronze import stream_bronze
from macrolake.streaming.silver import stream_silver
from tests.support import (
    make_response_body,
    create_df,
    collect_sorted_tuples,
    write_file,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new landing file and runs a stream to completion."""
    file_counter = count()

    def ingest(start_query, spec, *rows):
        write_file(tmp_path / "landing" / f"{next(file_counter)}.parquet", spec, rows)
        start_query(
            stream_files(spark, str(tmp_path / "landing"), spec)
        ).awaitTermination()

    return ingest


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like `deliver`, but fail the micro-batch right after it writes to the given table."""

    def ingest_with_failure(failing_spec, *deliver_args):
        def inject_failure(write):
            def write_and_fail(table, *args):
                write(table, *args)
                if table.spec == failing_spec:
                    raise RuntimeError("stopped")

            return write_and_fail

        with (
            monkeypatch.context() as patch,
            pytest.raises(StreamingQueryException, match="stopped"),
        ):
            patch.setattr(Table, "append", inject_failure(Table.append))
            patch.setattr(Table, "upsert", inject_failure(Table.upsert))
            deliver(*deliver_args)

    return ingest_with_failure


@pytest.fixture
def catalog(spark):
    return create_df(
        spark, specs.CATALOG, [{"series_id": "x", "measure": "unemployment_rate"}]
    )


def payload(raw_id, *points):
    return {"raw_id": raw_id, "response_json": make_response_body(*points)}


def test_bronze_stores_each_response_once(warehouse, deliver, deliver_and_crash):
    start_query = partial(stream_bronze, warehouse)
    successful = {"response_id": 5, "http_status_code": 200, "response_json": "{}"}
    late = successful | {"response_id": 1}
    failed = {"response_id": 7, "http_status_code": 429}
    deliver_and_crash(
        specs.PAYLOADS,
        start_query,
        specs.FETCH_RESPONSES,
        successful,
        successful,
        failed,
    )
    deliver(start_query, specs.FETCH_RESPONSES, failed, successful, late)
    payloads_df = warehouse.table(specs.PAYLOADS).read(audit=True)
    assert collect_sorted_tuples(payloads_df, "raw_id", "response_id") == [
        (5, 5),
        (6, 1),
    ]
    assert collect_sorted_tuples(
        warehouse.read(specs.FAILED_RESPONSES), "response_id"
    ) == [(7,)]


def test_silver_ignores_older_payloads_and_replayed_batches(
    warehouse, catalog, deliver, deliver_and_crash
):
    start_query = partial(stream_silver, warehouse, catalog=catalog)
    latest_payload = payload(9, ("1950-01-01", "."))
    invalid_payload = payload(10, ("1950-13-01", "1"))
    deliver_and_crash(
        specs.OBSERVATIONS, start_query, specs.PAYLOADS, latest_payload, invalid_payload
    )
    deliver(
        start_query,
        specs.PAYLOADS,
        payload(3, ("1950-01-01", "1"), ("1950-02-01", "2")),
    )
    observations_df = warehouse.read(specs.OBSERVATIONS)
    assert collect_sorted_tuples(
        observations_df, "source_raw_id", "observation_value"
    ) == [(3, 2), (9, None)]
    assert collect_sorted_tuples(warehouse.read(specs.REJECTED_PAYLOADS), "raw_id") == [
        (10,)
    ]
    assert collect_sorted_tuples(warehouse.read(specs.SERIES), "series_id") == [("x",)]


def test_revision_replaces_previous_value_in_monthly_mean(
    warehouse, deliver, deliver_and_crash
):
    start_query = partial(monthly_means.stream_monthly_means, warehouse)
    initial_payload = payload(
        5, ("2024-01-01", "1"), ("2024-01-30", "3"), ("2024-01-31", "8")
    )
    deliver_and_crash(
        monthly_means.MONTHLY_MEANS, start_query, specs.PAYLOADS, initial_payload
    )
    missing_value_payload = payload(6, ("2024-01-31", "9"), ("2024-01-31", "."))
    stale_payload = payload(2, ("2024-01-01", "50"))
    deliver(start_query, specs.PAYLOADS, missing_value_payload, stale_payload)
    assert collect_sorted_tuples(warehouse.read(monthly_means.MONTHLY_MEANS)) == [
        ("x", 20240131, 3, 2, 2)
    ]


def test_late_and_duplicate_responses_are_counted_once(
    warehouse, deliver, deliver_and_crash
):
    start_query = partial(monitors.stream_fetch_health, warehouse)
    old_hour = datetime(2020, 1, 1, 5)
    new_hour = datetime(2026, 1, 1)
    recent = {"response_id": 2, "fetched_ts_utc": new_hour, "http_status_code": 429}
    deliver_and_crash(monitors.FETCH_HEALTH, start_query, specs.FETCH_RESPONSES, recent)
    late = dict(
        response_id=1, fetched_ts_utc=old_hour.replace(minute=59), http_status_code=200
    )
    deliver(start_query, specs.FETCH_RESPONSES, recent, late)
    assert collect_sorted_tuples(warehouse.read(monitors.FETCH_HEALTH)) == [
        (old_hour, 1, 0, 0, 0, 0.0),
        (new_hour, 1, 0, 1, 0, 1.0),
    ]


def test_run_is_marked_stalled_as_event_time_advances_until_it_completes(
    warehouse, deliver
):
    start_query = partial(monitors.stream_run_activity, warehouse)

    def log_and_get_states(run_log_id, run_id, status, day):
        row = {"run_log_id": run_log_id, "run_id": run_id, "status": status}
        deliver(
            start_query,
            specs.RUN_LOG,
            {**row, "started_utc_dt": datetime(2026, 1, day)},
        )
        status_df = monitors.status_board(warehouse.read(monitors.RUN_ACTIVITY))
        return dict(collect_sorted_tuples(status_df, "run_id", "state"))

    assert log_and_get_states(1, "a", "STARTED", 1) == {"a": "RUNNING"}
    assert log_and_get_states(2, "b", "STARTED", 3) == {"a": "STALLED", "b": "RUNNING"}
    assert log_and_get_states(3, "A", "SUCCESS", 1) == {"a": "SUCCESS", "b": "RUNNING"}


def test_monthly_means_table_persists_observation_versions(warehouse, deliver):
    start_query = partial(monthly_means.stream_monthly_means, warehouse)
    deliver(
        start_query,
        specs.PAYLOADS,
        payload(5, ("2024-01-01", "1"), ("2024-01-02", ".")),
    )
    deliver(
        start_query,
        specs.PAYLOADS,
        payload(4, ("2024-01-02", "2"), ("2024-01-03", "3")),
    )
    (month_row,) = (
        warehouse.table(monthly_means.MONTHLY_MEANS).read(audit=True).collect()
    )
    assert month_row.versions == [(1, 5, 1_000_000), (2, 5, None), (3, 4, 3_000_000)]
    assert (month_row.date_count, month_row.valid_count, month_row.month_avg) == (
        3,
        2,
        2,
    )
