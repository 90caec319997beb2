"""Test observation, payload and run log views and checks against hand-computed results."""

from datetime import date, datetime

from macrolake.operators.runs import BRONZE_JOB
from macrolake.sources.specs import CATALOG, OBSERVATIONS, PAYLOADS, RUN_LOG, SERIES
from tests.support import make_response_body, make_daily_rows


def make_observation(series_id, month_day, value, frequency="D", **extra_fields):
    extra_fields |= {
        "observation_date": month_day and date.fromisoformat(f"2026-{month_day}")
    }
    return dict(
        series_id=series_id,
        observation_value=value,
        native_frequency=frequency,
        **extra_fields,
    )


def test_quality_checks_detect_injected_violations(example):
    rows = [
        make_observation("a", "03-02", 1),
        make_observation("a", "03-06", 3),
        make_observation("a", "03-11", 2),
        make_observation("a", "03-11", 1),
        make_observation("a", "03-12", 9, is_missing=True),
        make_observation("a", None, None),
        make_observation("m", "01-01", 5, "M"),
        make_observation("m", "02-01", 6, "M"),
        make_observation("m", "02-15", None, "M", is_missing=True),
    ]
    series_rows = [{"series_id": "a", "series_name": "Alpha", "native_frequency": "D"}]
    check = example({OBSERVATIONS: rows, SERIES: series_rows, CATALOG: series_rows})
    check("series_coverage", "a Alpha 6 2026-03-02 2026-03-12")
    check("series_missing_rate", "a 6 1 1 0.166667; m 3 1 0 0.333333")
    check("duplicate_observations", "a 2026-03-11 Alpha 2 2 3 4")
    expected_problems = "5 flagged_value; 6 null_date; 6 unflagged_null"
    check("suspect_observations", expected_problems, "obs_id", "problem")
    check("series_gaps", "a 2026-03-06 2026-03-11 D 5")
    check("monthly_grain_check", "m 20260131 1 1 True; m 20260228 2 1 False")
    check("month_mean_vs_last", "a 2026-03-01 1.75 2 2026-03-02 2026-03-11 4")
    check("latest_observation", "a D 2026-03-11 1 21; m M 2026-02-01 6 59")
    check(
        "latest_observation",
        "m M 2026-02-01 6 9",
        now=datetime(2026, 2, 10),
        series_ids=["m"],
    )
    check(
        "silver_validation_report",
        """duplicate_keys 9 2 1 False; null_dates 9 1 1 False;
        unflagged_nulls 9 1 1 False; unknown_series 9 3 1 False""",
    )


def test_daily_views_skip_missing_values_without_lookahead(example):
    values_by_measure = {
        "dgs10_avg": [1, None, 1, 3, 2],
        "dgs2_avg": [3, 3, 3, 3, 3],
        "dff_avg": [5, None, 6, 7],
        "cc_delinquency_rate": [None, 2, None, None, 9],
    }
    check = example(
        {
            OBSERVATIONS: [
                row
                for name, values in values_by_measure.items()
                for row in make_daily_rows(name, values)
            ],
            CATALOG: [
                {"series_id": name, "measure": name, "economy_id": 1}
                for name in values_by_measure
            ],
        }
    )
    check(
        "yield_inversion_spells",
        "1 2020-01-01 2020-01-03 2 -2 2020-01-01; 1 2020-01-05 2020-01-05 1 -1 2020-01-05",
    )
    check(
        "daily_aligned_panel",
        "1 2020-01-01 5 _ _ _ _ _; 1 2020-01-03 6 _ _ _ 2 1; 1 2020-01-04 7 _ _ _ 2 2",
    )


def test_revisions_use_arrival_order_and_as_of_queries_use_fetch_time(example):
    fetches = [
        (datetime(2026, 2, 1), [("2026-01-01", "1"), ("2026-01-02", "7")]),
        (
            datetime(2026, 3, 1),
            [("2026-01-01", "2"), ("2026-02-01", "5"), ("2026-02-20", "6")],
        ),
        (
            datetime(2026, 2, 11),
            [("2026-01-01", "9"), ("2026-01-01", "1"), ("2026-02-01", "5")],
        ),
        (datetime(2026, 3, 2), [("2026-01-01", "8"), ("2026-02-30", "8")]),
    ]
    payloads = [
        {"ingestion_ts_utc": fetched_at, "response_json": make_response_body(*points)}
        for fetched_at, points in fetches
    ]
    observations = [
        make_observation("x", "01-02", 7),
        make_observation("x", "02-20", 6),
    ]
    check = example({PAYLOADS: payloads, OBSERVATIONS: observations})
    check(
        "revision_history",
        """x 2026-01-01 1 1 False 1 1 1 _ False; x 2026-01-01 2 2 False 2 2 1 1 False;
        x 2026-01-01 3 1 False 3 3 1 -1 True""",
    )
    check(
        "observations_as_of",
        "x 2026-01-01 1 3 2 True; x 2026-01-02 7 1 7 False; x 2026-02-01 5 3 5 False",
    )
    check("withdrawn_observations", "1 x 2026-01-02 7 3")
    check("release_delay", "x 2 9 9.5 10")


def test_run_log_queries_handle_duplicates_late_rows_and_mixed_case_ids(example):
    entries = [
        ("r", None, "STARTED", 1),
        ("R", None, "STARTED", 1),
        ("r", None, "STARTED", 2),
        ("R", None, "FAILED", 2),
        ("s", "x", "FAILED", 3),
        ("S", "x", "FAILED", 3),
        ("s", "x", "FAILED", 4),
        ("s", "x", "FAILED", 6),
        ("s", "x", "SUCCESS", 5),
    ]
    log_rows = [
        dict(job_name=BRONZE_JOB, run_id=run_id, series_id=series_id, status=status)
        | {"started_utc_dt": datetime(2026, 1, 1, hour)}
        | {
            "finished_utc_dt": (
                None if status == "STARTED" else datetime(2026, 1, 1, hour, 1)
            )
        }
        for run_id, series_id, status, hour in entries
    ]
    check = example({RUN_LOG: log_rows})
    check("final_status_by_run", "r FAILED; s SUCCESS", "run_id", "final_status")
    check(
        "run_attempts",
        "1 OPEN _; 2 FAILED 60",
        "attempt_no",
        "outcome",
        "duration_seconds",
    )
    check("fetch_failure_streaks", "x 4 3 2 1 2026-01-01 05:00:00")
