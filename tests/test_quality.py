"""Boundary-condition tests for the data quality checks."""

from decimal import Decimal

import pytest

from macrolake.operators.profiling import (
    summarize_series_responses,
    get_series_profiles,
)
from macrolake.quality.outliers import detect_rolling_outliers
from macrolake.quality.queries import layout_violations
from macrolake.sources import specs
from tests.support import (
    make_response_body,
    make_daily_rows,
    create_df,
    collect_sorted_tuples,
    write_tables,
)


@pytest.mark.parametrize("level", ["0", "0.3", "987654321098.7"])
def test_outlier_threshold_is_exclusive_at_any_magnitude(spark, level):
    # Thirty offsets with a mean of 0 and a sample standard deviation of exactly 2.
    baseline = [7, -7, 3, -3] + [0] * 26
    offsets_by_series = {
        "on": [*baseline, 8],
        "beyond": [*baseline, Decimal("-8.00002")],
        "flat": [0] * 30 + [99],
        "short": [*baseline[1:], 99],
    }
    rows = [
        row
        for series_id, offsets in offsets_by_series.items()
        for row in make_daily_rows(
            series_id, [Decimal(level) + Decimal("0.7") * offset for offset in offsets]
        )
    ]
    outliers_df = detect_rolling_outliers(create_df(spark, specs.OBSERVATIONS, rows))
    assert collect_sorted_tuples(outliers_df, "series_id", "deviation") == [
        ("beyond", pytest.approx(-4.00001, 1e-12))
    ]


def test_missing_percentage_rounds_half_to_even(spark):
    def create_response_df(body):
        row = {"http_status_code": 200, "response_json": body}
        return create_df(spark, specs.FETCH_RESPONSES, [row])

    history_json = make_response_body((None, "."), *[("2024-01-01", "1")] * 127)
    profile_df = get_series_profiles(
        summarize_series_responses(
            create_response_df('{"seriess": [{}]}'), create_response_df(history_json)
        )
    )
    assert collect_sorted_tuples(
        profile_df, "obs_count", "missing_count", "missing_pct"
    ) == [(128, 1, 0.7812)]


def test_schema_constraint_check_reports_exactly_the_injected_violations(
    spark, tmp_path
):
    tables = {
        specs.OBSERVATIONS: [
            {"obs_id": 1},
            {"obs_id": 1},
            {"obs_id": None},
            {"run_id": None},
        ],
        specs.SERIES: [
            {"series_id": "é" * 50, "units": "u" * 101},
            {"series_id": "s" * 51},
        ],
        specs.FACT: [
            {"economy_id": 1, "month_key": key}
            for key in (20240131, 20240131, 20240229)
        ],
    }
    report_df = layout_violations(spark, write_tables(tmp_path, tables))
    assert collect_sorted_tuples(report_df.filter("violations > 0")) == [
        ("gold_monthly", "economy_id, month_key", "unique", 3, 2),
        ("silver_observations", "obs_id", "required", 4, 1),
        ("silver_observations", "obs_id", "unique", 4, 2),
        ("silver_observations", "run_id", "required", 4, 1),
        ("silver_series", "series_id", "length", 2, 1),
        ("silver_series", "units", "length", 2, 1),
    ]
