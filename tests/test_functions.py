from datetime import date, datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from macrolake.functions import dates, decimals, text
from macrolake.functions.numerics import solve_banded
from macrolake.operators.documents import OBSERVATIONS_BODY_SCHEMA, parse_response_json


def evaluate(spark, column_fn, inputs, data_type="string") -> dict:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return dict(df.select("value", column_fn(F.col("value"))).collect())


def test_values_are_parsed_as_decimals_with_scale_six(spark):
    valid = {
        " 4.5 ": "4.5",
        "+.5": "0.5",
        "1e3": "1000",
        "25E-1": "2.5",
        "1.2345675": "1.234568",
        "-0.0000005": "-0.000001",
        "5e-7": "0.000001",
        "0e99": "0",
        "1e-2147483647": "0",
        "999999999999.999999": "999999999999.999999",
    }
    invalid = [
        ".",
        " .",
        "",
        None,
        "NaN",
        "١٢",
        "1,000",
        "1e-9d",
        "1e12",
        "1e2147483647",
    ]
    expected = {raw: Decimal(value) for raw, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, decimals.read_value, expected) == expected


def test_is_missing_matches_only_exact_sentinel(spark):
    expected = {".": True, " .": False, "..": False, "": False, None: False}
    assert evaluate(spark, decimals.is_missing, expected) == expected


def test_strict_date_functions_accept_only_valid_iso_dates(spark):
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        " 2024-02-29",
        "2024-02-29\n",
        "0000-01-01",
        "",
    ]
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        [*invalid, "2024-02-29,2024-02-29"]
    )
    assert evaluate(spark, dates.strict_date, expected) == expected

    def validate_as_array(value):
        return dates.all_strict_dates(
            F.array(value), F.array(value).try_cast("array<date>")
        )

    assert evaluate(spark, validate_as_array, expected) == {
        raw: bool(day) for raw, day in expected.items()
    }


def test_weeks_start_on_sunday(spark):
    expected = {
        date(2026, 5, 3): date(2026, 5, 3),
        date(2026, 1, 1): date(2025, 12, 28),
    }
    assert evaluate(spark, dates.week_start, expected, "date") == expected


def test_timestamps_ignore_daylight_saving(spark):
    dst_gap_ts = datetime(2026, 3, 8, 2, 30)
    start = dates.timestamp_literal(datetime(2026, 3, 8))
    end = dates.timestamp_literal(dst_gap_ts)
    row = spark.range(1).select(end, dates.seconds_between(start, end)).first()
    assert row == (dst_gap_ts, 9000)


def test_exact_mean_avoids_double_rounding_for_large_groups(spark):
    millionths = F.when(F.col("id") < 50_000, 1).otherwise(0)
    df = spark.range(100_001).select(
        decimals.from_millionths(millionths).alias("value")
    )
    assert df.agg(decimals.exact_mean("value")).first()[0] == 0


def test_api_keys_are_redacted(spark):
    # These are dummy API keys.
    expected = {
        "h://s?api_key=abc": "h://s?api_key=REDACTED",
        "h://s?api_key=&x=1&api_key=a b": "h://s?api_key=REDACTED&x=1&api_key=REDACTED",
        None: None,
    }
    assert evaluate(spark, text.redact_url, expected) == expected
    (message,) = evaluate(
        spark, text.error_text, ["at api_key=abc failed " + "x" * 3000]
    ).values()
    assert message.startswith("at api_key=REDACTED failed") and len(message) == 1900


def test_response_body_must_be_single_json_object(spark):
    valid = [
        "{}",
        ' {"observations": []}\n',
        '{"malformed": "x", "a": 1, "a": {"b": [null]}}',
    ]
    # These response bodies are intentionally malformed.
    invalid = [
        None,
        "",
        " ",
        "null",
        "5",
        '"x"',
        "[]",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{",
    ]
    invalid += [
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"observations": [{"value": tru}]}',
    ]
    valid += ['{"end_of_body": "x", "malformed": 1, "observations": []}']
    invalid += ['{"observations": []},{"end_of_body":true}]} junk', '{}],"parts":[{}']
    df = spark.createDataFrame(
        [(body,) for body in valid + invalid], "response_json string"
    )
    accepted = (
        parse_response_json(df, OBSERVATIONS_BODY_SCHEMA)
        .filter("document IS NOT NULL")
        .collect()
    )
    assert [row.response_json for row in accepted] == valid


@pytest.mark.parametrize("size", [1, 2, 3, 40])
def test_banded_solver_matches_dense_solver(size):
    subdiag1, subdiag2, rhs = np.random.default_rng(size).uniform(-1, 1, (3, size))
    lower = (
        np.eye(size, k=-1) * subdiag1[:, None] + np.eye(size, k=-2) * subdiag2[:, None]
    )
    expected = np.linalg.solve(lower + lower.T + 5 * np.eye(size), rhs)
    assert solve_banded(np.full(size, 5.0), subdiag1, subdiag2, rhs) == pytest.approx(
        expected
    )
