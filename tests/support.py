"""Helpers for building test data and comparing query results."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from macrolake.sources import specs
from macrolake.sources.specs import TableSpec

INPUT_TABLES = (
    specs.FETCH_RESPONSES,
    specs.METADATA_RESPONSES,
    specs.CATALOG,
    *specs.CORE_TABLES,
)

EARLIER_TIMESTAMP = datetime(2026, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,6)": pa.decimal128(18, 6),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
}


def create_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Omitted columns get a placeholder or null."""

    def get_field_value(field: specs.Field, row_number: int, row: Mapping):
        if field.name in row:
            value = row[field.name]
            is_decimal = value is not None and field.data_type.startswith("decimal")
            return Decimal(str(value)) if is_decimal else value
        defaults = {"string": "x", "boolean": False, "timestamp_ntz": EARLIER_TIMESTAMP}
        return (
            None
            if field.default == specs.NULL
            else defaults.get(field.data_type, row_number)
        )

    rows = list(enumerate(rows, 1))
    return pa.table(
        {
            f.name: pa.array(
                [get_field_value(f, *row) for row in rows], _ARROW_TYPES[f.data_type]
            )
            for f in spec.fields
        }
    )


def create_df(
    spark: SparkSession, spec: TableSpec, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(spec, rows), spec.ddl)


def write_file(path: Path, spec: TableSpec, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(spec, rows), path)
    return str(path)


def write_tables(data_dir: Path, tables: Mapping[TableSpec, list]) -> str:
    for spec in INPUT_TABLES:
        write_file(data_dir / f"{spec.name}.parquet", spec, tables.get(spec, []))
    return str(data_dir)


def make_response_body(*points: tuple) -> str:
    """Build a JSON response body from (date, value) pairs."""
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in points]}
    )


def month_key(year: int, month: int) -> int:
    """Return the month-end date key (YYYYMMDD). Months above 12 roll over into later years."""
    next_month_start = date(year + month // 12, month % 12 + 1, 1)
    return int((next_month_start - timedelta(days=1)).strftime("%Y%m%d"))


def make_daily_rows(
    series_id: str, values: Iterable, start: date = date(2020, 1, 1)
) -> list[dict]:
    return [
        {
            "series_id": series_id,
            "observation_date": start + timedelta(i),
            "observation_value": v,
        }
        for i, v in enumerate(values)
    ]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(tuple(row) for row in df.select(*columns or "*").collect())


def as_text(row: tuple) -> str:
    """Format a row as space-separated values, with up to six decimal places and _ for null."""

    def format_value(value) -> str:
        if isinstance(value, float | Decimal):
            return f"{value:.6f}".rstrip("0").rstrip(".")
        return "_" if value is None else str(value)

    return " ".join(map(format_value, row))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, ignoring floats as they may differ between equivalent results."""
    return sorted(
        rows,
        key=lambda row: [
            (v is None, 0 if v is None or type(v) is float else v) for v in row
        ],
    )


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], tolerance=1e-9
) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            a == b
            or (type(a) is float and b is not None)
            and math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the Parquet tables in `data_dir` and return column names and rows."""
    with duckdb.connect() as connection:
        for spec in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {spec.name} AS FROM '{data_dir}/{spec.name}.parquet'"
            )
        result = connection.execute(statement)
        return [column[0] for column in result.description], result.fetchall()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After `df` has been collected, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
