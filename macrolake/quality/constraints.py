"""Key, not-null, status and length constraints that Parquet cannot enforce.

Each rule is a function that returns a single row with `rows_checked` and `violations`, and reads
only the columns it validates.
"""

import operator
from collections.abc import Callable, Container
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.operators.skew import broadcast_if_small
from macrolake.sources.scratch import materialize
from macrolake.sources.specs import (
    CALENDAR,
    CORE_TABLES,
    FACT,
    NULL,
    OBSERVATIONS,
    PAYLOADS,
    RUN_LOG,
    SERIES,
    TRACKER,
    TableSpec,
)

Rule = Callable[[DataFrame], DataFrame]

TRACKER_STATUSES = ("STARTED", "SUCCESS", "FAILED", "PARTIAL")

# Maximum length in characters per string column, applied in every table that has the column.
LENGTH_LIMITS = {
    "series_id": 50,
    "source_url": 500,
    "series_name": 255,
    "native_frequency": 20,
    "units": 100,
    "seasonal_adjustment": 100,
    "source": 100,
    "month_name": 15,
    "job_name": 100,
    "status": 20,
    "message": 2000,
    "source_layer": 20,
    "target_layer": 20,
    "error_message": 2000,
}


def holds(condition: Column) -> Rule:
    """Build a check constraint: rows fail if `condition` is false and pass if it is true or null."""
    return lambda df: _count_violations(df, F.lit(1), ~condition)


def within_length_limit(column: str) -> Column:
    """Return a predicate that is true when a string column is within its length limit."""
    return F.length(column) <= LENGTH_LIMITS[column]


def unique(*key: Column) -> Rule:
    """Build a unique constraint: all rows with a duplicate key fail; keys containing a null pass."""
    key_columns = {f"part_{i}": column for i, column in enumerate(key)}

    def check(df: DataFrame) -> DataFrame:
        key_counts = df.withColumns(key_columns).groupBy(*key_columns).count()
        has_no_nulls = reduce(operator.and_, map(F.isnotnull, key_columns))
        return _count_violations(
            key_counts, F.col("count"), has_no_nulls & (F.col("count") > 1)
        )

    return check


def unique_per_day(id_column: str, date_column: str) -> Rule:
    """Build a `unique` constraint for a (string, date) key without shuffling every key.

    Each id's dates are aggregated into 64-day bitmasks. Rows are counted per day only in buckets
    that have fewer set bits than rows.
    """
    epoch_day = F.unix_date(date_column)
    bit_positions = (
        F.col(id_column),
        F.shiftright(epoch_day, 6).alias("span"),
        F.pmod(epoch_day, 64).alias("bit"),
    )

    def check(df: DataFrame) -> DataFrame:
        days = df.select(*bit_positions).dropna()
        bucket_key = [id_column, "span"]
        duplicate_count = F.expr(
            "count(*) - bit_count(bit_or(shiftleft(1L, bit)))"
        ).alias("surplus")
        candidates = materialize(
            days.groupBy(bucket_key)
            .agg(duplicate_count)
            .filter("surplus > 0")
            .select(bucket_key)
        )
        candidates = broadcast_if_small(candidates, F.octet_length(id_column) + 32)
        unique_result = unique(*map(F.col, days.columns))(
            days.join(candidates, bucket_key, "left_semi")
        )
        row_count = df.agg(F.count("*").alias("rows_checked"))
        counts = row_count.unionByName(
            unique_result.select("violations"), allowMissingColumns=True
        )
        return counts.agg(
            *(F.zeroifnull(F.sum(name)).alias(name) for name in counts.columns)
        )

    return check


def foreign_key(column: str, parent: DataFrame, parent_key: str) -> Rule:
    """Build a foreign key constraint: non-null values must exist in the parent's unique key."""

    def check(df: DataFrame) -> DataFrame:
        child_counts = df.groupBy(F.col(column).alias("child")).count()
        parent_values = parent.select(F.col(parent_key).alias("parent"))
        joined = child_counts.join(
            parent_values, F.col("child") == F.col("parent"), "left"
        )
        return _count_violations(
            joined, F.col("count"), F.isnotnull("child") & F.isnull("parent")
        )

    return check


def constraint_violations(
    read: Callable[[TableSpec], DataFrame], rule_names: Container[str] | None = None
) -> DataFrame:
    """Check the constraints that a load can violate and return one row per rule.

    `rule_names` optionally selects the rules to run. `read` is a reader such as `Warehouse.read`.
    """
    series = read(SERIES)
    payloads = read(PAYLOADS)
    calendar = read(CALENDAR)
    rules = [
        (
            "observation_key",
            OBSERVATIONS,
            unique_per_day("series_id", "observation_date"),
        ),
        ("observation_date", OBSERVATIONS, holds(F.isnotnull("observation_date"))),
        (
            "observation_series",
            OBSERVATIONS,
            foreign_key("series_id", series, "series_id"),
        ),
        (
            "observation_payload",
            OBSERVATIONS,
            foreign_key("source_raw_id", payloads, "raw_id"),
        ),
        ("fact_calendar", FACT, foreign_key("month_key", calendar, "date_key")),
        ("tracker_status", TRACKER, holds(F.col("status").isin(*TRACKER_STATUSES))),
        (
            "tracker_key",
            TRACKER,
            unique(F.lower("run_id"), F.col("job_name"), F.col("status")),
        ),
        ("series_name_length", SERIES, holds(within_length_limit("series_name"))),
        ("url_length", PAYLOADS, holds(within_length_limit("source_url"))),
        ("message_length", RUN_LOG, holds(within_length_limit("message"))),
    ]
    results = (
        rule(read(spec)).select(
            F.lit(name).alias("rule_name"), F.lit(spec.name).alias("table_name"), "*"
        )
        for name, spec, rule in rules
        if rule_names is None or name in rule_names
    )
    return reduce(DataFrame.unionByName, results)


def check_schema_constraints(read: Callable[[TableSpec], DataFrame]) -> DataFrame:
    """Check all primary key, not-null and length constraints, e.g. to audit imported data."""

    def check_table(spec: TableSpec) -> DataFrame:
        df, key = read(spec), spec.key or spec.columns[:1]
        primary_key_result = unique(*map(F.col, key))(df).select(
            F.lit(", ".join(key)).alias("column_name"),
            F.lit("unique").alias("rule"),
            "*",
        )
        results = primary_key_result.unionByName(_check_column_constraints(df, spec))
        return results.select(F.lit(spec.name).alias("table_name"), "*")

    return reduce(DataFrame.unionByName, map(check_table, CORE_TABLES))


def _check_column_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check all of a table's not-null and length constraints in a single scan."""
    rules = [
        (f.name, "required", F.isnull(f.name)) for f in spec.fields if f.default != NULL
    ]
    rules += [
        (name, "length", ~within_length_limit(name))
        for name in spec.columns
        if name in LENGTH_LIMITS
    ]
    rule_counts = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            F.count("*").alias("rows_checked"),
            F.count_if(is_violation).alias("violations"),
        )
        for column, rule, is_violation in rules
    ]
    return df.agg(F.array(*rule_counts).alias("tallies")).select(F.inline("tallies"))


def _count_violations(df: DataFrame, weight: Column, is_violation: Column) -> DataFrame:
    return df.agg(
        F.zeroifnull(F.sum(weight)).alias("rows_checked"),
        F.zeroifnull(F.sum(F.when(is_violation, weight))).alias("violations"),
    )
