"""Entry points that run the data quality checks against a data directory."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macrolake.operators import calendar
from macrolake.operators.observations import filter_observations
from macrolake.quality import (
    constraints,
    fact,
    lineage,
    month_close,
    observations,
    outliers,
)
from macrolake.sources.readers import read_table, read_tables, spread_scan
from macrolake.sources.specs import (
    CALENDAR,
    CATALOG,
    FACT,
    METADATA_RESPONSES,
    OBSERVATIONS,
    PAYLOADS,
    SERIES,
    TRACKER,
)

CLOSING_MONTH = date(2025, 10, 1)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each key, null, status and length constraint."""
    return constraints.constraint_violations(partial(read_table, spark, data_dir))


def layout_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each table's primary key, not-null and length constraints."""
    return constraints.check_schema_constraints(partial(read_table, spark, data_dir))


def silver_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each validation check on the observations passed or failed."""
    observations_df, series_df = read_tables(spark, data_dir, OBSERVATIONS, SERIES)
    return observations.silver_validation_report(observations_df, series_df)


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of each named series."""
    return observations.series_coverage(
        *read_tables(spark, data_dir, OBSERVATIONS, SERIES)
    )


def series_missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of observations per series that the source flags as missing."""
    return observations.series_missing_rate(read_table(spark, data_dir, OBSERVATIONS))


def duplicate_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (series, date) keys in the observations."""
    return observations.duplicate_observations(
        *read_tables(spark, data_dir, OBSERVATIONS, SERIES)
    )


def suspect_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations with a null date or a value inconsistent with the missing flag."""
    return observations.suspect_observations(read_table(spark, data_dir, OBSERVATIONS))


def monthly_grain_check(
    spark: SparkSession,
    data_dir: str,
    series_ids: Sequence[str] | None = None,
    month: date | None = None,
) -> DataFrame:
    """Check that monthly series have one observation per month."""
    observations_df = read_table(spark, data_dir, OBSERVATIONS)
    return observations.monthly_grain_check(
        filter_observations(observations_df, series_ids, month)
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between observations that are longer than the series' frequency allows."""
    return observations.series_gaps(
        *read_tables(spark, data_dir, OBSERVATIONS, CATALOG)
    )


def spot_check_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five observations per series for manual review."""
    return observations.spot_check_sample(read_table(spark, data_dir, OBSERVATIONS))


def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect values far outside their series' recent range, which are likely source errors."""
    return outliers.detect_rolling_outliers(read_table(spark, data_dir, OBSERVATIONS))


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each stored value appears in the source payload it references."""
    observations_df, payloads_df = read_tables(spark, data_dir, OBSERVATIONS, PAYLOADS)
    return lineage.lineage_audit(observations_df, spread_scan(payloads_df))


def reconcile_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's staged row count with the number of rows that still have its run ID."""
    return lineage.reconcile_load_counts(
        *read_tables(spark, data_dir, TRACKER, OBSERVATIONS)
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect differences between the catalog and the latest source metadata."""
    return lineage.detect_catalog_drift(
        *read_tables(spark, data_dir, METADATA_RESPONSES, CATALOG)
    )


def gold_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report validation results for the monthly fact table, per economy."""
    tables = read_tables(spark, data_dir, FACT, CALENDAR, OBSERVATIONS, CATALOG)
    return fact.gold_validation_report(*tables)


def reconcile_measures(
    spark: SparkSession,
    data_dir: str,
    series_ids: Sequence[str] | None = None,
    month: date | None = None,
) -> DataFrame:
    """Compare each published measure with its value recomputed from the observations."""
    tables = read_tables(spark, data_dir, FACT, OBSERVATIONS, CATALOG)
    return fact.reconcile_measures(*tables, month, series_ids)


def month_close_check(
    spark: SparkSession,
    data_dir: str,
    series_ids: Sequence[str] | None = None,
    month: date = CLOSING_MONTH,
) -> DataFrame:
    """Reconcile one month of observations with the fact table, for all or selected series."""
    tables = read_tables(spark, data_dir, OBSERVATIONS, CATALOG, FACT)
    return month_close.month_close_check(*tables, month, series_ids)


def reconcile_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published spread with the difference between the published yields."""
    return fact.reconcile_spread(read_table(spark, data_dir, FACT))


def quarterly_placement_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which months of the quarter have a value for the quarterly measure."""
    return fact.quarterly_placement_check(*read_tables(spark, data_dir, FACT, CALENDAR))


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latest months that are still missing an indicator due to publication lag."""
    return fact.publication_lag(read_table(spark, data_dir, FACT))


def orphan_month_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find month keys in the fact table that are missing from the calendar."""
    return calendar.orphan_month_keys(*read_tables(spark, data_dir, FACT, CALENDAR))


def stress_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and mean of each economy's published stress index."""
    return fact.stress_distribution(read_table(spark, data_dir, FACT))


def recently_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how far back each build restated history."""
    return fact.recently_changed_months(read_table(spark, data_dir, FACT))
