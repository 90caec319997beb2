"""Entry points that run the reports against a data directory."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from macrolake.clock import REFRESH_TIME
from macrolake.operators.observations import filter_observations, filter_by_series
from macrolake.reports import dashboard, operations, revisions, series
from macrolake.reports.series import Slice
from macrolake.sources.readers import read_table, read_tables, spread_scan
from macrolake.sources.specs import (
    CALENDAR,
    CATALOG,
    FACT,
    OBSERVATIONS,
    PAYLOADS,
    RUN_LOG,
    TRACKER,
)

_MONTHLY_MEASURES = ("unemployment_rate", "consumer_credit_total")

SPOT_CHECK_SLICES = (
    Slice.of_month("weekly_month", ("cc_balance_avg",), 2025, 4),
    Slice.of_month("quarterly_month", ("cc_delinquency_rate",), 2024, 10),
    Slice("half_open", _MONTHLY_MEASURES, date(2025, 2, 1), date(2025, 3, 1)),
    Slice("open_ended", _MONTHLY_MEASURES, date(2025, 1, 1)),
)

AS_OF_CUT_OFF = datetime(2026, 3, 1)


def latest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 24 published months for each economy."""
    return dashboard.latest_months(read_table(spark, data_dir, FACT))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each core metric's latest value and its change from the previous value."""
    return dashboard.kpi_cards(read_table(spark, data_dir, FACT))


def kpi_sparklines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 12 months of each core metric."""
    return dashboard.kpi_sparklines(read_table(spark, data_dir, FACT))


def stress_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether stress is above or below normal, and whether it is rising or easing."""
    return dashboard.stress_trend(read_table(spark, data_dir, FACT))


def rebased_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key indicators over the trailing 36 months, each rebased to 100."""
    return dashboard.rebased_comparison(read_table(spark, data_dir, FACT))


def rate_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return short-term rates and the yield spread."""
    return dashboard.rate_pressure(read_table(spark, data_dir, FACT))


def credit_vs_labor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year debt growth with unemployment and delinquency rates."""
    return dashboard.credit_vs_labor(read_table(spark, data_dir, FACT))


def stress_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten economies by stress index for each month."""
    return dashboard.stress_ranking(read_table(spark, data_dir, FACT))


def stress_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months with above-normal stress."""
    return dashboard.stress_episodes(read_table(spark, data_dir, FACT))


def observation_slice(
    spark: SparkSession, data_dir: str, slices: Sequence[Slice] = SPOT_CHECK_SLICES
) -> DataFrame:
    """Return valid observations for the selected measures and date ranges, for spot checks."""
    return series.rank_slice_observations(
        *read_tables(spark, data_dir, OBSERVATIONS, CATALOG), slices
    )


def latest_observation(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REFRESH_TIME,
    series_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Return each series' latest valid observation and its age in days."""
    observations_df = read_table(spark, data_dir, OBSERVATIONS)
    return series.latest_observation(
        filter_by_series(observations_df, series_ids), now.date()
    )


def month_mean_vs_last(
    spark: SparkSession,
    data_dir: str,
    series_ids: Sequence[str] | None = None,
    month: date | None = None,
) -> DataFrame:
    """Return the mean and last value per month for each daily series."""
    observations_df = read_table(spark, data_dir, OBSERVATIONS)
    return series.month_mean_vs_last(
        filter_observations(observations_df, series_ids, month)
    )


def calendar_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each series by week, quarter and year."""
    return series.calendar_period_rollup(
        *read_tables(spark, data_dir, OBSERVATIONS, CALENDAR)
    )


def daily_aligned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align lower-frequency indicators to the daily policy rate."""
    return series.daily_aligned_panel(
        *read_tables(spark, data_dir, OBSERVATIONS, CATALOG)
    )


def yield_inversion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which each economy's daily yield curve was inverted."""
    return series.yield_inversion_spells(
        *read_tables(spark, data_dir, OBSERVATIONS, CATALOG)
    )


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each revised observation."""
    return revisions.revision_history(_read_payloads(spark, data_dir))


def observations_as_of(
    spark: SparkSession, data_dir: str, cut_off: datetime = AS_OF_CUT_OFF
) -> DataFrame:
    """Compare each observation's value as of `cut_off` with its current value."""
    return revisions.observations_as_of(_read_payloads(spark, data_dir), cut_off)


def withdrawn_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored observations that the source no longer reports."""
    observations_df = read_table(spark, data_dir, OBSERVATIONS)
    return revisions.withdrawn_observations(
        _read_payloads(spark, data_dir), observations_df
    )


def release_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between observation date and publication for each series."""
    return revisions.release_delay(_read_payloads(spark, data_dir))


def final_status_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final status of each job run."""
    return operations.final_status_by_run(read_table(spark, data_dir, RUN_LOG))


def run_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run attempt with its outcome and duration."""
    return operations.run_attempts(read_table(spark, data_dir, RUN_LOG))


def recent_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 log rows for each job."""
    return operations.recent_run_log(read_table(spark, data_dir, RUN_LOG))


def recent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 load attempts."""
    return operations.recent_loads(read_table(spark, data_dir, TRACKER))


def fetch_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest and current failure streak for each series with a failed fetch."""
    return operations.fetch_failure_streaks(read_table(spark, data_dir, RUN_LOG))


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread_scan(read_table(spark, data_dir, PAYLOADS))
