"""Profile source series before they are ingested into the warehouse."""

from pyspark.sql import DataFrame

from macrolake.operators.profiling import (
    summarize_series_responses,
    get_profile_errors,
    get_series_profiles,
)
from macrolake.plans.parallel import run_in_parallel
from macrolake.sources.readers import read_files, spread_scan
from macrolake.sources.scratch import materialize
from macrolake.sources.specs import FETCH_RESPONSES, METADATA_RESPONSES
from macrolake.sources.warehouse import Warehouse

PROFILE_EXPORT = "source_profile"
PROFILE_ERRORS_EXPORT = "source_profile_errors"


def profile_sources(
    warehouse: Warehouse,
    metadata_landing: str,
    landing: str,
    *,
    file_format: str = "parquet"
) -> tuple[DataFrame, DataFrame]:
    """Export and return the series profiles and the errors for series that failed profiling."""
    spark = warehouse.spark
    metadata_responses = read_files(
        spark, metadata_landing, METADATA_RESPONSES, file_format
    )
    fetch_responses = read_files(spark, landing, FETCH_RESPONSES, file_format)
    summaries = materialize(
        summarize_series_responses(metadata_responses, spread_scan(fetch_responses))
    )
    profiles = get_series_profiles(summaries)
    errors = get_profile_errors(summaries)
    error_report = errors.select("series_id", "error_type", "error_message")
    run_in_parallel(
        spark,
        lambda: warehouse.export(PROFILE_EXPORT).publish(profiles, "series_id"),
        lambda: warehouse.export(PROFILE_ERRORS_EXPORT).publish(
            error_report, "series_id"
        ),
    )
    return profiles, errors
