"""Series profiling: source metadata and completeness of each series' history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.functions.dates import all_strict_dates, strict_date
from macrolake.functions.decimals import MISSING_VALUE_MARKER
from macrolake.operators.documents import (
    METADATA_BODY_SCHEMA,
    OBSERVATIONS_BODY_SCHEMA,
    parse_response_json,
)
from macrolake.operators.ordering import latest_per_group
from macrolake.operators.responses import failure_message, failure_reason

_METADATA_COLUMNS = ("metric_name", "native_frequency", "units", "seasonal_adjustment")


def series_metadata(metadata_responses: DataFrame) -> DataFrame:
    """Return each series' metadata from its latest valid response, ignoring later failures."""
    valid = _parse_metadata_responses(metadata_responses).filter(
        "metadata_error IS NULL"
    )
    latest = latest_per_group(valid, ["series_id"], "response_id")
    return latest.select("series_id", "response_id", *_METADATA_COLUMNS)


def summarize_series_responses(
    metadata_responses: DataFrame, fetch_responses: DataFrame
) -> DataFrame:
    """Summarize each series' latest metadata and fetch responses, with the first error if any.

    Bodies are summarized map-side, so only one narrow row per response is shuffled.
    """
    metadata, observation_stats = (
        latest_per_group(summaries, ["series_id"], "response_id").drop("response_id")
        for summaries in (
            _parse_metadata_responses(metadata_responses),
            _summarize_fetch_responses(fetch_responses),
        )
    )
    return metadata.join(observation_stats, "series_id", "full").withColumn(
        "error",
        F.coalesce(_endpoint_error("metadata"), _endpoint_error("observations")),
    )


def get_series_profiles(summaries: DataFrame) -> DataFrame:
    """Return a profile for each series that has no error in `summarize_series_responses`."""
    missing_pct = F.try_divide(
        F.col("missing_count").cast("decimal(12,0)") * 100, "obs_count"
    )
    return summaries.filter("error IS NULL").select(
        "series_id",
        *_METADATA_COLUMNS,
        "start_date",
        "end_date",
        "obs_count",
        "missing_count",
        F.coalesce(F.bround(missing_pct, 4).cast("double"), F.lit(0.0)).alias(
            "missing_pct"
        ),
    )


def get_profile_errors(summaries: DataFrame) -> DataFrame:
    """Return the series that could not be profiled, with the failing endpoint and its error."""
    return summaries.filter("error IS NOT NULL").select("series_id", "error.*")


def _parse_metadata_responses(responses: DataFrame) -> DataFrame:
    first_series = F.get("document.seriess", 0)

    def prefer_short_form(field: str) -> Column:
        return F.coalesce(
            F.nullif(first_series[f"{field}_short"], F.lit("")), first_series[field]
        )

    return parse_response_json(responses, METADATA_BODY_SCHEMA).select(
        "series_id",
        "response_id",
        F.col("http_status_code").alias("metadata_status"),
        F.coalesce(
            failure_reason(), F.when(first_series.isNull(), "no_metadata")
        ).alias("metadata_error"),
        first_series["title"].alias("metric_name"),
        prefer_short_form("frequency").alias("native_frequency"),
        first_series["units"].alias("units"),
        prefer_short_form("seasonal_adjustment").alias("seasonal_adjustment"),
    )


def _summarize_fetch_responses(responses: DataFrame) -> DataFrame:
    date_strings = F.col("document.observations.date")
    values = F.col("document.observations.value")
    cast_dates = F.col("cast_dates")
    valid_dates = F.when(
        all_strict_dates(date_strings, cast_dates), cast_dates
    ).otherwise(F.transform(date_strings, strict_date))
    missing_count = F.array_size(values) - F.array_size(
        F.array_remove(values, MISSING_VALUE_MARKER)
    )
    return (
        parse_response_json(responses, OBSERVATIONS_BODY_SCHEMA)
        .withColumn("cast_dates", date_strings.try_cast("array<date>"))
        .withColumn("real_dates", valid_dates)
        .select(
            "series_id",
            "response_id",
            F.col("http_status_code").alias("observations_status"),
            failure_reason().alias("observations_error"),
            F.array_min("real_dates").alias("start_date"),
            F.array_max("real_dates").alias("end_date"),
            F.zeroifnull(F.array_size(values)).cast("bigint").alias("obs_count"),
            F.zeroifnull(missing_count).cast("bigint").alias("missing_count"),
        )
    )


def _endpoint_error(endpoint: str) -> Column:
    status = F.col(f"{endpoint}_status")
    error_type = F.when(status.isNull(), "no_response").otherwise(
        F.col(f"{endpoint}_error")
    )
    error = F.struct(
        F.lit(endpoint).alias("endpoint"),
        error_type.alias("error_type"),
        failure_message(error_type, status).alias("error_message"),
    )
    return F.when(error_type.isNotNull(), error)
