"""Validate landed responses and transform them into bronze payloads and run log entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.functions.text import error_text, redact_url
from macrolake.operators.documents import OBSERVATIONS_BODY_SCHEMA, parse_response_json
from macrolake.operators.skew import broadcast_if_small, join_aggregate
from macrolake.sources.readers import spread_scan
from macrolake.sources.scratch import ScratchDir

LOG_KINDS = ("start", "series", "end")

# Deduplication key: rows that match on these columns are deliveries of the same response.
RESPONSE_KEY = ["response_id", "run_id"]


def failure_reason() -> Column:
    """Return the failure reason for a response with a parsed `document`, or null if it is valid."""
    status = F.col("http_status_code")
    return (
        F.when(status.isNull(), "no_response")
        .when(status >= 400, "http_error")
        .when(F.col("document").isNull(), "bad_json")
    )


def failure_message(reason: Column, status: Column) -> Column:
    """Return a human-readable message for a failed response, or null if `reason` is null."""
    explanation = (
        F.when(reason == "no_response", "the source did not answer")
        .when(
            reason == "http_error",
            F.format_string("the source answered with status %d", status),
        )
        .when(reason == "bad_json", "the body is not a well-formed JSON object")
        .when(reason == "no_metadata", "the body describes no series")
    )
    return error_text(F.concat(F.lit("Series "), "series_id", F.lit(": "), explanation))


def deduplicate_responses(responses: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Deduplicate responses. Duplicates are found by key first, so only their bodies shuffle."""
    key_counts = responses.groupBy(RESPONSE_KEY).count()
    duplicate_keys = scratch.keep(key_counts.filter("count > 1").select(RESPONSE_KEY))
    duplicate_keys = broadcast_if_small(duplicate_keys, F.octet_length("run_id") + 32)
    deduped = responses.join(duplicate_keys, RESPONSE_KEY, "left_semi").dropDuplicates(
        RESPONSE_KEY
    )
    return (
        spread_scan(responses)
        .join(duplicate_keys, RESPONSE_KEY, "left_anti")
        .unionByName(deduped)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Redact each response's URL and add its failure `reason` or `api_observation_count`."""
    reason = F.col("reason")
    observation_count = F.coalesce(
        F.array_size("document.observations"), F.lit(0)
    ).cast("bigint")
    return (
        parse_response_json(responses, OBSERVATIONS_BODY_SCHEMA)
        .withColumn("reason", failure_reason())
        .select(
            "response_id",
            "run_id",
            "fetched_ts_utc",
            "series_id",
            redact_url("source_url").alias("source_url"),
            "http_status_code",
            "response_json",
            "reason",
            F.when(reason.isNull(), observation_count).alias("api_observation_count"),
        )
        .withColumn("message", failure_message(reason, F.col("http_status_code")))
    )


def filter_valid_responses(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("reason IS NULL")


def failed_responses(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter("reason IS NOT NULL")


def to_bronze_payloads(outcomes: DataFrame) -> DataFrame:
    """Map valid responses to the bronze columns, with bodies unchanged and no `raw_id` yet."""
    return filter_valid_responses(outcomes).withColumnRenamed(
        "fetched_ts_utc", "ingestion_ts_utc"
    )


def with_recovered_flag(failed: DataFrame, valid: DataFrame) -> DataFrame:
    """Add `recovered`: whether the same run also has a valid response for the series."""
    join_keys = ["run_id", "series_id"]
    succeeded = valid.select(join_keys).distinct().withColumn("recovered", F.lit(True))
    return join_aggregate(failed, succeeded, join_keys, "left").fillna(
        {"recovered": False}
    )


def build_ingest_log_entries(outcomes: DataFrame) -> DataFrame:
    """Build each run's log entries by `kind`: a start row, a row per response, and an end row.

    A run succeeds only if all its responses do. Its end row counts series, not observations.
    """
    is_valid = F.col("reason").isNull()
    response_entries = outcomes.select(
        "run_id",
        F.lit("series").alias("kind"),
        "response_id",
        "series_id",
        F.when(is_valid, "SUCCESS").otherwise("FAILED").alias("status"),
        F.when(is_valid, F.col("http_status_code")).alias("http_status_code"),
        F.col("api_observation_count").alias("row_count"),
        F.coalesce("message", F.lit("Stored in bronze")).alias("message"),
        "fetched_ts_utc",
    )
    run_counts = outcomes.groupBy("run_id").agg(
        F.count_if(is_valid).alias("good"), F.count_if(~is_valid).alias("failed")
    )
    start_entry = F.struct(
        F.lit("start").alias("kind"),
        F.lit("STARTED").alias("status"),
        F.lit(None).cast("bigint").alias("row_count"),
        F.format_string("Series count: %d", F.col("good") + F.col("failed")).alias(
            "message"
        ),
    )
    end_message = F.format_string(
        "Completed. success_count=%d, error_count=%d", "good", "failed"
    )
    end_entry = F.struct(
        F.lit("end").alias("kind"),
        F.when(F.col("failed") == 0, "SUCCESS").otherwise("FAILED").alias("status"),
        F.col("good").alias("row_count"),
        end_message.alias("message"),
    )
    run_entries = run_counts.select("run_id", F.inline(F.array(start_entry, end_entry)))
    return response_entries.unionByName(run_entries, allowMissingColumns=True)


def compute_ingest_totals(payloads: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Compute bronze and quarantine totals per run. A run succeeds if nothing was quarantined."""
    processed = payloads.select("run_id", "api_observation_count").unionByName(
        quarantined.select("run_id", "reason"), allowMissingColumns=True
    )
    return processed.groupBy("run_id").agg(
        F.count_if(F.isnull("reason")).alias("stored_payloads"),
        F.count("reason").alias("failed_responses"),
        F.zeroifnull(F.sum("api_observation_count")).alias("observation_total"),
        F.when(F.count("reason") == 0, "SUCCESS").otherwise("FAILED").alias("status"),
    )
