"""Job monitoring reports built from the run log and load tracker. Run IDs are lowercased."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.functions.dates import EPOCH, seconds_between, timestamp_literal
from macrolake.operators.ordering import (
    latest_per_group,
    top_n_per_group,
    assign_range_blocks,
    with_running_total,
)
from macrolake.operators.runs import BRONZE_JOB

_RUN_KEY = ["job_name", "run_id"]


def final_status_by_run(run_log: DataFrame) -> DataFrame:
    """Return the last logged status and message for each job run."""
    return latest_per_group(_lowercase_run_ids(run_log), _RUN_KEY, "run_log_id").select(
        *_RUN_KEY,
        F.col("status").alias("final_status"),
        F.col("message").alias("final_message"),
        F.col("started_utc_dt").alias("last_log_ts_utc"),
    )


def recent_run_log(
    run_log: DataFrame, limit: int = 50, job_names: Sequence[str] = ()
) -> DataFrame:
    """Return the latest `limit` log rows per job, optionally filtered to `job_names`."""
    if job_names:
        run_log = run_log.filter(F.col("job_name").isin(*job_names))
    latest_df = top_n_per_group(
        run_log, ["job_name"], [F.desc("run_log_id")], limit, "recency"
    )
    return _lowercase_run_ids(latest_df).select(
        "run_log_id",
        "job_name",
        "recency",
        "run_id",
        "series_id",
        "status",
        "row_count",
        "http_status_code",
        "started_utc_dt",
        "finished_utc_dt",
        "message",
    )


def recent_loads(tracker: DataFrame, limit: int = 50) -> DataFrame:
    """Return the latest `limit` load attempts with their row counts."""
    detail_columns = [
        "run_id",
        "job_name",
        "status",
        "total_rows_staged",
        "total_rows_inserted",
        "total_rows_updated",
        "started_utc_dt",
        "finished_utc_dt",
    ]
    attempt = F.struct("silver_load_tracker_id", *detail_columns)
    return (
        _lowercase_run_ids(
            tracker.orderBy(F.desc("silver_load_tracker_id")).limit(limit)
        )
        .agg(F.sort_array(F.collect_list(attempt), asc=False).alias("newest"))
        .select(F.posexplode("newest"))
        .select("col.*", (F.col("pos") + 1).alias("recency"))
        .select("silver_load_tracker_id", "recency", *detail_columns)
    )


def run_attempts(run_log: DataFrame) -> DataFrame:
    """Return one row per run attempt, with the status that follows STARTED, or OPEN if none does.

    A running count of STARTED rows in log order assigns each row its attempt number.
    """
    run_level_df = _lowercase_run_ids(run_log.filter("series_id IS NULL"))
    events_df = run_level_df.groupBy(
        *_RUN_KEY, "status", "started_utc_dt", "finished_utc_dt"
    ).agg(
        F.min("run_log_id").alias("run_log_id"),
        F.min_by("row_count", "run_log_id").alias("row_count"),
    )
    is_start = F.col("status") == "STARTED"
    blocks_df = assign_range_blocks(
        events_df, F.col("run_log_id"), sized_by=run_level_df
    )
    numbered_df = with_running_total(
        blocks_df, "attempt_no", is_start.cast("int"), _RUN_KEY, ["run_log_id"]
    )
    end_event = F.struct("run_log_id", "status", "finished_utc_dt", "row_count")
    return (
        numbered_df.filter("attempt_no > 0")
        .groupBy(*_RUN_KEY, "attempt_no")
        .agg(
            F.max(F.when(is_start, F.col("started_utc_dt"))).alias("started_utc_dt"),
            F.min(F.when(~is_start, end_event)).alias("closing"),
        )
        .select(
            *_RUN_KEY,
            F.col("attempt_no").cast("int"),
            F.coalesce("closing.status", F.lit("OPEN")).alias("outcome"),
            "started_utc_dt",
            "closing.finished_utc_dt",
            seconds_between(
                F.col("started_utc_dt"), F.col("closing.finished_utc_dt")
            ).alias("duration_seconds"),
            "closing.row_count",
        )
    )


def fetch_failure_streaks(run_log: DataFrame, job_name: str = BRONZE_JOB) -> DataFrame:
    """Return the longest and current failure streak for each series with a failed fetch.

    Failures with the same running count of successes belong to the same streak.
    """
    series_level_df = _lowercase_run_ids(run_log).filter(
        (F.col("job_name") == job_name)
        & F.isnotnull("series_id")
        & F.col("status").isin("SUCCESS", "FAILED")
    )
    fetches_df = series_level_df.groupBy(
        "series_id", "run_id", "status", "started_utc_dt"
    ).agg(F.min("run_log_id").alias("run_log_id"))
    is_success = F.col("status") == "SUCCESS"
    started_at = F.col("started_utc_dt")
    epoch_seconds = seconds_between(timestamp_literal(EPOCH), started_at)
    numbered_df = with_running_total(
        assign_range_blocks(fetches_df, epoch_seconds, sized_by=series_level_df),
        "successes",
        is_success.cast("int"),
        ["series_id"],
        ["started_utc_dt", "run_log_id"],
    )
    streaks_df = numbered_df.groupBy("series_id", "successes").agg(
        F.count("*").alias("fetches"),
        F.count_if(~is_success).alias("failures"),
        F.max(F.when(is_success, started_at)).alias("success_ts"),
    )
    return (
        streaks_df.groupBy("series_id")
        .agg(
            F.sum("fetches").alias("fetch_count"),
            F.sum("failures").alias("failure_count"),
            F.max("failures").alias("longest_streak"),
            F.max_by("failures", "successes").alias("current_streak"),
            F.max("success_ts").alias("last_success_ts"),
        )
        .filter("failure_count > 0")
    )


def _lowercase_run_ids(df: DataFrame) -> DataFrame:
    return df.withColumn("run_id", F.lower("run_id"))
