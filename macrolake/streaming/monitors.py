"""Live operational monitoring of source health and run status."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrolake.sources.specs import NULL, Field, DatePartition, TableSpec
from macrolake.sources.warehouse import Warehouse
from macrolake.streaming.runner import maintain_table

THROTTLED_STATUS = 429
STALLED_AFTER = timedelta(hours=24)

FETCH_HEALTH = TableSpec(
    "ops",
    "fetch_health",
    (
        Field("hour_start", "timestamp_ntz"),
        Field("response_count", "bigint"),
        Field("no_answer", "bigint"),
        Field("throttled", "bigint"),
        Field("other_errors", "bigint"),
        Field("failure_rate", "double"),
    ),
    key=("hour_start",),
    period=DatePartition("fetch_month", "trunc(hour_start, 'month')"),
)

RUN_ACTIVITY = TableSpec(
    "ops",
    "run_activity",
    (
        Field("job_name", "string"),
        Field("run_id", "string"),
        Field("last_status", "string", NULL),
        Field("last_activity_ts", "timestamp_ntz"),
        Field("series_succeeded", "bigint"),
        Field("series_failed", "bigint"),
    ),
    key=("job_name", "run_id"),
    bucket_by="run_id",
)


def fetch_health(responses: DataFrame) -> DataFrame:
    """Aggregate errors and throttling by fetch hour, without reading response bodies.

    Accepts batch or streaming input.
    """
    status = F.col("http_status_code")
    return (
        responses.select("response_id", "fetched_ts_utc", status)
        .dropDuplicates(["response_id"])
        .groupBy(F.window("fetched_ts_utc", "1 hour"))
        .agg(
            F.count("*").alias("response_count"),
            F.count_if(status.isNull()).alias("no_answer"),
            F.count_if(status == THROTTLED_STATUS).alias("throttled"),
            F.count_if((status >= 400) & (status != THROTTLED_STATUS)).alias(
                "other_errors"
            ),
        )
        .withColumns(
            {
                "hour_start": F.col("window.start"),
                "failure_rate": F.expr(
                    "(no_answer + throttled + other_errors) / response_count"
                ),
            }
        )
        .select(FETCH_HEALTH.columns)
    )


def stream_fetch_health(
    warehouse: Warehouse, responses: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the hourly fetch health table."""
    return maintain_table(warehouse, FETCH_HEALTH, fetch_health(responses), every)


def run_activity(log: DataFrame) -> DataFrame:
    """Return each run's latest run-level status, last activity time and series counts.

    Accepts batch or streaming input. Streaming does not support distinct aggregations, so rows are
    deduplicated by run, series and status before counting.
    """
    run_key = RUN_ACTIVITY.key
    events_df = log.select(
        "job_name",
        F.lower("run_id").alias("run_id"),
        "series_id",
        "status",
        F.when(F.isnull("series_id"), F.col("run_log_id")).alias("run_row_id"),
        F.greatest("started_utc_dt", "finished_utc_dt").alias("activity_ts"),
    )
    series_statuses_df = (
        events_df.filter("series_id IS NOT NULL")
        .select(*run_key, "series_id", F.col("status").alias("series_status"))
        .dropDuplicates()
    )
    return (
        events_df.unionByName(series_statuses_df, allowMissingColumns=True)
        .groupBy(*run_key)
        .agg(
            F.max_by("status", "run_row_id").alias("last_status"),
            F.max("activity_ts").alias("last_activity_ts"),
            F.count_if(F.col("series_status") == "SUCCESS").alias("series_succeeded"),
            F.count_if(F.col("series_status") == "FAILED").alias("series_failed"),
        )
    )


def stream_run_activity(
    warehouse: Warehouse, log: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the run activity table used by `status_board`."""
    return maintain_table(warehouse, RUN_ACTIVITY, run_activity(log), every)


def status_board(
    activity_df: DataFrame, stalled_after: timedelta = STALLED_AFTER
) -> DataFrame:
    """Derive each run's `state`.

    An unfinished run is STALLED if its last activity lags the latest activity of any run by more
    than `stalled_after`. This depends on other runs, so it is computed at read time, not stored.
    """
    latest_activity_ts = activity_df.agg(F.max("last_activity_ts")).scalar()
    state = (
        F.when(F.col("last_status") != "STARTED", F.col("last_status"))
        .when(F.col("last_activity_ts") + stalled_after < latest_activity_ts, "STALLED")
        .otherwise("RUNNING")
    )
    return activity_df.withColumn("last_status", state).withColumnRenamed(
        "last_status", "state"
    )
