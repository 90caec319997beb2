"""Find the raw runs that still need to be loaded. Run ids are matched case-insensitively."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.operators.skew import BROADCAST_LIMIT_BYTES, join_aggregate
from macrolake.sources.readers import spread_scan
from macrolake.sources.scratch import ScratchDir

BRONZE_JOB = "load_bronze_raw"
SILVER_JOB = "load_silver_from_bronze"
TRIAL_JOB = "load_silver_trial"
GOLD_JOB = "build_gold_monthly"
CALENDAR_JOB = "refresh_dim_date_daily"


class RunSelection(NamedTuple):
    """A selection of raw runs: their lowercase `ids` and their `payloads`."""

    ids: DataFrame
    payloads: DataFrame
    is_empty: bool


def select_runs(
    read_bronze: Callable[..., DataFrame],
    run_filter: Callable[[DataFrame], DataFrame],
    scratch: ScratchDir,
) -> RunSelection:
    """Select the runs that pass `run_filter`, which receives rows with a lowercase `run_id`.

    `read_bronze` behaves like `Table.read`. Runs are identified from narrow columns, and bodies are
    read only for the selected runs' ingestion dates, regardless of how old the oldest run is.
    """
    by_run_date = read_bronze().groupBy(
        F.lower("run_id").alias("run_id"), F.to_date("ingestion_ts_utc")
    )
    id_bounds = F.min("raw_id").alias("first"), F.max("raw_id").alias("last")
    selected = run_filter(
        by_run_date.agg(*id_bounds, F.min("ingestion_ts_utc").alias("ingestion_ts_utc"))
    )
    selected = scratch.keep(
        selected.select("run_id", "first", "last", "ingestion_ts_utc")
    )
    min_id, max_id, size_bytes = selected.agg(
        F.min("first"),
        F.max("last"),
        F.zeroifnull(F.sum(F.octet_length("run_id") + 32)),
    ).first()
    run_ids = selected.select(F.col("run_id").alias("run"))
    run_ids = F.broadcast(run_ids) if size_bytes <= BROADCAST_LIMIT_BYTES else run_ids
    candidates = spread_scan(
        read_bronze(around=selected).filter(F.col("raw_id").between(min_id, max_id))
    )
    payloads = candidates.join(run_ids, F.lower("run_id") == F.col("run"), "left_semi")
    return RunSelection(selected.select("run_id").distinct(), payloads, min_id is None)


def of_pending_runs(
    rows: DataFrame, tracker: DataFrame, job_name: str = SILVER_JOB
) -> DataFrame:
    """Filter rows to the job's pending runs. A run that succeeded once is never pending again."""
    succeeded = (
        _get_job_attempts(tracker, job_name)
        .filter("status = 'SUCCESS'")
        .select("run")
        .distinct()
    )
    keyed = rows.withColumn("run", F.lower("run_id"))
    return join_aggregate(keyed, succeeded, ["run"], "left_anti").drop("run")


def pending_runs(
    payloads: DataFrame, tracker: DataFrame, job_name: str = SILVER_JOB
) -> DataFrame:
    """Return one row per pending run with its size and attempt history, without reading bodies."""
    run_stats = payloads.groupBy("run_id").agg(
        F.count("*").alias("payload_count"),
        F.count_distinct("series_id").alias("series_count"),
        F.min("raw_id").alias("first_raw_id"),
        F.max("raw_id").alias("last_raw_id"),
    )
    attempt_history = (
        _get_job_attempts(tracker, job_name)
        .groupBy("run")
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("status", "silver_load_tracker_id").alias("last_status"),
            F.bool_or(F.col("status") == "SUCCESS").alias("finished"),
        )
    )
    return (
        run_stats.join(attempt_history, F.lower("run_id") == F.col("run"), "left")
        .filter("finished IS NOT TRUE")
        .fillna({"attempts": 0})
        .drop("run", "finished")
    )


def _get_job_attempts(tracker: DataFrame, job_name: str) -> DataFrame:
    return tracker.filter(F.col("job_name") == job_name).withColumn(
        "run", F.lower("run_id")
    )
