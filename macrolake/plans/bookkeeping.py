"""Record job activity in the run log and the load tracker."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.clock import Clock
from macrolake.functions.dates import timestamp_literal
from macrolake.functions.text import exception_text
from macrolake.operators.ordering import generate_id
from macrolake.plans.parallel import run_in_parallel
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import RUN_LOG, TRACKER
from macrolake.sources.warehouse import Warehouse

_COUNT_COLUMNS = ("total_rows_staged", "total_rows_inserted", "total_rows_updated")


def append_log(warehouse: Warehouse, job_name: str, entries: DataFrame) -> None:
    """Append entries to the run log. If they are sorted, generated ids increase in that order."""
    run_log = warehouse.writable(RUN_LOG)
    audit_columns = {
        "run_log_id": generate_id(run_log.highest("run_log_id")),
        "job_name": F.lit(job_name),
    }
    run_log.append(entries.withColumns(audit_columns))


@dataclass
class LoggedRun:
    """A run in progress. The job sets `message` and `row_count` for the final log entry."""

    started: datetime
    message: str | None = None
    row_count: int | None = None


@contextmanager
def logged_run(
    warehouse: Warehouse, job_name: str, clock: Clock, message: str
) -> Iterator[LoggedRun]:
    """Log STARTED under a new run id, then SUCCESS on exit, or FAILED if the block raises."""
    run_id = str(uuid.uuid4())
    run = LoggedRun(started=clock())

    def log_status(status: str, **columns: Column) -> None:
        entry = {
            "run_id": F.lit(run_id),
            "status": F.lit(status),
            "started_utc_dt": timestamp_literal(run.started),
            **columns,
        }
        append_log(
            warehouse, job_name, warehouse.spark.range(0, 1, 1, 1).withColumns(entry)
        )

    log_status("STARTED", message=F.lit(message))
    try:
        yield run
    except Exception as error:
        log_status(
            "FAILED",
            message=exception_text(error),
            finished_utc_dt=timestamp_literal(clock()),
        )
        raise
    log_status(
        "SUCCESS",
        message=F.lit(run.message),
        row_count=F.lit(run.row_count),
        finished_utc_dt=timestamp_literal(clock()),
    )


@dataclass
class TrackedLoads:
    """Load attempts in progress. The job sets `outcomes` to each run's status, counts and error."""

    started: datetime
    outcomes: DataFrame | None = None


@contextmanager
def tracked_loads(
    warehouse: Warehouse, runs: DataFrame, job_name: str, batch_size: int, clock: Clock
) -> Iterator[TrackedLoads]:
    """Record a load attempt per run in the tracker and run log, and finalize them all on exit.

    If the block raises, all attempts are marked FAILED with its error. If the process is killed,
    they remain STARTED, which leaves their runs pending.
    """
    loads = TrackedLoads(started=clock())
    tracker = warehouse.writable(TRACKER)
    with ScratchDir(warehouse.spark) as scratch:

        def record_attempts(
            write: Callable[[DataFrame], None], df: DataFrame
        ) -> DataFrame:
            df = scratch.keep(df)
            run_in_parallel(
                warehouse.spark,
                lambda: write(df),
                lambda: append_log(warehouse, job_name, df),
            )
            return df

        attempt_id = generate_id(tracker.highest(*TRACKER.key)).alias(*TRACKER.key)
        started_attempts = _build_started_attempts(
            runs.select("run_id", attempt_id), job_name, batch_size, loads.started
        )
        attempts = record_attempts(tracker.append, started_attempts)
        try:
            yield loads
        except Exception as error:
            failure_columns = {
                "status": F.lit("FAILED"),
                "error_message": exception_text(error),
            }
            failure_columns |= dict.fromkeys(_COUNT_COLUMNS, F.lit(None).cast("bigint"))
            outcomes = attempts.select("run_id").withColumns(failure_columns)
            record_attempts(
                tracker.upsert, _build_finished_attempts(attempts, outcomes, clock())
            )
            raise
        record_attempts(
            tracker.upsert, _build_finished_attempts(attempts, loads.outcomes, clock())
        )


def _build_started_attempts(
    runs: DataFrame, job_name: str, batch_size: int, now: datetime
) -> DataFrame:
    return runs.withColumns(
        {
            "job_name": F.lit(job_name),
            "status": F.lit("STARTED"),
            "batch_size": F.lit(batch_size),
            "message": F.lit("Silver load started"),
            "started_utc_dt": timestamp_literal(now),
            "created_utc_dt": timestamp_literal(now),
            "modified_utc_dt": timestamp_literal(now),
        }
    )


def _build_finished_attempts(
    attempts: DataFrame, outcomes: DataFrame, now: datetime
) -> DataFrame:
    summary = F.format_string(
        "Silver load complete. staged=%s, inserted=%s, updated=%s", *_COUNT_COLUMNS
    )
    return (
        attempts.drop("status")
        .join(outcomes, "run_id")
        .withColumns(
            {
                "finished_utc_dt": timestamp_literal(now),
                "modified_utc_dt": timestamp_literal(now),
                "message": F.coalesce("error_message", summary),
                "row_count": F.col("total_rows_staged"),
            }
        )
    )
