"""Load bronze ingestion runs into the silver layer.

All runs in a load share one set of Spark jobs; there is no loop over runs or row batches.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.clock import Clock, utc_now
from macrolake.functions.dates import timestamp_literal
from macrolake.measures import VALUE_TYPE
from macrolake.operators import merge, staging
from macrolake.operators.ordering import generate_id
from macrolake.operators.runs import (
    SILVER_JOB,
    TRIAL_JOB,
    RunSelection,
    of_pending_runs,
    select_runs,
)
from macrolake.plans.bookkeeping import tracked_loads
from macrolake.plans.parallel import run_in_parallel
from macrolake.plans.silver_batch import prepare_batch, upsert_series
from macrolake.sources.ranges import merge_by_key
from macrolake.sources.readers import create_literal_df, spread_scan
from macrolake.sources.scratch import ScratchDir, materialize
from macrolake.sources.specs import (
    DEFAULT_BATCH_SIZE,
    OBSERVATIONS,
    PAYLOADS,
    REJECTED_PAYLOADS,
    SERIES,
    TRACKER,
)
from macrolake.sources.warehouse import Warehouse

_CHANGES_SCHEMA = f"{OBSERVATIONS.ddl}, merge_action string, old_value {VALUE_TYPE}"


def load_silver(
    warehouse: Warehouse,
    catalog: DataFrame,
    *,
    run_id: str | None = None,
    job_name: str = SILVER_JOB,
    batch_size: int | None = DEFAULT_BATCH_SIZE,
    clock: Clock = utc_now,
    after_write: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Upsert series and observations from all pending runs and return the observations written.

    A run with an invalid payload is marked FAILED and loads no observations; other runs still
    load. SUCCESS is recorded last, so an interrupted load is retried on the next call.

    Passing `run_id` replays that run regardless of its load history, overwriting even newer data.
    `batch_size` is only recorded, since Spark partitions handle batching. The `after_write` hook
    runs after the writes and before the tracker update; use it for a sign-off check that may raise.
    """
    spark = warehouse.spark
    if not batch_size or batch_size < 0:
        batch_size = DEFAULT_BATCH_SIZE
    scratch = ScratchDir(spark)
    runs = get_runs_to_load(warehouse, scratch, job_name, run_id)
    if runs.is_empty:
        return create_literal_df(spark, [], _CHANGES_SCHEMA)
    with tracked_loads(warehouse, runs.ids, job_name, batch_size, clock) as loads:
        batch = prepare_batch(
            warehouse,
            runs.payloads,
            catalog,
            scratch,
            whole_runs=True,
            force=run_id is not None,
        )
        changes, loads.outcomes, _ = run_in_parallel(
            spark,
            lambda: batch.write_observations(loads.started),
            lambda: scratch.keep(
                merge.compute_run_outcomes(batch.parsed, batch.decisions)
            ),
            lambda: upsert_series(
                warehouse, batch.parsed, catalog, loads.started, scratch
            ),
        )
        after_write()
    return changes


def dry_run_load(
    warehouse: Warehouse,
    catalog: DataFrame,
    *,
    job_name: str = SILVER_JOB,
    clock: Clock = utc_now,
) -> DataFrame:
    """Simulate loading the job's pending runs without writing to silver.

    Attempts are tracked under `TRIAL_JOB`, so the runs stay pending.
    Returns the tracker rows for those attempts.
    """
    tracker = warehouse.writable(TRACKER)
    max_tracker_id = tracker.highest("silver_load_tracker_id")
    with ScratchDir(warehouse.spark) as scratch:
        runs = get_runs_to_load(warehouse, scratch, job_name)
        if not runs.is_empty:
            with tracked_loads(
                warehouse, runs.ids, TRIAL_JOB, DEFAULT_BATCH_SIZE, clock
            ) as loads:
                batch = prepare_batch(
                    warehouse,
                    runs.payloads,
                    catalog,
                    scratch,
                    whole_runs=True,
                    trial=True,
                )
                loads.outcomes = merge.compute_run_outcomes(
                    batch.parsed, batch.decisions
                )
    return tracker.read().filter(F.col("silver_load_tracker_id") > max_tracker_id)


def preview_load(warehouse: Warehouse, catalog: DataFrame) -> DataFrame:
    """Preview the observations table after loading pending runs, without `ingestion_ts_utc`."""
    scratch = ScratchDir(warehouse.spark)
    payloads = get_runs_to_load(warehouse, scratch, SILVER_JOB).payloads
    batch = prepare_batch(warehouse, payloads, catalog, scratch, whole_runs=True)
    existing = warehouse.read(OBSERVATIONS).drop("ingestion_ts_utc")
    changes = batch.decisions.filter(merge.IS_CHANGE).select(existing.columns)
    return merge_by_key(existing, changes, OBSERVATIONS.key, ["series_id"])


def rebuild_silver(
    warehouse: Warehouse, catalog: DataFrame, *, clock: Clock = utc_now
) -> DataFrame:
    """Rebuild both silver tables from the raw payloads, ignoring previous loads.

    Runs with an invalid payload are skipped and written to `rejected_payloads` with their errors.
    Returns the observations with `payload_count`, the number of payloads containing each one.
    """
    spark, now = warehouse.spark, clock()
    series = warehouse.table(SERIES)
    with ScratchDir(spark) as scratch:
        parsed = scratch.keep(
            staging.parse_payloads(spread_scan(warehouse.read(PAYLOADS)))
        )
        observations = staging.rebuild_observations(parsed, catalog)
        rebuilt = materialize(
            observations.withColumns(
                {
                    "obs_id": generate_id(above=0),
                    "ingestion_ts_utc": timestamp_literal(now),
                }
            )
        )
        run_in_parallel(
            spark,
            lambda: warehouse.table(OBSERVATIONS).replace(rebuilt),
            lambda: series.replace(
                merge.compute_series_changes(series.empty(), parsed, catalog, now)
            ),
            lambda: warehouse.table(REJECTED_PAYLOADS).replace(
                staging.get_rejected_payloads(parsed)
            ),
        )
    return rebuilt


def get_runs_to_load(
    warehouse: Warehouse, scratch: ScratchDir, job_name: str, run_id: str | None = None
) -> RunSelection:
    """Select the job's pending runs, or only the run matching `run_id` if given."""
    tracker = warehouse.writable(TRACKER)

    def filter_runs(runs: DataFrame) -> DataFrame:
        if run_id is None:
            return of_pending_runs(runs, tracker.read(), job_name)
        return runs.filter(F.col("run_id") == run_id.lower())

    return select_runs(warehouse.table(PAYLOADS).read, filter_runs, scratch)
