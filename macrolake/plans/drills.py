"""Crash recovery and idempotency checks that run the jobs against real tables."""

from contextlib import suppress
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.clock import Clock, fixed_clock, utc_now
from macrolake.operators.runs import SILVER_JOB
from macrolake.plans.gold import build_gold
from macrolake.plans.silver import load_silver
from macrolake.sources.scratch import materialize
from macrolake.sources.specs import FACT, OBSERVATIONS, PAYLOADS, TRACKER
from macrolake.sources.warehouse import Warehouse


class _SimulatedCrash(BaseException):
    """Bypasses `except Exception` handlers, so the job exits as if its process had been killed."""


def _simulate_crash() -> None:
    raise _SimulatedCrash


def simulate_load_restart(
    warehouse: Warehouse, catalog: DataFrame, *, clock: Clock = utc_now
) -> DataFrame:
    """Crash a silver load between writing data and recording the outcome, then rerun it twice.

    Returns the counts of SUCCESS tracker rows and stored observations for each bronze run.
    """
    with suppress(_SimulatedCrash):
        load_silver(warehouse, catalog, clock=clock, after_write=_simulate_crash)
    for _ in range(2):
        load_silver(warehouse, catalog, clock=clock)

    run_key = F.lower("run_id").alias("run_id")
    success_counts = (
        warehouse.read(TRACKER)
        .filter((F.col("job_name") == SILVER_JOB) & (F.col("status") == "SUCCESS"))
        .groupBy(run_key)
        .agg(F.count("*").alias("success_rows"))
    )
    silver_counts = (
        warehouse.read(OBSERVATIONS)
        .groupBy(run_key)
        .agg(F.count("*").alias("silver_rows"))
    )
    return (
        warehouse.read(PAYLOADS)
        .select(run_key)
        .distinct()
        .join(silver_counts, "run_id", "left")
        .join(success_counts, "run_id", "left")
        .select("run_id", "success_rows", "silver_rows")
        .fillna(0)
    )


def check_rebuild_idempotency(
    warehouse: Warehouse, catalog: DataFrame, now: datetime
) -> DataFrame:
    """Build gold at `now` and again a day later, and return the change counts for each build.

    The second build should change nothing, including load timestamps.
    """
    snapshots = [materialize(warehouse.read(FACT))]

    def run_build(build_number: int, build_time: datetime) -> DataFrame:
        counts = build_gold(warehouse, catalog, clock=fixed_clock(build_time)).counts
        snapshots.append(materialize(warehouse.read(FACT)))
        return compare_rows(*snapshots[-2:]).select(
            F.lit(build_number).alias("build_no"),
            "rows_before",
            F.lit(counts.staged).cast("bigint").alias("rows_staged"),
            F.lit(counts.inserted).cast("bigint").alias("rows_inserted"),
            F.lit(counts.updated).cast("bigint").alias("rows_updated"),
            "rows_after",
            "rows_different",
        )

    return run_build(1, now).unionByName(run_build(2, now + timedelta(days=1)))


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return one row with both row counts and the number of `after` rows not found in `before`."""
    tagged = before.withColumn("is_after", F.lit(False)).unionByName(
        after.withColumn("is_after", F.lit(True))
    )
    occurrence_counts = tagged.groupBy(after.columns).agg(
        F.count_if(~F.col("is_after")).alias("before"),
        F.count_if("is_after").alias("after"),
    )
    return occurrence_counts.agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(F.when(F.col("before") == 0, F.col("after"))).alias("rows_different"),
    ).fillna(0)
