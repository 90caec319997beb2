"""Build the monthly fact table and export it for the dashboard."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from macrolake.clock import Clock, utc_now
from macrolake.functions.dates import timestamp_literal
from macrolake.operators.calendar import join_calendar, orphan_month_keys
from macrolake.operators.merge import IS_CHANGE, with_merge_action
from macrolake.operators.rollup import monthly_measures
from macrolake.operators.runs import GOLD_JOB
from macrolake.operators.scoring import with_stress_index
from macrolake.plans.bookkeeping import logged_run
from macrolake.plans.calendar import seed_calendar
from macrolake.plans.parallel import run_in_parallel
from macrolake.sources.ranges import task_count
from macrolake.sources.scratch import materialize
from macrolake.sources.specs import CALENDAR, FACT, OBSERVATIONS
from macrolake.sources.warehouse import Warehouse

EXTRACT_EXPORT = "bi_extract"

_EXTRACT_CALENDAR_COLUMNS = (
    "calendar_date",
    "year_num",
    "quarter_num",
    "month_num",
    "month_name",
)


class CalendarGapError(RuntimeError):
    """Raised when a computed month has no calendar row, so the dashboard would silently drop it."""


class MergeCounts(NamedTuple):
    staged: int
    inserted: int
    updated: int


class GoldBuildResult(NamedTuple):
    """A build's merge counts and the upserted monthly rows, each with its `merge_action`."""

    counts: MergeCounts
    changes: DataFrame


def build_gold(
    warehouse: Warehouse,
    catalog: DataFrame,
    *,
    job_name: str = GOLD_JOB,
    clock: Clock = utc_now,
    extend_calendar: bool = True,
) -> GoldBuildResult:
    """Recompute each economy's measures and index from silver, and upsert them into the fact table.

    Only changed months get a new load timestamp, and months that no longer have observations are
    left as published. The calendar is extended first; pass `extend_calendar=False` if that has just
    been done. If a month is still missing from the calendar, nothing is merged.
    """
    spark = warehouse.spark
    fact = warehouse.writable(FACT)
    with logged_run(warehouse, job_name, clock, "Gold build started") as run:
        _, (merged, counts) = run_in_parallel(
            spark,
            lambda: seed_calendar(warehouse) if extend_calendar else None,
            lambda: _compute_months(warehouse, catalog),
        )
        orphan = orphan_month_keys(merged, warehouse.read(CALENDAR)).first()
        if orphan:
            raise CalendarGapError(f"The calendar lacks the month {orphan.month_key}")
        changes = merged.filter(IS_CHANGE).withColumn(
            "load_ts_utc", timestamp_literal(run.started)
        )
        if counts.inserted or counts.updated:
            fact.upsert(changes)
        run.row_count = counts.staged
        run.message = "Gold build complete. staged={}, inserted={}, updated={}".format(
            *counts
        )
    return GoldBuildResult(counts, changes)


def export_extract(warehouse: Warehouse) -> DataFrame:
    """Export the fact table with its calendar columns as CSV, and return the data read back."""
    value_columns = [column for column in FACT.columns if column not in FACT.key]
    extract = join_calendar(warehouse.read(FACT), warehouse.read(CALENDAR)).select(
        *FACT.key, *_EXTRACT_CALENDAR_COLUMNS, *value_columns
    )
    export = warehouse.export(EXTRACT_EXPORT)
    export.publish(extract, "calendar_date", "economy_id")
    return export.read(extract.schema)


def _compute_months(
    warehouse: Warehouse, catalog: DataFrame
) -> tuple[DataFrame, MergeCounts]:
    observations = warehouse.read(OBSERVATIONS)
    months = monthly_measures(observations, catalog, tasks=task_count(observations))
    scored = with_stress_index(months)
    merged = with_merge_action(
        scored.drop("component_count"), warehouse.read(FACT), FACT.key
    )
    metrics = Observation()
    merged = materialize(
        merged.observe(
            metrics,
            F.count("*").alias("staged"),
            F.count_if(F.col("merge_action") == "INSERT").alias("inserted"),
            F.count_if(F.col("merge_action") == "UPDATE").alias("updated"),
        )
    )
    return merged, MergeCounts(**metrics.get)
