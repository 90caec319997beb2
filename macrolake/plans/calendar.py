"""Add missing dates to the calendar dimension. Existing rows are never updated."""

from datetime import date

from pyspark.sql import DataFrame

from macrolake.clock import Clock, utc_now
from macrolake.operators.calendar import (
    build_missing_calendar_rows,
    build_date_range,
    build_observation_date_range,
)
from macrolake.operators.runs import CALENDAR_JOB
from macrolake.plans.bookkeeping import logged_run
from macrolake.sources.scratch import materialize
from macrolake.sources.specs import CALENDAR, OBSERVATIONS
from macrolake.sources.warehouse import Warehouse

LOOKBACK_DAYS = 365
LOOKAHEAD_DAYS = 730


def seed_calendar(warehouse: Warehouse) -> DataFrame:
    """Seed the observation date range, padded by a year on each side, and return the new rows."""
    return _append_missing_days(
        warehouse, build_observation_date_range(warehouse.read(OBSERVATIONS))
    )


def refresh_calendar(
    warehouse: Warehouse,
    *,
    today: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    lookahead_days: int = LOOKAHEAD_DAYS,
    job_name: str = CALENDAR_JOB,
    clock: Clock = utc_now,
) -> DataFrame:
    """Add missing dates around `today` (default: the clock's date), and return the new rows."""
    start_message = f"Calendar refresh started. lookback={lookback_days}, lookahead={lookahead_days}"
    with logged_run(warehouse, job_name, clock, start_message) as run:
        today = today or run.started.date()
        days = build_date_range(warehouse.spark, today, lookback_days, lookahead_days)
        new_rows = _append_missing_days(warehouse, days)
        run.row_count = new_rows.count()
        run.message = f"Calendar refresh complete. inserted_rows={run.row_count}"
    return new_rows


def _append_missing_days(warehouse: Warehouse, days: DataFrame) -> DataFrame:
    calendar = warehouse.writable(CALENDAR)
    new_rows = materialize(
        CALENDAR.conform(build_missing_calendar_rows(days, calendar.read()))
    )
    calendar.append(new_rows)
    return new_rows
