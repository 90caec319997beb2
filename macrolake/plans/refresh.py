"""End-to-end warehouse refresh, from landed responses to the dashboard extract."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from macrolake.clock import Clock, utc_now
from macrolake.plans.calendar import refresh_calendar, seed_calendar
from macrolake.plans.gold import build_gold, export_extract
from macrolake.plans.ingest import ingest_bronze
from macrolake.plans.parallel import run_in_parallel
from macrolake.plans.silver import load_silver
from macrolake.quality.sign_off import STAGE_RULES, run_stage_checks
from macrolake.sources.readers import create_literal_df
from macrolake.sources.specs import CORE_TABLES, SIGN_OFFS
from macrolake.sources.warehouse import Warehouse


class SignOffResult(NamedTuple):
    """The data quality report for a refresh and whether the extract was published."""

    report: DataFrame
    published: bool


def refresh_warehouse(
    warehouse: Warehouse,
    landing: str | None,
    catalog: DataFrame,
    *,
    file_format: str = "parquet",
    clock: Clock = utc_now,
) -> DataFrame:
    """Run all stages in order without data quality checks and return the extract.

    Stages share state only through stored tables. To resume a refresh that failed after
    ingestion, rerun it with `landing=None`.
    """
    list(_run_stages(warehouse, landing, catalog, file_format, clock))
    return export_extract(warehouse)


def refresh_with_sign_off(
    warehouse: Warehouse,
    landing: str | None,
    catalog: DataFrame,
    *,
    strict: bool = False,
    file_format: str = "parquet",
    clock: Clock = utc_now,
) -> SignOffResult:
    """Refresh the warehouse, running each stage's checks before the refresh and after that stage.

    The report is appended to `sign_offs` before the export. If `strict` is set, the refresh stops
    at the first stage with a failed check: later checks have null results and the previous
    extract is left in place.
    """
    started_at = clock()
    for spec in CORE_TABLES:
        warehouse.writable(spec)

    def run_checks(stage: str) -> dict[str, int]:
        return dict(run_stage_checks(warehouse.read, catalog, stage).collect())

    failures_before = run_in_parallel(
        warehouse.spark, *(partial(run_checks, stage) for stage in STAGE_RULES)
    )
    failures_after: dict[str, int] = {}
    for stage in _run_stages(warehouse, landing, catalog, file_format, clock):
        failures_after |= run_checks(stage)
        if is_aborted := strict and any(failures_after.values()):
            break

    passed = {name: failures == 0 for name, failures in failures_after.items()}
    rows = [
        (name, stage, failures, failures_after.get(name), passed.get(name), started_at)
        for stage, checks in zip(STAGE_RULES, failures_before)
        for name, failures in checks.items()
    ]
    report = create_literal_df(warehouse.spark, rows, SIGN_OFFS.ddl)
    warehouse.table(SIGN_OFFS).append(report.coalesce(1))
    if not is_aborted:
        export_extract(warehouse)
    return SignOffResult(report.drop("refresh_ts_utc"), not is_aborted)


def _run_stages(
    warehouse: Warehouse,
    landing: str | None,
    catalog: DataFrame,
    file_format: str,
    clock: Clock,
) -> Iterator[str]:
    """Run the stages lazily, yielding each stage's name once it completes."""
    if landing is not None:
        ingest_bronze(warehouse, landing, file_format=file_format, clock=clock)
    yield "bronze"
    load_silver(warehouse, catalog, clock=clock)
    yield "silver"
    seed_calendar(warehouse)
    refresh_calendar(warehouse, clock=clock)
    build_gold(warehouse, catalog, clock=clock, extend_calendar=False)
    yield "gold"
