"""Command-line interface: `python -m macrolake COMMAND LOCATION [OPTIONS]`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macrolake.clock import fixed_clock, utc_now
from macrolake.measures import OBSERVED_MEASURES
from macrolake.operators.runs import BRONZE_JOB, CALENDAR_JOB, GOLD_JOB, SILVER_JOB
from macrolake.plans import bootstrap, calendar, gold, silver
from macrolake.plans.archive import archive_bronze
from macrolake.plans.ingest import ingest_bronze
from macrolake.plans.profile import (
    PROFILE_ERRORS_EXPORT,
    PROFILE_EXPORT,
    profile_sources,
)
from macrolake.plans.refresh import refresh_with_sign_off
from macrolake.plans.repair import repair_silver
from macrolake.quality.constraints import constraint_violations
from macrolake.registry import available_queries
from macrolake.reports.series import Slice
from macrolake.session import build_session
from macrolake.sources import specs
from macrolake.sources.catalog import default_catalog
from macrolake.sources.landing import land_saved_bodies
from macrolake.sources.readers import read_files, read_table, stream_files
from macrolake.sources.table import DEFAULT_BUCKETS
from macrolake.sources.warehouse import Warehouse
from macrolake.streaming import monitors, monthly_means
from macrolake.streaming.bronze import stream_bronze
from macrolake.streaming.gold import stream_gold
from macrolake.streaming.silver import stream_silver

Options = argparse.Namespace

# Stream name -> (start function, source file spec, whether it takes the catalog).
_STREAMS = {
    "bronze": (stream_bronze, specs.FETCH_RESPONSES, False),
    "silver": (stream_silver, specs.PAYLOADS, True),
    "gold": (stream_gold, specs.PAYLOADS, True),
    "monthly-means": (monthly_means.stream_monthly_means, specs.PAYLOADS, False),
    "fetch-health": (monitors.stream_fetch_health, specs.FETCH_RESPONSES, False),
    "run-status": (monitors.stream_run_activity, specs.RUN_LOG, False),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("macrolake").setLevel(logging.INFO)
    return (
        options.run(Warehouse(spark or build_session(), options.location), options) or 0
    )


def _bootstrap(warehouse: Warehouse, options: Options) -> None:
    """Create the tables that are absent, add missing columns, and install the series catalog."""
    warehouse = Warehouse(warehouse.spark, warehouse.location, options.buckets)
    spark = warehouse.spark
    catalog = warehouse.table(specs.CATALOG)
    if options.adopt and not options.catalog and not catalog.exists():
        raise SystemExit("Adopted tables need their own --catalog")
    bootstrap.create_tables(warehouse)
    bootstrap.migrate_tables(warehouse)
    if options.adopt:
        bootstrap.import_tables(warehouse, options.adopt)
    if options.catalog:
        catalog.replace(
            read_files(spark, options.catalog, specs.CATALOG, options.format)
        )
    elif not catalog.exists():
        catalog.replace(default_catalog(spark))
    bootstrap.build_table_inventory(warehouse).show(truncate=False)


def _land(warehouse: Warehouse, options: Options) -> None:
    """Land a folder of SERIES.json files as a new run, and print the landing folder."""
    print(
        land_saved_bodies(
            warehouse.spark, options.bodies, f"{warehouse.location}/landing"
        )
    )


def _profile(warehouse: Warehouse, options: Options) -> None:
    """Export source series profiles, and errors for the series that could not be profiled."""
    profile_sources(
        warehouse, options.metadata, options.landing, file_format=options.format
    )
    for name in (PROFILE_EXPORT, PROFILE_ERRORS_EXPORT):
        print(warehouse.export(name).path)


def _ingest(warehouse: Warehouse, options: Options) -> None:
    """Append landed responses to bronze."""
    ingest_bronze(
        warehouse,
        options.landing,
        file_format=options.format,
        **_job_arguments(options),
    )


def _load(warehouse: Warehouse, options: Options) -> None:
    """Load the pending runs into silver, or replay one run."""
    kwargs = {
        "run_id": options.run_id,
        "batch_size": options.batch_size,
        **_job_arguments(options),
    }
    silver.load_silver(warehouse, _read_catalog(warehouse), **kwargs)


def _rebuild(warehouse: Warehouse, options: Options) -> None:
    """Rebuild silver entirely from bronze."""
    silver.rebuild_silver(warehouse, _read_catalog(warehouse), clock=options.clock)


def _repair(warehouse: Warehouse, options: Options) -> None:
    """Quarantine undated and duplicate observations, restore edited ones and add missing series."""
    actions = repair_silver(warehouse, _read_catalog(warehouse), clock=options.clock)
    actions.groupBy("repair_action").count().show()


def _archive(warehouse: Warehouse, options: Options) -> None:
    """Move payloads superseded by later fetches to an archive location."""
    reasons = archive_bronze(warehouse, Warehouse(warehouse.spark, options.archive))
    reasons.groupBy("reason").count().show()


def _seed_calendar(warehouse: Warehouse, options: Options) -> None:
    """Extend the calendar to cover all observation dates."""
    calendar.seed_calendar(warehouse)


def _refresh_calendar(warehouse: Warehouse, options: Options) -> None:
    """Populate the calendar for a date range around today."""
    window = {"lookback_days": options.lookback, "lookahead_days": options.lookahead}
    calendar.refresh_calendar(
        warehouse, today=options.today, **window, **_job_arguments(options)
    )


def _build(warehouse: Warehouse, options: Options) -> None:
    """Recompute the monthly fact table."""
    print(
        gold.build_gold(
            warehouse, _read_catalog(warehouse), **_job_arguments(options)
        ).counts
    )


def _export(warehouse: Warehouse, options: Options) -> None:
    """Export the dashboard's CSV."""
    gold.export_extract(warehouse)
    print(warehouse.export(gold.EXTRACT_EXPORT).path)


def _refresh(warehouse: Warehouse, options: Options) -> int:
    """Run and validate every stage from ingestion to export."""
    kwargs = {
        "strict": options.strict,
        "file_format": options.format,
        "clock": options.clock,
    }
    result = refresh_with_sign_off(
        warehouse, options.landing, _read_catalog(warehouse), **kwargs
    )
    result.report.show(truncate=False)
    if result.published:
        print(warehouse.export(gold.EXTRACT_EXPORT).path)
    return int(not result.published)


def _check(warehouse: Warehouse, options: Options) -> int:
    """Validate table keys and other constraints; exit with status 1 on any violation."""
    rules = constraint_violations(warehouse.read).collect()
    for rule in rules:
        print(
            f"{rule.rule_name}: {rule.violations} of {rule.rows_checked} in {rule.table_name}"
        )
    return int(any(rule.violations for rule in rules))


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Compact tables or change their bucket count; defaults to all tables except bronze."""
    selected_specs = [spec for spec in specs.CORE_TABLES if spec.name in options.tables]
    bootstrap.compact_tables(warehouse, *selected_specs, buckets=options.buckets)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job on a source folder."""
    start_stream, spec, takes_catalog = _STREAMS[options.name]
    inputs = [stream_files(warehouse.spark, options.source, spec, options.format)]
    if takes_catalog:
        inputs.append(_read_catalog(warehouse))
    start_stream(warehouse, *inputs, every=options.every).awaitTermination()


def _query(warehouse: Warehouse, options: Options) -> None:
    """Run a built-in, read-only query on a warehouse or a folder of plain tables."""
    query = available_queries()[options.name]
    kwargs = _query_arguments(set(inspect.signature(query).parameters), options)
    _write_or_show(query(warehouse.spark, warehouse.location, **kwargs), options)


def _query_arguments(param_names: set[str], options: Options) -> dict:
    """Build query kwargs from options. Times default to now, the month to check to last month."""
    now = options.clock()
    month = options.month or now.date().replace(day=1) - timedelta(days=1)
    kwargs = {
        "now": now,
        "cut_off": now,
        "month": month if options.name == "month_close_check" else options.month,
        "slices": [
            Slice.of_month("month", tuple(OBSERVED_MEASURES), month.year, month.month)
        ],
        "series_ids": options.series,
        "run_id": options.run_id,
    }
    if options.series and "series_ids" not in param_names:
        raise SystemExit(f"{options.name} takes no --series")
    if options.month and not param_names & {"month", "slices"}:
        raise SystemExit(f"{options.name} takes no --month")
    if bool(options.run_id) != ("run_id" in param_names):
        raise SystemExit(
            f"{options.name} {'takes no' if options.run_id else 'needs a'} --run-id"
        )
    return {name: value for name, value in kwargs.items() if name in param_names}


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Run Spark SQL over the core tables."""
    warehouse.register_views()
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _read_catalog(warehouse: Warehouse) -> DataFrame:
    return read_table(warehouse.spark, warehouse.location, specs.CATALOG)


def _job_arguments(options: Options) -> dict:
    return {"job_name": options.job_name, "clock": options.clock}


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="macrolake")
    add = partial(
        _add_command, parser.add_subparsers(required=True, metavar="COMMAND").add_parser
    )

    command = add("bootstrap", _bootstrap, reads_files=True)
    command.add_argument(
        "--adopt", help="a folder of plain tables to fill empty tables from"
    )
    command.add_argument(
        "--catalog", help="the series catalog; by default eight US series"
    )
    command.add_argument(
        "--buckets", type=int, default=DEFAULT_BUCKETS, help="for new tables"
    )

    add("land", _land).add_argument("bodies")

    command = add("profile", _profile, reads_files=True)
    command.add_argument("metadata", help="the landed series descriptions")
    command.add_argument("landing", help="the landed observation responses")

    add("ingest", _ingest, job_name=BRONZE_JOB, reads_files=True).add_argument(
        "landing"
    )

    command = add("load", _load, job_name=SILVER_JOB)
    command.add_argument("--run-id")
    command.add_argument("--batch-size", type=int)

    add("rebuild", _rebuild, stamps_rows=True)
    add("repair", _repair, stamps_rows=True)
    add("archive", _archive).add_argument("archive", help="the archive's folder")
    add("seed-calendar", _seed_calendar)

    command = add("refresh-calendar", _refresh_calendar, job_name=CALENDAR_JOB)
    command.add_argument("--today", type=date.fromisoformat)
    command.add_argument("--lookback", type=int, default=calendar.LOOKBACK_DAYS)
    command.add_argument("--lookahead", type=int, default=calendar.LOOKAHEAD_DAYS)

    add("build", _build, job_name=GOLD_JOB)
    add("export", _export)

    command = add("refresh", _refresh, stamps_rows=True, reads_files=True)
    command.add_argument("landing", nargs="?")
    command.add_argument(
        "--strict", action="store_true", help="stop at the first failed check"
    )

    add("check", _check)

    command = add("compact", _compact)
    table_names = [spec.name for spec in specs.CORE_TABLES]
    command.add_argument("--tables", nargs="+", choices=table_names, default=[])
    command.add_argument("--buckets", type=int)

    command = add("stream", _stream, reads_files=True)
    command.add_argument("name", choices=_STREAMS)
    command.add_argument("source", help="the folder to follow")
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query = add("query", _query, stamps_rows=True)
    sql = add("sql", _sql)
    query.add_argument(
        "name", choices=available_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument("--series", nargs="+", metavar="ID")
    query.add_argument("--month", type=_parse_month, help="as YYYY-MM")
    query.add_argument("--run-id")
    sql.add_argument("statement")
    for command in (query, sql):
        command.add_argument(
            "--output", help="a new folder to write the whole result to"
        )
        command.add_argument(
            "--rows", type=int, default=20, help="how many rows to show instead"
        )
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    run: Callable[[Warehouse, Options], int | None],
    *,
    job_name: str | None = None,
    stamps_rows: bool = False,
    reads_files: bool = False,
) -> argparse.ArgumentParser:
    command = add_parser(name, help=run.__doc__, description=run.__doc__)
    command.set_defaults(run=run)
    command.add_argument("location", help="the warehouse's folder")
    if job_name:
        command.add_argument(
            "--job-name", default=job_name, help="the name to log the run under"
        )
    if job_name or stamps_rows:
        command.add_argument(
            "--now",
            dest="clock",
            type=lambda text: fixed_clock(datetime.fromisoformat(text)),
            default=utc_now,
            help="the UTC time to run at, instead of the present",
        )
    if reads_files:
        command.add_argument(
            "--format", choices=("parquet", "orc", "json"), default="parquet"
        )
    return command
