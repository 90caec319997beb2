"""Run the batch jobs against a sandbox copy of a data directory.

Each query runs the real job and returns its sandbox output. The source directory is not modified.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.analytics import restatement
from macrolake.clock import REFRESH_TIME, fixed_clock
from macrolake.operators import responses
from macrolake.operators.merge import join_merge_actions
from macrolake.operators.runs import of_pending_runs
from macrolake.plans import bootstrap, calendar, drills, gold, ingest, silver
from macrolake.plans.archive import archive_bronze, read_all_payloads
from macrolake.plans.profile import profile_sources
from macrolake.plans.refresh import refresh_warehouse, refresh_with_sign_off
from macrolake.plans.repair import repair_silver
from macrolake.sources.readers import read_table, read_tables, table_path
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import (
    CALENDAR,
    CATALOG,
    CORE_TABLES,
    FACT,
    FAILED_RESPONSES,
    FETCH_RESPONSES,
    METADATA_RESPONSES,
    OBSERVATION_CONTENT_COLUMNS,
    OBSERVATIONS,
    PAYLOADS,
    RUN_LOG,
    SERIES,
    TRACKER,
)
from macrolake.sources.warehouse import Warehouse

BACKFILL_RUN = "BAC0F111-7E3D-4A11-8C0D-E0000000A001"

_LOAD_TABLES = (PAYLOADS, TRACKER, SERIES, OBSERVATIONS, RUN_LOG)


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the tables and rerun creation; return the table inventory."""
    warehouse = Warehouse.sandbox(spark)
    bootstrap.create_tables(warehouse)
    bootstrap.import_tables(warehouse, data_dir)
    bootstrap.create_tables(warehouse)
    return bootstrap.build_table_inventory(warehouse)


def bronze_ingest(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Ingest the landed responses; return the appended payloads, with the length of each body."""
    warehouse = Warehouse.sandbox(spark, data_dir, PAYLOADS)
    landing = table_path(data_dir, FETCH_RESPONSES)
    return ingest.ingest_bronze(warehouse, landing, clock=fixed_clock(now)).select(
        "response_id",
        *(column for column in PAYLOADS.columns if column != "response_json"),
        F.length("response_json").cast("bigint").alias("body_chars"),
    )


def ingest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the failed responses; return them, flagging those recovered in the same run."""
    outcomes = _read_response_outcomes(spark, data_dir)
    quarantine = Warehouse.sandbox(spark).table(FAILED_RESPONSES)
    quarantine.append(responses.failed_responses(outcomes))
    return responses.with_recovered_flag(
        quarantine.read(), responses.filter_valid_responses(outcomes)
    ).select(
        "response_id",
        "run_id",
        "series_id",
        "http_status_code",
        "source_url",
        "reason",
        "recovered",
        "message",
    )


def ingest_run_log(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Log the ingest of the landed responses; return each run's start, series and end entries."""
    entries = responses.build_ingest_log_entries(
        _read_response_outcomes(spark, data_dir)
    )
    ingest.log_ingest(Warehouse.sandbox(spark), entries, started=now, finished=now)
    return entries.withColumn(
        "run_message", F.when(F.col("kind") != "series", F.col("message"))
    ).drop("message", "fetched_ts_utc")


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source; return each series' metadata, date range and missing-value rate."""
    return _run_source_profiling(spark, data_dir)[0]


def source_profile_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the source; return the series that could not be profiled, with their errors."""
    return _run_source_profiling(spark, data_dir)[1]


def silver_load(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Load the pending runs; return all observations with each row's merge action."""
    warehouse = Warehouse.sandbox(spark, data_dir, *_LOAD_TABLES)
    catalog = read_table(spark, data_dir, CATALOG)
    changes = silver.load_silver(warehouse, catalog, clock=fixed_clock(now))
    loaded = join_merge_actions(warehouse.read(OBSERVATIONS), changes, OBSERVATIONS.key)
    return loaded.select(
        "obs_id", *OBSERVATION_CONTENT_COLUMNS, "ingestion_ts_utc", "merge_action"
    )


def silver_load_counts(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Dry-run the pending loads; return the tracker status and row counts for each run."""
    warehouse = Warehouse.sandbox(spark, data_dir, PAYLOADS, TRACKER, OBSERVATIONS)
    catalog = read_table(spark, data_dir, CATALOG)
    return silver.dry_run_load(warehouse, catalog, clock=fixed_clock(now)).select(
        "run_id",
        "status",
        "total_rows_staged",
        "total_rows_inserted",
        "total_rows_updated",
    )


def silver_replay_run(
    spark: SparkSession,
    data_dir: str,
    run_id: str = BACKFILL_RUN,
    now: datetime = REFRESH_TIME,
) -> DataFrame:
    """Replay one run; return the upserted rows, with the existing id and old value for updates."""
    warehouse = Warehouse.sandbox(spark, data_dir, *_LOAD_TABLES)
    catalog = read_table(spark, data_dir, CATALOG)
    return silver.load_silver(
        warehouse, catalog, run_id=run_id, clock=fixed_clock(now)
    ).select(
        *OBSERVATION_CONTENT_COLUMNS,
        F.when(F.col("merge_action") == "UPDATE", F.col("obs_id")).alias(
            "stored_obs_id"
        ),
        "old_value",
        "merge_action",
    )


def silver_load_restart(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Interrupt and restart a load; return each run's success count and silver row count."""
    warehouse = Warehouse.sandbox(spark, data_dir, *_LOAD_TABLES)
    catalog = read_table(spark, data_dir, CATALOG)
    return drills.simulate_load_restart(warehouse, catalog, clock=fixed_clock(now))


def silver_rebuild(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Rebuild silver from the bronze payloads alone; return the observations."""
    warehouse = Warehouse.sandbox(spark, data_dir, PAYLOADS)
    catalog = read_table(spark, data_dir, CATALOG)
    rebuilt = silver.rebuild_silver(warehouse, catalog, clock=fixed_clock(now))
    return rebuilt.select(*OBSERVATION_CONTENT_COLUMNS, "payload_count")


def calendar_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the calendar to cover all observation dates; return the new rows."""
    return calendar.seed_calendar(
        Warehouse.sandbox(spark, data_dir, OBSERVATIONS, CALENDAR)
    )


def calendar_refresh(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Add missing calendar dates around `now`; return the new rows."""
    warehouse = Warehouse.sandbox(spark, data_dir, CALENDAR)
    return calendar.refresh_calendar(warehouse, clock=fixed_clock(now))


def gold_build(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Build the monthly fact table; return all rows with their merge actions."""
    warehouse = Warehouse.sandbox(spark, data_dir, OBSERVATIONS, FACT, CALENDAR)
    result = gold.build_gold(
        warehouse, read_table(spark, data_dir, CATALOG), clock=fixed_clock(now)
    )
    return join_merge_actions(warehouse.read(FACT), result.changes, FACT.key)


def gold_rerun_check(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Build the monthly fact table twice; return the change counts for each build."""
    warehouse = Warehouse.sandbox(spark, data_dir, OBSERVATIONS, FACT, CALENDAR)
    return drills.check_rebuild_idempotency(
        warehouse, read_table(spark, data_dir, CATALOG), now
    )


def bi_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dashboard CSV; return the data read back from it."""
    return gold.export_extract(Warehouse.sandbox(spark, data_dir, FACT, CALENDAR))


def warehouse_full_refresh(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Run the full pipeline on the landed responses; return the dashboard extract."""
    return refresh_warehouse(
        Warehouse.sandbox(spark, data_dir, *CORE_TABLES),
        table_path(data_dir, FETCH_RESPONSES),
        read_table(spark, data_dir, CATALOG),
        clock=fixed_clock(now),
    )


def refresh_sign_off(
    spark: SparkSession,
    data_dir: str,
    now: datetime = REFRESH_TIME,
    strict: bool = False,
) -> DataFrame:
    """Refresh with data quality checks after each stage; return the failures before and after."""
    return refresh_with_sign_off(
        Warehouse.sandbox(spark, data_dir, *CORE_TABLES),
        table_path(data_dir, FETCH_RESPONSES),
        read_table(spark, data_dir, CATALOG),
        strict=strict,
        clock=fixed_clock(now),
    ).report


def bronze_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the superseded payloads; return every payload with its retention reason."""
    warehouse = Warehouse.sandbox(spark, data_dir, PAYLOADS, TRACKER, OBSERVATIONS)
    archive = Warehouse.sandbox(spark)
    reasons = archive_bronze(warehouse, archive)
    return (
        read_all_payloads(warehouse, archive)
        .withColumn("body_chars", F.length("response_json").cast("bigint"))
        .join(reasons, "raw_id")
        .select("raw_id", "run_id", "series_id", "reason", "archived", "body_chars")
    )


def silver_repair(
    spark: SparkSession, data_dir: str, now: datetime = REFRESH_TIME
) -> DataFrame:
    """Repair the observations; return each one with its repair action."""
    warehouse = Warehouse.sandbox(spark, data_dir, PAYLOADS, SERIES, OBSERVATIONS)
    catalog = read_table(spark, data_dir, CATALOG)
    return repair_silver(warehouse, catalog, clock=fixed_clock(now)).select(
        "obs_id",
        "series_id",
        "observation_date",
        "repair_action",
        "old_value",
        "observation_value",
        "is_missing",
        "series_added",
    )


def _read_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.materialize_response_outcomes(
        read_table(spark, data_dir, FETCH_RESPONSES), ScratchDir(spark)
    )


def _run_source_profiling(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return profile_sources(
        Warehouse.sandbox(spark),
        table_path(data_dir, METADATA_RESPONSES),
        table_path(data_dir, FETCH_RESPONSES),
    )
