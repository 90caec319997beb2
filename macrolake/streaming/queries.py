"""Streaming queries that replay historical data from a data directory.

Each query runs in a sandbox warehouse, restarts between deliveries, and returns its final table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macrolake.operators.responses import compute_ingest_totals
from macrolake.sources.readers import read_table, read_tables, spread_scan
from macrolake.sources.specs import (
    CATALOG,
    FAILED_RESPONSES,
    FETCH_RESPONSES,
    OBSERVATION_CONTENT_COLUMNS,
    OBSERVATIONS,
    PAYLOADS,
    RUN_LOG,
)
from macrolake.sources.warehouse import Warehouse
from macrolake.streaming import bronze, monitors, monthly_means, silver
from macrolake.streaming.replay import replay


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetch responses into bronze and return stored and quarantined totals per run."""
    warehouse = Warehouse.sandbox(spark)
    responses = read_table(spark, data_dir, FETCH_RESPONSES)
    replay(responses, FETCH_RESPONSES, partial(bronze.stream_bronze, warehouse))
    return compute_ingest_totals(
        warehouse.read(PAYLOADS), warehouse.read(FAILED_RESPONSES)
    )


def stream_silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream payloads into an empty silver layer and return the observations."""
    warehouse = Warehouse.sandbox(spark)
    payloads, catalog = read_tables(spark, data_dir, PAYLOADS, CATALOG)
    start_query = partial(silver.stream_silver, warehouse, catalog=catalog)
    replay(spread_scan(payloads), PAYLOADS, start_query)
    return warehouse.read(OBSERVATIONS).select(OBSERVATION_CONTENT_COLUMNS)


def stream_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payload stream by month and return the monthly means."""
    warehouse = Warehouse.sandbox(spark)
    payloads = spread_scan(read_table(spark, data_dir, PAYLOADS))
    start_query = partial(monthly_means.stream_monthly_means, warehouse)
    replay(payloads, PAYLOADS, start_query)
    return warehouse.read(monthly_means.MONTHLY_MEANS)


def stream_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the run log and return the run status summary."""
    warehouse = Warehouse.sandbox(spark)
    run_log = read_table(spark, data_dir, RUN_LOG)
    replay(
        run_log,
        RUN_LOG,
        partial(monitors.stream_run_activity, warehouse),
        stateful=True,
    )
    return monitors.status_board(warehouse.read(monitors.RUN_ACTIVITY))


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fetch responses and return hourly error metrics."""
    warehouse = Warehouse.sandbox(spark)
    responses = read_table(spark, data_dir, FETCH_RESPONSES)
    start_query = partial(monitors.stream_fetch_health, warehouse)
    replay(responses, FETCH_RESPONSES, start_query, stateful=True)
    return warehouse.read(monitors.FETCH_HEALTH)
