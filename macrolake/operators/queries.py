"""Queries that run the core transformations on a data directory without writing any table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macrolake.operators import merge, profiling, runs, staging
from macrolake.operators.observations import build_series_filter
from macrolake.sources.readers import read_table, read_tables, spread_scan
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import (
    CATALOG,
    FACT,
    METADATA_RESPONSES,
    OBSERVATIONS,
    PAYLOADS,
    TRACKER,
)


def series_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest source metadata for each series."""
    return profiling.series_metadata(read_table(spark, data_dir, METADATA_RESPONSES))


def staged_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw payloads as typed, numbered observation rows with their lineage."""
    payloads, catalog = read_tables(spark, data_dir, PAYLOADS, CATALOG)
    return staging.number_staged_observations(spread_scan(payloads), catalog)


def bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw payloads that would fail a load."""
    return staging.bad_payloads(spread_scan(read_table(spark, data_dir, PAYLOADS)))


def pending_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw runs that have not yet been loaded successfully."""
    return runs.pending_runs(*read_tables(spark, data_dir, PAYLOADS, TRACKER))


def silver_value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that loading the pending runs would add, revise, fill or set to null."""
    scratch = ScratchDir(spark)
    read = partial(read_table, spark, data_dir)
    pending_filter = partial(runs.of_pending_runs, tracker=read(TRACKER))
    pending = runs.select_runs(partial(read, PAYLOADS), pending_filter, scratch)
    parsed = scratch.keep(staging.parse_payloads(pending.payloads))
    affected = build_series_filter(parsed, scratch)(read(OBSERVATIONS, around=parsed))
    return merge.detect_value_changes(
        affected, staging.flatten(staging.filter_valid_runs(parsed))
    )
