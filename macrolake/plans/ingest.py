"""Ingest landed responses into the append-only bronze layer."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.clock import Clock, utc_now
from macrolake.functions.dates import timestamp_literal
from macrolake.operators.responses import (
    LOG_KINDS,
    to_bronze_payloads,
    deduplicate_responses,
    failed_responses,
    build_ingest_log_entries,
    classify_responses,
)
from macrolake.operators.runs import BRONZE_JOB
from macrolake.plans.bookkeeping import append_log
from macrolake.plans.identity import highest_id
from macrolake.plans.parallel import run_in_parallel
from macrolake.sources.readers import read_files
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import FAILED_RESPONSES, FETCH_RESPONSES, PAYLOADS
from macrolake.sources.warehouse import Warehouse


def ingest_bronze(
    warehouse: Warehouse,
    landing: str,
    *,
    file_format: str = "parquet",
    job_name: str = BRONZE_JOB,
    clock: Clock = utc_now,
) -> DataFrame:
    """Append valid responses from `landing` to bronze, quarantine the rest, and log each run.

    A failed response does not block the rest of its run. Bronze logs every delivery, so ingesting
    a directory twice stores its responses twice; the resulting silver values are the same.
    Returns the appended payloads, each with its `response_id`.
    """
    spark, started = warehouse.spark, clock()
    responses = read_files(spark, landing, FETCH_RESPONSES, file_format)
    with ScratchDir(spark) as scratch:
        outcomes = materialize_response_outcomes(responses, scratch)
        new_id_range, _ = run_in_parallel(
            spark,
            lambda: append_payloads(warehouse, to_bronze_payloads(outcomes)),
            lambda: warehouse.table(FAILED_RESPONSES).append(
                failed_responses(outcomes)
            ),
        )
        log_ingest(
            warehouse, build_ingest_log_entries(outcomes), started, clock(), job_name
        )
    return (
        warehouse.table(PAYLOADS)
        .read(audit=True)
        .filter(F.col("raw_id").between(*new_id_range))
    )


def materialize_response_outcomes(
    responses: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Deduplicate, classify and materialize the responses so each body is parsed only once."""
    return scratch.keep(classify_responses(deduplicate_responses(responses, scratch)))


def append_payloads(warehouse: Warehouse, payloads: DataFrame) -> tuple[int, int]:
    """Append payloads with ids above the high-water mark, and return the assigned id range.

    `raw_id` is `response_id` plus a constant offset, which preserves arrival order without a sort
    and keeps ids deterministic across task retries.
    """
    bronze = warehouse.writable(PAYLOADS)
    high_water_mark, (min_response_id, max_response_id) = run_in_parallel(
        warehouse.spark,
        lambda: highest_id(warehouse, PAYLOADS),
        lambda: payloads.agg(F.min("response_id"), F.max("response_id")).first(),
    )
    if min_response_id is None:
        return high_water_mark + 1, high_water_mark
    offset = max(0, high_water_mark + 1 - min_response_id)
    bronze.append(payloads.withColumn("raw_id", F.col("response_id") + offset))
    return min_response_id + offset, max_response_id + offset


def log_ingest(
    warehouse: Warehouse,
    entries: DataFrame,
    started: datetime,
    finished: datetime,
    job_name: str = BRONZE_JOB,
) -> None:
    """Append `build_ingest_log_entries` output to the run log, with increasing ids in each run."""
    timestamp_columns = {
        "started_utc_dt": F.coalesce("fetched_ts_utc", timestamp_literal(started)),
        "finished_utc_dt": F.when(
            F.col("kind") != "start", timestamp_literal(finished)
        ),
    }
    kind_order = F.array_position(F.lit(list(LOG_KINDS)), F.col("kind"))
    ordered = entries.withColumns(timestamp_columns).orderBy(
        kind_order, "response_id", "run_id"
    )
    append_log(warehouse, job_name, ordered)
