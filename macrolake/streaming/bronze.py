"""Streaming ingestion of landed responses into the bronze layer."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrolake.operators.responses import (
    RESPONSE_KEY,
    to_bronze_payloads,
    failed_responses,
)
from macrolake.operators.skew import broadcast_if_small
from macrolake.plans.ingest import append_payloads, materialize_response_outcomes
from macrolake.plans.parallel import run_in_parallel
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import FAILED_RESPONSES, PAYLOADS, TableSpec
from macrolake.sources.warehouse import Warehouse
from macrolake.streaming.runner import start_stream


def stream_bronze(
    warehouse: Warehouse, responses: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Ingest each response exactly once, writing valid ones to bronze and quarantining the rest.

    Both tables store the response ID and run ID, so they record everything ingested by this stream
    or a batch job. Deduplicating against them keeps the stream stateless.
    """
    return start_stream(
        warehouse, "bronze", responses, partial(_ingest_batch, warehouse), every
    )


def _ingest_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    def drop_already_ingested(df: DataFrame, spec: TableSpec) -> DataFrame:
        # A redelivered response has the same fetch time, so only its date partition is read.
        existing_keys_df = (
            warehouse.writable(spec).read(around=df, audit=True).select(RESPONSE_KEY)
        )
        lookup_df = broadcast_if_small(existing_keys_df, F.octet_length("run_id") + 32)
        return df.join(lookup_df, RESPONSE_KEY, "left_anti")

    with ScratchDir(warehouse.spark) as scratch:
        outcomes_df = materialize_response_outcomes(batch, scratch)
        quarantine_table = warehouse.table(FAILED_RESPONSES)
        run_in_parallel(
            warehouse.spark,
            lambda: append_payloads(
                warehouse,
                drop_already_ingested(to_bronze_payloads(outcomes_df), PAYLOADS),
            ),
            lambda: quarantine_table.append(
                drop_already_ingested(failed_responses(outcomes_df), FAILED_RESPONSES)
            ),
        )
