"""Incrementally update the silver layer from a stream of payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from macrolake.clock import Clock, utc_now
from macrolake.operators.staging import get_rejected_payloads
from macrolake.plans.parallel import run_in_parallel
from macrolake.plans.silver_batch import prepare_batch, upsert_series
from macrolake.sources.readers import spread_scan
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import REJECTED_PAYLOADS
from macrolake.sources.warehouse import Warehouse
from macrolake.streaming.runner import start_stream


def stream_silver(
    warehouse: Warehouse,
    payloads: DataFrame,
    catalog: DataFrame,
    *,
    clock: Clock = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert series and observations for each micro-batch.

    A run may span batches, so only invalid payloads are quarantined and the rest of the run loads.
    """

    def process_batch(batch_df: DataFrame) -> None:
        now = clock()
        with ScratchDir(warehouse.spark) as scratch:
            batch = prepare_batch(warehouse, spread_scan(batch_df), catalog, scratch)
            run_in_parallel(
                warehouse.spark,
                lambda: batch.write_observations(now),
                lambda: upsert_series(warehouse, batch.parsed, catalog, now, scratch),
                lambda: warehouse.table(REJECTED_PAYLOADS).upsert(
                    get_rejected_payloads(batch.parsed)
                ),
            )

    return start_stream(warehouse, "silver", payloads, process_batch, every)
