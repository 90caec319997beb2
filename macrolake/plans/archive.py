"""Archive raw payloads that have been superseded by later fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.operators.retention import SUPERSEDED, classify_payload_retention
from macrolake.plans.identity import highest_id, mark_highest_id
from macrolake.sources.readers import spread_scan
from macrolake.sources.scratch import ScratchDir, materialize
from macrolake.sources.specs import OBSERVATIONS, PAYLOADS, TRACKER
from macrolake.sources.warehouse import Warehouse


def archive_bronze(warehouse: Warehouse, archive: Warehouse) -> DataFrame:
    """Archive superseded payloads and return the `classify_payload_retention` result for all.

    Pending loads, lineage and rebuilds are unaffected. Payloads are deleted only after they are
    written to the archive, so an interrupted job is safe to rerun.
    """
    live_table = warehouse.writable(PAYLOADS)
    archive_table = archive.writable(PAYLOADS)
    if live_table.path == archive_table.path:
        raise ValueError("The archive needs a location of its own")
    with ScratchDir(warehouse.spark) as scratch:
        tracker = warehouse.read(TRACKER)
        observations = warehouse.read(OBSERVATIONS)
        reasons = classify_payload_retention(
            spread_scan(live_table.read()), tracker, observations, scratch
        )
        reasons = materialize(reasons)
        superseded = reasons.filter(F.col("reason") == SUPERSEDED)
        if not superseded.isEmpty():
            to_archive = scratch.keep(
                live_table.read(audit=True).join(superseded, "raw_id", "left_semi")
            )
            archive_table.append(
                to_archive.join(
                    archive_table.read(around=to_archive), "raw_id", "left_anti"
                )
            )
            mark_highest_id(warehouse, PAYLOADS, highest_id(warehouse, PAYLOADS))
            live_table.upsert(live_table.empty(), leaving=to_archive)
    return reasons


def read_all_payloads(warehouse: Warehouse, archive: Warehouse) -> DataFrame:
    """Return each live or archived payload once, with an `archived` flag, for replay and audit."""
    live = warehouse.read(PAYLOADS)
    archived = archive.read(PAYLOADS).join(live.select("raw_id"), "raw_id", "left_anti")
    return live.withColumn("archived", F.lit(False)).unionByName(
        archived.withColumn("archived", F.lit(True))
    )
