"""Retention rules that determine which raw payloads must stay in the live log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.operators.runs import of_pending_runs
from macrolake.operators.staging import filter_valid_runs, parse_payloads
from macrolake.sources.scratch import ScratchDir

SUPERSEDED = "superseded"


def classify_payload_retention(
    payloads: DataFrame,
    tracker: DataFrame,
    observations: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each payload's `raw_id` with the first retention `reason` that applies.

    - `pending`: its run has not been loaded yet.
    - `bad_run`: its run is invalid, and a rebuild must continue to exclude it.
    - `referenced`: an observation references it.
    - `current`: it is the latest loaded payload of its series for at least one date.
    - `superseded`: none of the above.
    """

    def flag_raw_ids(rows: DataFrame, id_col: str, flag_col: str) -> DataFrame:
        return rows.selectExpr(f"{id_col} AS raw_id", f"true AS {flag_col}").distinct()

    parsed = scratch.keep(parse_payloads(payloads).drop("values"))
    pending = of_pending_runs(parsed.select("source_raw_id", "run_id"), tracker)
    valid = filter_valid_runs(parsed)
    latest = (
        valid.join(pending, "source_raw_id", "left_anti")
        .select(
            "series_id",
            "source_raw_id",
            F.explode(F.array_compact("dates")).alias("day"),
        )
        .groupBy("series_id", "day")
        .agg(F.max("source_raw_id").alias("source_raw_id"))
    )
    reason = (
        F.when(F.col("is_pending"), "pending")
        .when(F.isnull("is_sound"), "bad_run")
        .when(F.col("is_referenced"), "referenced")
        .when(F.col("is_current"), "current")
        .otherwise(SUPERSEDED)
    )
    return (
        parsed.selectExpr("source_raw_id AS raw_id")
        .join(flag_raw_ids(pending, "source_raw_id", "is_pending"), "raw_id", "left")
        .join(flag_raw_ids(valid, "source_raw_id", "is_sound"), "raw_id", "left")
        .join(
            flag_raw_ids(observations, "source_raw_id", "is_referenced"),
            "raw_id",
            "left",
        )
        .join(flag_raw_ids(latest, "source_raw_id", "is_current"), "raw_id", "left")
        .select("raw_id", reason.alias("reason"))
    )
