"""Repair key, series and lineage constraint violations in stored observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.clock import Clock, utc_now
from macrolake.functions.dates import timestamp_literal
from macrolake.operators.skew import (
    broadcast_if_small,
    find_skewed_series,
    join_aggregate,
    split_by_skew,
)
from macrolake.operators.staging import OBSERVATION_KEY
from macrolake.plans.identity import highest_id, mark_highest_id
from macrolake.plans.parallel import run_in_parallel
from macrolake.plans.silver_batch import upsert_series
from macrolake.quality.lineage import trace_observations
from macrolake.sources.ranges import repartition_by_range
from macrolake.sources.readers import spread_scan
from macrolake.sources.scratch import ScratchDir, materialize
from macrolake.sources.specs import (
    OBSERVATIONS,
    PAYLOADS,
    QUARANTINED_OBSERVATIONS,
    SERIES,
)
from macrolake.sources.warehouse import Warehouse

_IS_RETAINED = "repair_action IN ('restored', 'kept')"


def repair_silver(
    warehouse: Warehouse, catalog: DataFrame, *, clock: Clock = utc_now
) -> DataFrame:
    """Quarantine null-date and duplicate rows, restore modified values, and insert missing series.

    Returns the output of `compute_repair_actions`, with `series_added` set on retained rows whose
    series was missing. Rows are deleted only after being quarantined. The repair is idempotent.
    """
    scratch = ScratchDir(warehouse.spark)
    now = clock()
    observations = warehouse.writable(OBSERVATIONS)
    series = warehouse.writable(SERIES)
    payloads = spread_scan(warehouse.read(PAYLOADS))
    actions = scratch.keep(compute_repair_actions(observations.read(), payloads))

    to_quarantine = actions.filter(f"NOT {_IS_RETAINED}").withColumns(
        {"reason": F.col("repair_action"), "quarantined_ts_utc": timestamp_literal(now)}
    )
    referenced_series = actions.filter(_IS_RETAINED).select("series_id").distinct()
    missing_series = referenced_series.join(series.read(), "series_id", "left_anti")
    added_series, *_ = run_in_parallel(
        warehouse.spark,
        lambda: upsert_series(warehouse, missing_series, catalog, now, scratch),
        lambda: warehouse.table(QUARANTINED_OBSERVATIONS).upsert(to_quarantine),
        lambda: mark_highest_id(
            warehouse, OBSERVATIONS, highest_id(warehouse, OBSERVATIONS)
        ),
    )
    observations.upsert(actions.filter("repair_action = 'restored'"), to_quarantine)

    return actions.join(
        added_series.select("series_id", "merge_action"), "series_id", "left"
    ).selectExpr(
        *actions.columns, f"merge_action IS NOT NULL AND {_IS_RETAINED} AS series_added"
    )


def compute_repair_actions(observations: DataFrame, payloads: DataFrame) -> DataFrame:
    """Return every observation with its repaired values, `repair_action` and `old_value`.

    The action is `undated` (null date), `duplicate` (same key as a row with a higher id) or
    `restored` (reset to match its source payload). All other rows are `kept`, even if untraceable.
    Violations are materialized first, so full observation rows are not shuffled as long as the
    violations are small enough to broadcast.
    """
    with ScratchDir(observations.sparkSession) as scratch:
        duplicate_keys = materialize(_find_duplicate_keys(observations, scratch))
    duplicate_keys = broadcast_if_small(
        duplicate_keys, F.octet_length("series_id") + 32
    )
    modified = trace_observations(observations, payloads).filter("verdict = 'differs'")
    modified = broadcast_if_small(
        materialize(modified.select("obs_id", "raw_content")), F.lit(48)
    )
    action = (
        F.when(F.isnull("observation_date"), "undated")
        .when(F.col("obs_id") < F.col("last_obs_id"), "duplicate")
        .when(F.isnotnull("raw_content"), "restored")
        .otherwise("kept")
    )
    restored_columns = {
        name: F.when(action == "restored", F.col("raw_content")[name]).otherwise(
            F.col(name)
        )
        for name in ("observation_value", "is_missing")
    }
    return (
        join_aggregate(observations, duplicate_keys, OBSERVATION_KEY, "left")
        .join(modified, "obs_id", "left")
        .withColumns(
            {
                "repair_action": action,
                "old_value": F.col("observation_value"),
                **restored_columns,
            }
        )
        .select(*observations.columns, "repair_action", "old_value")
    )


def _find_duplicate_keys(observations: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each duplicated (series, date) key with its highest id as `last_obs_id`."""

    def find_duplicates(df: DataFrame) -> DataFrame:
        aggregates = F.max("obs_id").alias("last_obs_id"), F.count("*").alias("copies")
        return (
            df.groupBy(OBSERVATION_KEY)
            .agg(*aggregates)
            .filter("copies > 1")
            .drop("copies")
        )

    dated = observations.filter("observation_date IS NOT NULL")
    skewed_series = find_skewed_series(dated, scratch, "observation_date")
    if skewed_series is None:
        return find_duplicates(repartition_by_range(dated, *OBSERVATION_KEY))
    non_skewed, skewed = split_by_skew(dated, skewed_series)
    return find_duplicates(
        repartition_by_range(non_skewed, *OBSERVATION_KEY)
    ).unionByName(find_duplicates(skewed))
