"""Upserts as transformations: compute the rows to write from the stored and incoming rows.

Rows are never deleted, and all comparisons are null-safe.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.dates import timestamp_literal
from macrolake.operators.ordering import generate_id, unbounded_frame
from macrolake.operators.skew import join_aggregate, split_by_skew
from macrolake.operators.staging import (
    OBSERVATION_KEY,
    get_latest_versions,
    compute_run_statuses,
)
from macrolake.sources.catalog import DEFAULT_SOURCE, UNKNOWN_FREQUENCY
from macrolake.sources.ranges import has_null, repartition_by_range

IS_CHANGE = "merge_action IN ('INSERT', 'UPDATE')"
IS_KEPT = "merge_action = 'KEEP'"
# The merge actions that `compute_run_outcomes` reads.
IS_COUNTED = "merge_action IN ('INSERT', 'EARLIER', 'NONE')"

# Lineage is part of the content, so a newer payload updates a row even if the value is the same.
# `source_raw_id` comes first so that content structs sort oldest first, starting with null lineage.
_CONTENT_COLUMNS = (
    "source_raw_id",
    "observation_value",
    "is_missing",
    "native_frequency",
    "run_id",
)
_POSITION_COLUMNS = ["source_raw_id", "element_pos"]


def with_merge_action(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Label each incoming row INSERT, UPDATE or NONE. Keys must be unique on both sides."""
    content = F.struct(*(name for name in incoming.columns if name not in key))
    stored_content = stored.select(*key, content.alias("stored"))
    action = (
        F.when(F.isnull("stored"), "INSERT")
        .when(F.col("stored") != content, "UPDATE")
        .otherwise("NONE")
    )
    labelled = incoming.join(stored_content, list(key), "left").withColumn(
        "merge_action", action
    )
    return labelled.drop("stored")


def compute_series_changes(
    stored: DataFrame, payloads: DataFrame, catalog: DataFrame, now: datetime
) -> DataFrame:
    """Return the series dimension upserts that sync the payloads' series with the catalog.

    A series missing from the catalog uses its id as its name.
    """
    incoming = (
        payloads.select("series_id")
        .distinct()
        .join(catalog, "series_id", "left")
        .select(
            "series_id",
            F.coalesce("series_name", "series_id").alias("series_name"),
            F.coalesce("native_frequency", F.lit(UNKNOWN_FREQUENCY)).alias(
                "native_frequency"
            ),
            "units",
            "seasonal_adjustment",
            F.coalesce("source_name", F.lit(DEFAULT_SOURCE)).alias("source"),
        )
    )
    return (
        with_merge_action(incoming, stored, ["series_id"])
        .filter(IS_CHANGE)
        .withColumn("last_refreshed_ts_utc", timestamp_literal(now))
    )


def compute_merge_decisions(
    stored: DataFrame,
    staged: DataFrame,
    skewed_series: DataFrame | None,
    force: bool = False,
) -> DataFrame:
    """Compute the merge actions for upserting staged rows into the stored observations.

    The latest version of a series and date is inserted if that key is not stored. Otherwise it
    overwrites each stored row of the key that differs from it. Rows from a newer payload are only
    overwritten with `force`, so by default loads are idempotent and order-independent.

    Besides the INSERT and UPDATE rows to write, the result includes what `compute_run_outcomes`
    needs: NONE for no-op staged rows, and EARLIER for older versions of an inserted key.
    Unchanged stored rows that have a date are returned as KEEP, with their `ingestion_ts_utc`.
    `skewed_series` is the result of `find_skewed_series`.
    """
    if skewed_series is None:
        matched = _match_by_window(stored, staged, force)
    else:
        non_skewed, skewed = zip(
            split_by_skew(stored, skewed_series), split_by_skew(staged, skewed_series)
        )
        matched = _match_by_window(*non_skewed, force).unionByName(
            _match_by_join(*skewed, force)
        )

    def should_overwrite(source: Column, target: Column) -> Column:
        is_older = F.coalesce(
            source["source_raw_id"] < target["source_raw_id"], F.lit(False)
        )
        return source != target if force else (source != target) & ~is_older

    content = F.struct(*_CONTENT_COLUMNS)
    latest = F.col("winner")
    is_stored = F.isnotnull("obs_id")
    has_effect = should_overwrite(content, F.col("first_copy")) | should_overwrite(
        content, F.col("last_copy")
    )
    action = (
        F.when(
            is_stored,
            F.when(should_overwrite(latest, content), "UPDATE").otherwise("KEEP"),
        )
        .when(~F.col("is_version"), "NONE")
        .when(
            F.isnull("first_copy"),
            F.when(content == latest, "INSERT").otherwise("EARLIER"),
        )
        .when(~has_effect, "NONE")
    )
    is_update = F.col("merge_action") == "UPDATE"
    return (
        matched.withColumn("merge_action", action)
        .withColumn("new", F.when(is_update, latest).otherwise(content))
        .filter("merge_action IS NOT NULL")
        .select(
            "obs_id",
            *OBSERVATION_KEY,
            "new.*",
            F.when(F.expr(IS_KEPT), F.col("ingestion_ts_utc")).alias(
                "ingestion_ts_utc"
            ),
            F.when(is_update, F.col("observation_value")).alias("old_value"),
            "merge_action",
        )
    )


def assign_insert_ids(decisions: DataFrame, max_obs_id: int) -> DataFrame:
    """Assign an `obs_id` to each insert. Materialize the result before shuffling or reusing it."""
    new_id = F.when(F.col("merge_action") == "INSERT", generate_id(max_obs_id))
    return decisions.withColumn("obs_id", F.coalesce("obs_id", new_id))


def get_observation_changes(decisions: DataFrame, now: datetime) -> DataFrame:
    """Return the inserted and updated observations, with `ingestion_ts_utc` set to `now`."""
    return decisions.filter(IS_CHANGE).withColumn(
        "ingestion_ts_utc", timestamp_literal(now)
    )


def get_merged_observations(decisions: DataFrame, now: datetime) -> DataFrame:
    """Return the rows from `get_observation_changes` together with the unchanged stored rows."""
    ingestion_ts = F.when(F.expr(IS_KEPT), F.col("ingestion_ts_utc")).otherwise(
        timestamp_literal(now)
    )
    return decisions.filter(f"{IS_CHANGE} OR {IS_KEPT}").withColumn(
        "ingestion_ts_utc", ingestion_ts
    )


def get_null_key_rows(stored: DataFrame) -> DataFrame:
    """Return stored rows with a null key, which `compute_merge_decisions` won't keep or update."""
    return stored.filter(has_null(["obs_id", *OBSERVATION_KEY]))


def join_merge_actions(
    table: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the matching `merge_action` from `changes` to each table row, defaulting to NONE."""
    actions = changes.filter(~has_null(key)).select(
        *key, F.col("merge_action").alias("action")
    )
    action = F.coalesce(F.max("action").over(Window.partitionBy(*key)), F.lit("NONE"))
    return (
        repartition_by_range(table.unionByName(actions, allowMissingColumns=True), *key)
        .withColumn("merge_action", action)
        .filter("action IS NULL")
        .select(*dict.fromkeys([*key, *table.columns]), "merge_action")
    )


def compute_run_outcomes(parsed: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each run's status with its staged, inserted and updated counts, or with its error.

    The counts match applying the runs sequentially, oldest payload first, without needing a loop.
    Versions from different runs always differ in lineage, so the oldest version of a new key is
    its insert, and every other staged row that has an effect is an update.
    """
    inserts = (
        decisions.filter("merge_action IN ('INSERT', 'EARLIER')")
        .groupBy(OBSERVATION_KEY)
        .agg(F.min_by("run_id", "source_raw_id").alias("run_id"))
        .selectExpr("run_id", "true AS inserts")
    )
    no_ops = decisions.filter("merge_action = 'NONE'").selectExpr(
        "run_id", "false AS inserts"
    )
    run_counts = (
        inserts.union(no_ops)
        .groupBy(F.lower("run_id").alias("run_id"))
        .agg(F.count_if("inserts").alias("inserted"), F.count("*").alias("not_updated"))
    )
    staged_count = F.col("total_rows_staged")
    totals = {
        "total_rows_inserted": F.when(
            staged_count.isNotNull(), F.zeroifnull("inserted")
        ),
        "total_rows_updated": staged_count - F.zeroifnull("not_updated"),
    }
    outcomes = (
        compute_run_statuses(parsed)
        .join(run_counts, "run_id", "left")
        .withColumns(totals)
    )
    return outcomes.drop("inserted", "not_updated")


def detect_value_changes(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Return staged changes to the value or missing flag, ignoring lineage-only changes.

    For duplicate stored keys, the row with the highest `obs_id` is the one compared.
    """
    current = stored.groupBy(OBSERVATION_KEY).agg(
        F.max_by("observation_value", "obs_id").alias("old_value"),
        F.max_by("is_missing", "obs_id").alias("was_missing"),
        F.max_by("source_raw_id", "obs_id").alias("old_raw_id"),
    )
    old_value = F.col("old_value")
    new_value = F.col("observation_value")
    change_kind = (
        F.when(F.isnull("was_missing"), "new")
        .when(old_value.isNull() & new_value.isNotNull(), "filled")
        .when(old_value.isNotNull() & new_value.isNull(), "blanked")
        .when(old_value != new_value, "revised")
        .when(F.col("was_missing") != F.col("is_missing"), "reflagged")
    )
    return (
        get_latest_versions(staged)
        # Both sides are already partitioned by the join key, so a broadcast would only add cost.
        .join(current.hint("merge"), OBSERVATION_KEY, "left")
        .filter("old_raw_id IS NULL OR old_raw_id <= source_raw_id")
        .select(
            *OBSERVATION_KEY,
            change_kind.alias("change_kind"),
            "old_value",
            new_value.alias("new_value"),
            "is_missing",
            (new_value - old_value).alias("value_change"),
            "source_raw_id",
        )
        .filter("change_kind IS NOT NULL")
    )


def _match_by_window(stored: DataFrame, staged: DataFrame, force: bool) -> DataFrame:
    """Union stored and staged rows and add per-key aggregates, using one shuffle and one sort.

    `is_version` marks a run's last staged row for the key.
    """
    run = F.col("run")
    window = Window.partitionBy(OBSERVATION_KEY).orderBy(
        "obs_id", run, *_POSITION_COLUMNS
    )
    aggs = {
        name: agg.over(unbounded_frame(window))
        for name, agg in _key_aggregates(force).items()
    }
    return (
        repartition_by_range(_union_stored_and_staged(stored, staged), *OBSERVATION_KEY)
        .withColumn("run", F.when(F.isnull("obs_id"), F.lower("run_id")))
        .withColumns({"is_version": ~F.lead(run).over(window).eqNullSafe(run), **aggs})
        .drop("run")
    )


def _match_by_join(stored: DataFrame, staged: DataFrame, force: bool) -> DataFrame:
    """Skew-safe variant of `_match_by_window` that aggregates per key and joins the result back."""
    versions = get_latest_versions(staged.withColumn("run", F.lower("run_id")), "run")
    element_key = [*_POSITION_COLUMNS, "observation_date"]
    versions = versions.selectExpr(*element_key, "true AS is_version")
    flagged = staged.join(versions.hint("merge"), element_key, "left")
    rows = _union_stored_and_staged(stored, flagged, "is_version").fillna(
        {"is_version": False}
    )
    aggs = [agg.alias(name) for name, agg in _key_aggregates(force).items()]
    aggregated = (
        _union_stored_and_staged(stored, staged).groupBy(OBSERVATION_KEY).agg(*aggs)
    )
    return join_aggregate(rows, aggregated, OBSERVATION_KEY, "left")


def _union_stored_and_staged(
    stored: DataFrame, staged: DataFrame, *extra_cols: str
) -> DataFrame:
    """Union the staged rows with stored rows that have a key. Only stored rows have an `obs_id`."""
    incoming = staged.select(
        *OBSERVATION_KEY, *_CONTENT_COLUMNS, "element_pos", *extra_cols
    )
    existing = stored.dropna(subset=OBSERVATION_KEY).select(
        *OBSERVATION_KEY, *_CONTENT_COLUMNS, "obs_id", "ingestion_ts_utc"
    )
    return incoming.unionByName(existing, allowMissingColumns=True)


def _key_aggregates(force: bool) -> dict[str, Column]:
    """Build the per-key aggregates: the latest staged version and two of the stored rows.

    The two rows are chosen so that a version which overwrites any stored row overwrites one of
    them: the min and max by content among the oldest stored rows, or among all with `force`.
    """
    is_stored = F.isnotnull("obs_id")
    content = F.struct(*_CONTENT_COLUMNS)
    age_sort_key = F.lit(0) if force else F.bitwise_not("source_raw_id")
    return {
        "winner": F.max_by(content, F.when(~is_stored, F.struct(*_POSITION_COLUMNS))),
        "first_copy": F.min(F.when(is_stored, content)),
        "last_copy": F.max_by(
            content, F.when(is_stored, F.struct(age_sort_key, content))
        ),
    }
