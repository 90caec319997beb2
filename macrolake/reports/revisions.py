"""Reports on source data revisions, reconstructed from the raw payload log.

Invalid payloads are skipped individually; other payloads from the same run are still processed.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.dates import timestamp_literal
from macrolake.operators.ordering import (
    latest_per_group,
    assign_range_blocks,
    with_stretches,
    with_stretches_by_block,
)
from macrolake.operators.skew import find_skewed_series, split_by_skew
from macrolake.operators.staging import (
    OBSERVATION_KEY,
    flatten,
    flatten_last_per_date,
    parse_payloads,
)
from macrolake.sources.scratch import ScratchDir, materialize


def revision_history(payloads: DataFrame) -> DataFrame:
    """Return all versions of each revised observation. A reverted value counts as a new version."""
    previous_value = F.min_by("previous_state.observation_value", "source_raw_id")
    revised_df = _assign_version_numbers(payloads).filter("stretch_count > 1")
    return revised_df.groupBy(
        *OBSERVATION_KEY,
        F.col("stretch_no").cast("int").alias("version_no"),
        "observation_value",
        "is_missing",
    ).agg(
        F.min("source_raw_id").alias("first_raw_id"),
        F.max("source_raw_id").alias("last_raw_id"),
        F.count("*").alias("payload_count"),
        (F.col("observation_value") - previous_value).alias("value_change"),
        F.bool_or(F.col("stretch_no") == F.col("stretch_count")).alias("is_current"),
    )


def observations_as_of(payloads: DataFrame, cut_off: datetime) -> DataFrame:
    """Compare each observation's last value fetched before `cut_off` with its current value.

    The cut-off applies to fetch time, even for payloads that arrived late in the warehouse.
    """
    version = F.struct(
        "fetched_ts_utc", "source_raw_id", "element_pos", "observation_value"
    )
    as_of_version = F.when(
        F.col("fetched_ts_utc") < timestamp_literal(cut_off), version
    )
    as_of_value = F.col("past.observation_value")
    current_value = F.col("present.observation_value")
    return (
        flatten(parse_payloads(payloads))
        .groupBy(OBSERVATION_KEY)
        .agg(F.max(as_of_version).alias("past"), F.max(version).alias("present"))
        .filter("past IS NOT NULL")
        .select(
            *OBSERVATION_KEY,
            as_of_value.alias("value_then"),
            F.col("past.source_raw_id").alias("raw_id_then"),
            current_value.alias("value_now"),
            (~as_of_value.eqNullSafe(current_value)).alias("was_revised"),
        )
    )


def withdrawn_observations(payloads: DataFrame, observations: DataFrame) -> DataFrame:
    """Find stored observations missing from their series' latest payload, up to its last date."""
    histories_df = (
        parse_payloads(payloads)
        .filter("staged_rows > 0")
        .select("series_id", F.col("source_raw_id").alias("current_raw_id"), "dates")
    )
    latest_df = materialize(
        latest_per_group(histories_df, ["series_id"], "current_raw_id")
    )
    last_dates_df = latest_df.select(
        "series_id", "current_raw_id", F.array_max("dates").alias("last_date")
    )
    reported_dates_df = latest_df.select(
        "series_id", F.explode(F.array_distinct("dates")).alias("observation_date")
    )
    # Run the anti join first, as it leaves few rows for the second join. The merge hint prevents
    # a broadcast: Spark underestimates the size of the reported dates from their compressed arrays.
    return (
        observations.filter("observation_date IS NOT NULL")
        .join(reported_dates_df.hint("merge"), OBSERVATION_KEY, "left_anti")
        .join(last_dates_df, "series_id")
        .filter("observation_date < last_date")
        .select("obs_id", *OBSERVATION_KEY, "observation_value", "current_raw_id")
    )


def release_delay(payloads: DataFrame) -> DataFrame:
    """Summarize the days between each value's observation date and its first fetch, per series.

    History backfilled by a series' initial fetch is excluded because it is not a new release.
    """
    first_fetch_ts = F.min("first_seen").over(Window.partitionBy("series_id"))
    delay_days = F.datediff("first_seen", "observation_date")
    return (
        flatten(parse_payloads(payloads))
        .filter("observation_value IS NOT NULL")
        .groupBy(OBSERVATION_KEY)
        .agg(F.min("fetched_ts_utc").alias("first_seen"))
        .withColumn("first_fetch", first_fetch_ts)
        .filter("first_seen > first_fetch")
        .groupBy("series_id")
        .agg(
            F.count("*").alias("release_count"),
            F.min(delay_days).alias("min_delay_days"),
            F.median(delay_days).alias("median_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def _assign_version_numbers(payloads: DataFrame) -> DataFrame:
    """Return one row per payload and date, numbering each run of unchanged values as a version."""
    state = F.struct("observation_value", "is_missing")
    order_column = "source_raw_id"

    def extract_observations(df: DataFrame) -> DataFrame:
        staged_df = flatten_last_per_date(parse_payloads(df))
        return staged_df.select(
            *OBSERVATION_KEY, order_column, "observation_value", "is_missing"
        )

    scratch = ScratchDir(payloads.sparkSession)
    skewed_series = find_skewed_series(payloads, scratch)
    if skewed_series is None:
        return with_stretches(
            extract_observations(payloads), state, OBSERVATION_KEY, order_column
        )
    non_skewed_df, skewed_df = map(
        extract_observations, split_by_skew(payloads, skewed_series)
    )
    blocks_df = assign_range_blocks(scratch.keep(skewed_df), F.col(order_column))
    return with_stretches(
        non_skewed_df, state, OBSERVATION_KEY, order_column
    ).unionByName(
        with_stretches_by_block(blocks_df, state, OBSERVATION_KEY, order_column)
    )
