"""Monthly means per series, updated incrementally as payloads arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from macrolake.functions.dates import date_key
from macrolake.functions.decimals import from_millionths, to_millionths
from macrolake.measures import VALUE_TYPE
from macrolake.operators.observations import build_series_filter
from macrolake.operators.staging import flatten_last_per_date, parse_payloads
from macrolake.sources.ranges import repartition_by_range
from macrolake.sources.readers import spread_scan
from macrolake.sources.scratch import ScratchDir, materialize
from macrolake.sources.specs import NULL, Field, TableSpec
from macrolake.sources.warehouse import Warehouse
from macrolake.streaming.runner import start_stream

MONTHLY_MEANS = TableSpec(
    "gold",
    "series_monthly_means",
    (
        Field("series_id", "string"),
        Field("month_key", "bigint"),
        Field("date_count", "bigint"),
        Field("valid_count", "bigint"),
        Field("month_avg", VALUE_TYPE, NULL),
    ),
    key=("series_id", "month_key"),
    bucket_by="series_id",
    audit=(
        Field(
            "versions",
            "array<struct<day: int, raw_id: bigint, millionths: bigint>>",
            NULL,
        ),
    ),
)


def monthly_means(payloads: DataFrame) -> DataFrame:
    """Compute monthly means per series from batch payloads, using each date's latest version."""
    return _aggregate_changed_months(
        _extract_daily_versions(materialize(parse_payloads(payloads)))
    ).select(MONTHLY_MEANS.columns)


def stream_monthly_means(
    warehouse: Warehouse, payloads: DataFrame, *, every: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the monthly means table.

    Each month's `versions` column stores the value from the latest payload for each day. As a
    result, revisions overwrite earlier values, batch replays are idempotent, and executors hold
    no state between micro-batches.
    """

    def upsert_batch(batch_df: DataFrame) -> None:
        means_table = warehouse.writable(MONTHLY_MEANS)
        with ScratchDir(warehouse.spark) as scratch:
            parsed_df = scratch.keep(parse_payloads(spread_scan(batch_df)))
            existing_df = build_series_filter(parsed_df, scratch)(
                means_table.read(around=parsed_df, audit=True)
            )
            existing_versions_df = existing_df.select(
                *MONTHLY_MEANS.key, F.inline("versions")
            )
            versions_df = existing_versions_df.withColumn(
                "is_stored", F.lit(True)
            ).unionByName(_extract_daily_versions(parsed_df))
            means_table.upsert(scratch.keep(_aggregate_changed_months(versions_df)))

    return start_stream(warehouse, "monthly_means", payloads, upsert_batch, every)


def _extract_daily_versions(parsed_df: DataFrame) -> DataFrame:
    return flatten_last_per_date(parsed_df).select(
        "series_id",
        date_key(F.last_day("observation_date")).alias("month_key"),
        F.dayofmonth("observation_date").alias("day"),
        F.col("source_raw_id").alias("raw_id"),
        to_millionths(F.col("observation_value")).alias("millionths"),
        F.lit(False).alias("is_stored"),
    )


def _aggregate_changed_months(versions_df: DataFrame) -> DataFrame:
    """Return aggregates for months in which any day's latest version is not yet stored."""
    valid_count = F.count("millionths")
    # A sum of eight values cannot overflow a bigint, so only four subtotals need decimal arithmetic.
    subtotals = (
        F.sum(F.when(F.col("day") % 4 == i, F.col("millionths"))) for i in range(4)
    )
    total = sum(F.zeroifnull(subtotal).cast("decimal(19,0)") for subtotal in subtotals)
    return (
        repartition_by_range(versions_df, *MONTHLY_MEANS.key)
        .groupBy(*MONTHLY_MEANS.key, "day")
        .agg(
            F.max("raw_id").alias("raw_id"),
            F.max_by("millionths", "raw_id").alias("millionths"),
            F.max(F.when(F.col("is_stored"), F.col("raw_id"))).alias("stored_raw_id"),
        )
        .groupBy(*MONTHLY_MEANS.key)
        .agg(
            F.count("*").alias("date_count"),
            valid_count.alias("valid_count"),
            from_millionths(F.round(F.try_divide(total, valid_count))).alias(
                "month_avg"
            ),
            F.sort_array(F.collect_list(F.struct("day", "raw_id", "millionths"))).alias(
                "versions"
            ),
            F.expr("bool_or(raw_id IS DISTINCT FROM stored_raw_id) AS is_changed"),
        )
        .filter("is_changed")
        .drop("is_changed")
    )
