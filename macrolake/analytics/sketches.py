"""Approximate aggregations using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.dates import week_start
from macrolake.functions.decimals import from_millionths, to_millionths
from macrolake.operators.observations import valid_observations, with_measure
from macrolake.operators.ordering import cumulative_frame
from macrolake.operators.staging import OBSERVATION_KEY, flatten, parse_payloads

PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Sized for a quantile rank error below 0.1% and a distinct-count standard error of 0.4%.
_QUANTILE_SKETCH_SIZE = 4096
_DISTINCT_SKETCH_BITS = 16


def approx_normal_ranges(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate percentiles, per measure and year.

    All economies are pooled. Values are sketched as integer millionths, so each estimate is
    exactly one of the stored values.
    """
    value = F.col("observation_value")
    sketches = (
        with_measure(valid_observations(observations), catalog)
        .filter("measure IS NOT NULL")
        .groupBy("measure", F.year("observation_date").alias("year_num"))
        .agg(
            F.count("*").alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.kll_sketch_agg_bigint(to_millionths(value), _QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    percentile_cols = {
        name: from_millionths(F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank)))
        for name, rank in PERCENTILES.items()
    }
    return sketches.withColumns(percentile_cols).drop("sketch")


def approx_bronze_cardinality(payloads: DataFrame) -> DataFrame:
    """Count staged rows per fetch week, and estimate weekly and cumulative distinct observations."""
    weekly_sketches = (
        flatten(parse_payloads(payloads))
        .groupBy(
            week_start(F.col("fetched_ts_utc").cast("date")).alias("week_start_date")
        )
        .agg(
            F.count("*").alias("staged_rows"),
            F.hll_sketch_agg(F.xxhash64(*OBSERVATION_KEY), _DISTINCT_SKETCH_BITS).alias(
                "sketch"
            ),
        )
    )
    # An unpartitioned window is safe here: there is one sketch per week, regardless of log size.
    cumulative_window = cumulative_frame(Window.orderBy("week_start_date"))
    return weekly_sketches.select(
        "week_start_date",
        "staged_rows",
        F.hll_sketch_estimate("sketch").alias("distinct_keys"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "cumulative_keys"
        ),
    )
