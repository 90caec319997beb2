"""Robust per-series mean and standard deviation using iterative sigma clipping.

Clipping only removes values from the tails. A single pass can therefore reduce a series of any
size to its moments and tail values, which is enough to run many clipping iterations. A series
that exhausts its tail values before converging is reprocessed in another pass with larger tails.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from macrolake.functions.decimals import MILLION, from_millionths, to_millionths
from macrolake.functions.numerics import clip_tails
from macrolake.operators.observations import valid_observations
from macrolake.operators.ordering import top_n_per_group
from macrolake.operators.skew import find_skewed_series, split_by_skew
from macrolake.sources.ranges import task_count
from macrolake.sources.scratch import ScratchDir

# Values are split into high and low parts at this base so that sums of squares cannot overflow.
_SPLIT_BASE = 10**9

# The few series that need additional passes collect this many times more tail values.
_REFINEMENT_SHARDS = 1024

_STATE_SCHEMA = (
    "series_id string, floor bigint, ceiling bigint, steps bigint, is_settled boolean,"
    " seen_count bigint, kept_count bigint, mean bigint, sd double"
)


def robust_baseline(
    observations: DataFrame, num_stddevs: int = 3, tail_size: int = 200
) -> DataFrame:
    """Compute each series' mean and standard deviation after sigma clipping converges.

    `tail_size` is the number of distinct values collected from each tail in the first pass. It
    affects only the number of passes, never the result.
    """
    values = valid_observations(observations).select("series_id", "observation_value")
    scratch = ScratchDir(observations.sparkSession)
    pass_results = []
    while True:
        metrics = Observation()
        unconverged_count = F.count_if(~F.col("is_settled")).alias("unsettled")
        summaries = _summarise_with_skew_handling(
            values, tail_size, _REFINEMENT_SHARDS if pass_results else 1, scratch
        )
        pass_results.append(
            scratch.keep(
                _clip_outliers(summaries, num_stddevs).observe(
                    metrics, unconverged_count
                )
            )
        )
        if not metrics.get["unsettled"]:
            break
        values = scratch.keep(
            _filter_within_bounds(values, pass_results[-1].where("NOT is_settled"))
        )

    kept_count = F.min("kept_count")
    return (
        reduce(DataFrame.unionByName, pass_results)
        .groupBy("series_id")
        .agg(
            F.sum("steps").cast("int").alias("round_count"),
            kept_count.alias("kept_count"),
            (F.max("seen_count") - kept_count).alias("dropped_count"),
            from_millionths(F.max_by("mean", "is_settled")).alias("baseline_mean"),
            F.nullifzero(F.max_by("sd", "is_settled") / MILLION).alias("baseline_sd"),
        )
    )


def _filter_within_bounds(values: DataFrame, states: DataFrame) -> DataFrame:
    in_bounds = to_millionths(F.col("observation_value")).between(
        F.col("floor"), F.col("ceiling")
    )
    return values.join(states, "series_id").where(in_bounds).select(values.columns)


def _summarise_with_skew_handling(
    values: DataFrame, tail_size: int, num_shards: int, scratch: ScratchDir
) -> DataFrame:
    """Summarise each series, handling skewed series separately.

    Non-skewed series are shuffled once into partitions of bounded size. Skewed series stay
    distributed across partitions.
    """

    def repartition_and_summarise(df: DataFrame) -> DataFrame:
        return _summarise(
            df.repartition(task_count(df), "series_id"), tail_size, num_shards
        )

    skewed_series = find_skewed_series(values, scratch)
    if skewed_series is None:
        return repartition_and_summarise(values)
    non_skewed_df, skewed_df = split_by_skew(values, skewed_series)
    return repartition_and_summarise(non_skewed_df).unionByName(
        _summarise(skewed_df, tail_size, num_shards)
    )


def _summarise(values: DataFrame, tail_size: int, num_shards: int) -> DataFrame:
    """Compute each series' exact moments and its distinct tail values with their counts.

    Each shard of a series contributes its own tail values. A merged tail is complete only up to
    the first entry flagged `is_last`. The lower tail is listed first, then the upper tail.
    """
    histogram = (
        values.groupBy("series_id", "observation_value")
        .agg(F.count("*").alias("copies"))
        .select(
            "series_id",
            to_millionths(F.col("observation_value")).alias("value"),
            "copies",
        )
    )
    high = F.expr(f"value DIV {_SPLIT_BASE}")
    low = F.col("value") % _SPLIT_BASE
    terms = (1, F.col("value"), high * high, high * low, low * low)
    value_count = F.col("copies").cast("decimal(17,0)")
    moments = histogram.groupBy("series_id").agg(
        F.array(*(F.sum(value_count * term) for term in terms)).alias("sums")
    )

    tail_candidates = histogram.withColumn(
        "side", F.explode(F.lit([-1, 1]))
    ).withColumns(
        {
            "inward": F.expr("-side * value"),
            "shard": F.pmod(F.xxhash64("value"), F.lit(num_shards)),
        }
    )
    tails = top_n_per_group(
        tail_candidates, ["series_id", "side", "shard"], ["inward"], tail_size, "depth"
    ).withColumn("is_last", F.col("depth") == tail_size)
    entries = F.sort_array(
        F.collect_list(F.struct("side", "inward", "copies", "is_last"))
    )
    return (
        tails.groupBy("series_id")
        .agg(entries.alias("entries"))
        .select("series_id", "entries.inward", "entries.copies", "entries.is_last")
        .join(moments, "series_id")
    )


def _clip_outliers(summaries: DataFrame, num_stddevs: int) -> DataFrame:
    def extract_tails(summary: tuple) -> Iterator[list[tuple[int, int]]]:
        tail_arrays = (
            array.reshape(2, -1)
            for array in (summary.inward, summary.copies, summary.is_last)
        )
        for sign, sort_keys, counts, is_last in zip((1, -1), *tail_arrays):
            cutoff = is_last.argmax() + 1 if is_last.any() else None
            yield list(zip((sign * sort_keys[:cutoff]).tolist(), counts.tolist()))

    def clip_series(summary: tuple) -> dict:
        count, total, high_squares, cross_products, low_squares = map(int, summary.sums)
        sum_squares = (
            high_squares * _SPLIT_BASE + 2 * cross_products
        ) * _SPLIT_BASE + low_squares
        clipped = clip_tails(
            count, total, sum_squares, *extract_tails(summary), num_stddevs
        )
        abs_mean = (2 * abs(clipped.total) + clipped.count) // (2 * clipped.count)
        variance_numerator = clipped.count * clipped.squares - clipped.total**2
        return {
            "series_id": summary.series_id,
            "floor": clipped.floor,
            "ceiling": clipped.ceiling,
            "steps": clipped.steps,
            "is_settled": clipped.is_settled,
            "seen_count": count,
            "kept_count": clipped.count,
            "mean": abs_mean if clipped.total >= 0 else -abs_mean,
            "sd": math.sqrt(
                variance_numerator / (clipped.count * max(clipped.count - 1, 1))
            ),
        }

    def clip_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(clip_series, batch.itertuples()))

    return summaries.mapInPandas(clip_batches, _STATE_SCHEMA)
