"""Trend estimation for noisy time series with gaps."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.dates import key_month_number
from macrolake.functions.numerics import solve_banded
from macrolake.operators.observations import one_value_per_date
from macrolake.operators.ordering import cumulative_frame

# The standard Hodrick-Prescott smoothing parameter for monthly data (Ravn and Uhlig, 2002).
MONTHLY_SMOOTHNESS = 129_600

# Weights double with each half-life and would overflow after about 1,000 half-lives.
_HALF_LIVES_PER_SEGMENT = 900


def smoothed_series(observations: DataFrame, half_life_days: float = 90) -> DataFrame:
    """Compute each series' exponentially weighted moving average, decaying by days, not rows.

    The recurrence unrolls to a running sum of terms that double every half-life, divided by the
    current weight. To avoid overflow, weights reset in segments of 900 half-lives. Each segment
    carries over the previous segment's sum; older contributions are below double precision.
    """
    segment_days = math.ceil(_HALF_LIVES_PER_SEGMENT * half_life_days)
    day = F.unix_date("observation_date")
    segment = F.col("era")
    value = F.col("observation_value").cast("double")
    # All three windows share a compatible ordering, so the rows are sorted only once.
    date_window = Window.partitionBy("series_id").orderBy(segment, "observation_date")
    segment_window = cumulative_frame(
        Window.partitionBy("series_id", segment).orderBy("observation_date")
    )
    prev_segment_window = (
        Window.partitionBy("series_id").orderBy(segment).rangeBetween(-1, -1)
    )

    gap_days = F.datediff(
        "observation_date", F.lag("observation_date").over(date_window)
    )
    weight = F.pow(2.0, F.pmod(day, F.lit(segment_days)) / half_life_days)
    carryover = F.zeroifnull(F.sum("term").over(prev_segment_window)) * 0.5 ** (
        segment_days / half_life_days
    )
    smoothed = (F.sum("term").over(segment_window) + carryover) / weight
    return (
        one_value_per_date(observations)
        .withColumn("era", F.floor(day / segment_days))
        .withColumns(
            {
                "term": (1 - F.zeroifnull(F.pow(0.5, gap_days / half_life_days)))
                * value
                * weight,
                "least": F.min("observation_value").over(cumulative_frame(date_window)),
                "greatest": F.max("observation_value").over(
                    cumulative_frame(date_window)
                ),
            }
        )
        .select(
            "series_id",
            "observation_date",
            "observation_value",
            # Clamp so that floating-point error cannot push the mean outside the observed range.
            F.greatest("least", F.least("greatest", smoothed)).alias("smoothed"),
        )
    )


def credit_trend_gap(
    fact: DataFrame, smoothness: float = MONTHLY_SMOOTHNESS
) -> DataFrame:
    """Compare each economy's consumer credit with its Hodrick-Prescott trend, fitted in log space.

    Months without a positive value get zero weight, so the trend interpolates across them.
    """

    @F.pandas_udf("array<double>")
    def fit_log_trend(months: pd.Series, credits: pd.Series) -> pd.Series:
        trends = []
        for month, credit in zip(months, credits):
            offsets = month - month[0]
            log_credit = np.log(credit)
            # The filter preserves linear trends, so detrend first to improve precision.
            linear_trend = np.interp(offsets, offsets[[0, -1]], log_credit[[0, -1]])
            weights, targets = np.zeros((2, offsets[-1] + 1))
            weights[offsets], targets[offsets] = 1, log_credit - linear_trend
            penalties = np.full(offsets[-1] - 1, float(smoothness))
            residual_trend = solve_banded(
                weights + np.convolve(penalties, [1, 4, 1]),
                np.convolve(penalties, [0, -2, -2]),
                np.convolve(penalties, [0, 0, 1]),
                targets,
            )
            trends.append(linear_trend + residual_trend[offsets])
        return pd.Series(trends)

    point = F.struct(
        "month_key",
        key_month_number().alias("month"),
        F.col("consumer_credit_total").cast("double").alias("credit"),
    )
    return (
        fact.where("consumer_credit_total > 0")
        .groupBy("economy_id")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .where("size(points) >= 3")
        .withColumn("log_trend", fit_log_trend("points.month", "points.credit"))
        .select("economy_id", F.inline(F.arrays_zip("points", "log_trend")))
        .select(
            "economy_id",
            "points.month_key",
            F.exp("log_trend").alias("credit_trend"),
            (F.col("points.credit") / F.exp("log_trend")).alias("ratio_to_trend"),
        )
    )
