"""Rolling z-score outlier detection for observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.decimals import to_millionths
from macrolake.operators.observations import one_value_per_date

# Floating-point comparison is unreliable this close to the threshold, so the exact check is used.
_FLOAT_TOLERANCE = 1e-9


def detect_rolling_outliers(
    observations: DataFrame, window_size: int = 30, threshold: int = 4
) -> DataFrame:
    """Return values more than `threshold` standard deviations from their rolling mean.

    The window is the previous `window_size` values. A value is skipped if its window is incomplete
    or has zero variance. Sums use differences from the previous value, in integer millionths, to
    avoid losing precision on series with large values.
    """
    window = Window.partitionBy("series_id").orderBy("observation_date")
    lag_columns = [
        F.lag("level", i).over(window).alias(f"lag_{i}")
        for i in range(1, window_size + 1)
    ]
    deltas = [f"(lag_{i} - lag_1)" for i in range(1, window_size + 1)]
    total = F.col("total")
    sum_squares = F.col("squares")
    variance = (sum_squares - total * total / window_size) / (window_size - 1)
    abs_z_score = F.abs("deviation")
    is_outlier = _is_outlier_exact(
        F.col("step"), F.array(*map(F.expr, deltas)), window_size, threshold
    )
    return (
        one_value_per_date(observations)
        .withColumn("level", to_millionths(F.col("observation_value")))
        .select("*", *lag_columns)
        .filter(f"lag_{window_size} IS NOT NULL")
        .withColumns(
            {
                "step": F.expr("level - lag_1"),
                "total": F.expr(" + ".join(f"double{delta}" for delta in deltas)),
                "squares": F.expr(
                    " + ".join(f"double{delta} * {delta}" for delta in deltas)
                ),
            }
        )
        .withColumn(
            "deviation",
            F.try_divide(F.col("step") - total / window_size, F.sqrt(variance)),
        )
        # Filter with explode: predicate pushdown would inline all the sums into a regular filter.
        .withColumn(
            "deviation",
            F.explode(
                F.when(abs_z_score > threshold - _FLOAT_TOLERANCE, F.array("deviation"))
            ),
        )
        .filter(
            (abs_z_score > threshold + _FLOAT_TOLERANCE)
            | F.coalesce(is_outlier, abs_z_score > threshold)
        )
        .select("series_id", "observation_date", "observation_value", "deviation")
    )


def _is_outlier_exact(value: Column, sample: Column, n: int, threshold: int) -> Column:
    """Evaluate the z-score test in exact integer arithmetic, without division or square roots.

    Returns null on overflow, which only occurs for deltas in the tens of billions.
    """
    zero = F.lit(0).cast("decimal(38,0)")
    decimal_sample = sample.cast("array<decimal(19,0)>")
    total = F.aggregate(decimal_sample, zero, lambda acc, x: acc + x)
    sum_squares = F.aggregate(
        decimal_sample, zero, lambda acc, x: F.try_add(acc, x * x)
    )
    scaled_deviation = value.cast("decimal(19,0)") * n - total
    scaled_variance = F.try_multiply(sum_squares, F.lit(n)) - F.try_multiply(
        total, total
    )
    return F.try_multiply(
        scaled_deviation, scaled_deviation * (n - 1)
    ) > F.try_multiply(scaled_variance, F.lit(threshold * threshold * n))
