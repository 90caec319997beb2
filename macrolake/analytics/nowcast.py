"""Nowcast of the quarterly credit card delinquency rate from monthly indicators.

This is a random-intercept model. A linear regression pooled over all economies gives the slopes.
Each economy's intercept is shrunk towards the pooled intercept, more strongly when it has less data.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.analytics.moments import Moments, pooled_moments

FEATURES = ("unemployment_rate", "dff_avg")
LABEL = "cc_delinquency_rate"


def delinquency_nowcast(fact: DataFrame, first_year: int = 2025) -> DataFrame:
    """Predict monthly delinquency from `first_year` onwards, training on earlier months."""
    features_df = fact.dropna(subset=list(FEATURES))
    is_prediction_month = F.col("month_key") > first_year * 10000
    training_df = features_df.filter(~is_prediction_month & F.isnotnull(LABEL))
    moments = pooled_moments(training_df, [*FEATURES, LABEL])
    pooled_prediction = _fit_least_squares(moments)

    residual = F.col(LABEL) - pooled_prediction
    residual_stats = training_df.groupBy("economy_id").agg(
        F.count("*").alias("months"),
        F.avg(residual).alias("level"),
        F.var_pop(residual).alias("noise"),
    )
    random_intercept = F.zeroifnull(F.col("level") * _shrinkage_weight(residual_stats))
    return (
        features_df.filter(is_prediction_month & F.lit(moments.count > 0))
        .join(residual_stats, "economy_id", "left")
        .select(
            "economy_id",
            "month_key",
            F.col(LABEL).alias("actual_rate"),
            # Round for reproducibility: further digits depend on the partition summation order.
            F.round(pooled_prediction + random_intercept, 8).alias("predicted_rate"),
        )
    )


def nowcast_error(predictions: DataFrame) -> DataFrame:
    """Return one row of error metrics comparing predictions with the published actuals."""
    error = F.col("predicted_rate") - F.col("actual_rate")
    return predictions.agg(
        F.count("*").alias("estimated_months"),
        F.count(error).alias("labelled_months"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.avg(error).alias("bias"),
    )


def _fit_least_squares(moments: Moments) -> Column:
    """Return the least-squares prediction expression. Handles constant or collinear features."""
    if not moments.count:
        return F.lit(0.0)
    slopes = np.linalg.lstsq(
        moments.covariance[:-1, :-1], moments.covariance[:-1, -1], 1e-12
    )[0]
    intercept = moments.means[-1] - slopes @ moments.means[:-1]
    terms = (F.col(name) * float(slope) for name, slope in zip(FEATURES, slopes))
    return sum(terms, F.lit(float(intercept)))


def _shrinkage_weight(residual_stats: DataFrame) -> Column:
    """Return the fraction of an economy's mean residual attributed to signal rather than noise."""
    noise_variance, mean_squared_level, mean_inverse_months = residual_stats.agg(
        F.expr("try_divide(sum(noise * months), sum(months - 1))"),
        F.expr("avg(level * level)"),
        F.expr("avg(1 / months)"),
    ).first()
    if noise_variance is None:
        return F.lit(0.0)
    signal_variance = max(
        mean_squared_level - noise_variance * mean_inverse_months, 0.0
    )
    return F.try_divide(
        F.lit(signal_variance), signal_variance + noise_variance / F.col("months")
    )
