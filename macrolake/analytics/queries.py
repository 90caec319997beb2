"""Entry points that run the statistics and models against a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from macrolake.analytics import (
    baseline,
    factor,
    nowcast,
    regimes,
    seasonality,
    sketches,
    stress_variants,
    trends,
)
from macrolake.sources.readers import read_table, read_tables, spread_scan
from macrolake.sources.scratch import materialize
from macrolake.sources.specs import CATALOG, FACT, OBSERVATIONS, PAYLOADS

logger = logging.getLogger(__name__)


def stress_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's stress index using only the history up to that month."""
    return stress_variants.stress_point_in_time(read_table(spark, data_dir, FACT))


def stress_forward_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stress index with delinquency forward-filled through its quarter."""
    return stress_variants.stress_forward_filled(read_table(spark, data_dir, FACT))


def indicator_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate delinquency with lagged rates, yield spread and unemployment."""
    return stress_variants.indicator_lead_lag(read_table(spark, data_dir, FACT))


def learned_index_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PCA weights for the stress components, for comparison with equal weights."""
    return stress_variants.learned_index_weights(read_table(spark, data_dir, FACT))


def approx_normal_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each measure and year."""
    return sketches.approx_normal_ranges(
        *read_tables(spark, data_dir, OBSERVATIONS, CATALOG)
    )


def approx_bronze_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct observation counts in the raw log."""
    return sketches.approx_bronze_cardinality(
        spread_scan(read_table(spark, data_dir, PAYLOADS))
    )


def robust_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean and standard deviation, excluding outliers."""
    return baseline.robust_baseline(read_table(spark, data_dir, OBSERVATIONS))


def smoothed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each series with a half-life of 90 days."""
    return trends.smoothed_series(read_table(spark, data_dir, OBSERVATIONS))


def credit_trend_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap between consumer credit and its long-run trend."""
    return trends.credit_trend_gap(read_table(spark, data_dir, FACT))


def delinquency_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict monthly delinquency from 2025 onwards and log the error metrics to date."""
    predictions = materialize(
        nowcast.delinquency_nowcast(read_table(spark, data_dir, FACT))
    )
    logger.info(
        "Delinquency nowcast: %s", nowcast.nowcast_error(predictions).first().asDict()
    )
    return predictions


def delinquency_nowcast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the delinquency nowcast against the published actuals."""
    return nowcast.nowcast_error(
        nowcast.delinquency_nowcast(read_table(spark, data_dir, FACT))
    )


def stress_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the months of all economies into four stress regimes."""
    return regimes.stress_regimes(read_table(spark, data_dir, FACT))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the estimated seasonal component from the unadjusted series."""
    return seasonality.seasonal_adjustment(
        *read_tables(spark, data_dir, OBSERVATIONS, CATALOG)
    )


def mixed_frequency_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each economy's daily latent stress factor."""
    return factor.mixed_frequency_factor(
        *read_tables(spark, data_dir, OBSERVATIONS, CATALOG)
    )


def mixed_frequency_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the indicator loadings of each economy's daily stress factor."""
    return factor.factor_loadings(*read_tables(spark, data_dir, OBSERVATIONS, CATALOG))
