"""Other readings of the stress components than the published index."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.analytics.moments import pooled_moments
from macrolake.functions.dates import key_month_number
from macrolake.functions.months import economy_month_window
from macrolake.measures import STRESS_SIGNS
from macrolake.operators.scoring import component_count, composite_index, with_z_scores
from macrolake.sources.readers import create_literal_df

LEADING_INDICATORS = ("unemployment_rate", "dff_avg", "t10y2y_avg")

_DELINQUENCY = "cc_delinquency_rate"
_WEIGHTS_SCHEMA = (
    "component string, loading double, explained_share double, training_rows bigint"
)


def stress_point_in_time(fact: DataFrame) -> DataFrame:
    """The index as it could have been known in each month, and how far hindsight differs."""
    return (
        with_z_scores(fact, point_in_time=True)
        .withColumn("point_in_time_index", composite_index())
        .select(
            "economy_id",
            "month_key",
            component_count().alias("component_count"),
            "point_in_time_index",
            (F.col("stress_index") - F.col("point_in_time_index")).alias(
                "hindsight_gap"
            ),
        )
    )


def stress_forward_filled(fact: DataFrame, carry_months: int = 2) -> DataFrame:
    """The index with each delinquency figure carried through its quarter, so it does not jump."""
    recent = economy_month_window().rangeBetween(-carry_months, 0)
    filled = fact.withColumns(
        {
            "was_absent": F.isnull(_DELINQUENCY),
            _DELINQUENCY: F.last(_DELINQUENCY, ignorenulls=True).over(recent),
        }
    )
    return with_z_scores(filled).select(
        "economy_id",
        "month_key",
        F.col(_DELINQUENCY).alias("filled_delinquency"),
        (F.col("was_absent") & F.isnotnull(_DELINQUENCY)).alias("is_carried"),
        composite_index().alias("filled_index"),
    )


def indicator_lead_lag(
    fact: DataFrame,
    indicators: Sequence[str] = LEADING_INDICATORS,
    max_lead: int = 12,
    min_pairs: int = 8,
) -> DataFrame:
    """Per economy, the correlation of delinquency with each indicator some months earlier."""
    month = key_month_number()
    readings = F.create_map(
        *(part for name in indicators for part in (F.lit(name), F.col(name)))
    )
    preceding = F.collect_list(
        F.struct(month.alias("month"), readings.alias("readings"))
    ).over(economy_month_window().rangeBetween(-max_lead, 0))
    # Unlike `corr`, this gives null instead of an error where a side is constant.
    scale = F.stddev_samp("reading") * F.stddev_samp(_DELINQUENCY)
    correlation = F.try_divide(F.covar_samp("reading", _DELINQUENCY), scale).cast(
        "decimal(5,4)"
    )
    return (
        fact.withColumn("preceding", preceding)
        .filter(F.isnotnull(_DELINQUENCY))
        .select("economy_id", "month_key", _DELINQUENCY, F.inline("preceding"))
        .select("*", F.explode("readings").alias("indicator", "reading"))
        .filter("reading IS NOT NULL")
        .groupBy(
            "economy_id", "indicator", (month - F.col("month")).alias("lead_months")
        )
        .agg(F.count("*").alias("pair_count"), correlation.alias("correlation"))
        .filter(F.col("pair_count") >= min_pairs)
    )


def learned_index_weights(fact: DataFrame, min_rows: int = 5) -> DataFrame:
    """The first principal direction of the signed z-scores, pooled over all complete months.

    The cluster reduces the months to a four by four covariance matrix, which is then decomposed.
    """
    scores = {name: F.col(f"z_{name}") * sign for name, sign in STRESS_SIGNS.items()}
    moments = pooled_moments(with_z_scores(fact).withColumns(scores), list(scores))
    weights = []
    if moments.count >= min_rows:
        variances, directions = np.linalg.eigh(moments.covariance)
        leading = (
            directions[:, -1] if directions[:, -1].sum() > 0 else -directions[:, -1]
        )
        share = float(variances[-1] / variances.sum()) if variances.sum() > 0 else None
        weights = [
            (name, float(w), share, moments.count) for name, w in zip(scores, leading)
        ]
    return create_literal_df(fact.sparkSession, weights, _WEIGHTS_SCHEMA)
