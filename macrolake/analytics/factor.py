"""Daily stress factor per economy, estimated from mixed-frequency series.

The model treats each indicator as a noisy measurement of one persistent latent factor. Estimation
has two steps (Doz, Giannone and Reichlin, 2011): fit loadings from the indicators' monthly
correlations, then find the factor's most likely daily path given each observation on its own date.
No imputation is needed, so series can have different start dates, end dates and publication lags.

Spark aggregates each economy to one standardised row per day, regardless of its number of series.
The model is fitted on that table, so its input size is bounded by the number of calendar days.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.dates import month_number
from macrolake.functions.numerics import register_pickle_by_value, solve_banded
from macrolake.operators.observations import pivot_daily_measures
from macrolake.operators.scoring import with_z_scores

register_pickle_by_value(__name__)

# Prior sign of each indicator's correlation with stress, which enough data can override.
# Debt growth has a neutral prior: it contributes only through observed correlation with the others.
INDICATOR_SIGNS = {
    "policy_rate": 1,
    "yield_spread": -1,
    "unemployment": 1,
    "delinquency": 1,
    "card_growth": 0,
    "credit_growth": 0,
}

_INDICATOR_MEASURES = {
    "policy_rate": "dff_avg",
    "long_yield": "dgs10_avg",
    "short_yield": "dgs2_avg",
    "unemployment": "unemployment_rate",
    "delinquency": "cc_delinquency_rate",
    "card": "cc_balance_avg",
    "credit": "consumer_credit_total",
}

# Prior correlation between two indicators, and its weight in months of overlapping data.
_PRIOR_CORRELATION = 0.5
_PRIOR_MONTHS = 6
_MIN_NOISE_SHARE = 0.1


def mixed_frequency_factor(
    observations: DataFrame, catalog: DataFrame, half_life_days: float = 365
) -> DataFrame:
    """Estimate the daily `stress_factor` from each economy's first observation to its last.

    The factor is in standard deviations, with 0 as normal. `reading_count` is the number of
    indicators observed that day. Without new data, the factor decays by half in `half_life_days`.
    """

    def estimate_factor(scores: pd.DataFrame) -> pd.DataFrame:
        return _smooth_factor(scores, persistence=0.5 ** (1 / half_life_days))

    return (
        _daily_scores(observations, catalog)
        .groupBy("economy_id")
        .applyInPandas(
            estimate_factor,
            "economy_id bigint, day int, stress_factor double, reading_count int",
        )
        .withColumn("day", F.date_from_unix_date("day"))
        .withColumnRenamed("day", "observation_date")
    )


def factor_loadings(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the factor loading and observation count for each economy and indicator."""

    def estimate_loadings(scores: pd.DataFrame) -> pd.DataFrame:
        fit = _fit_loadings(scores).drop(columns="gain")
        return fit.assign(economy_id=scores.economy_id.iloc[0])

    scores_by_economy = _daily_scores(observations, catalog).groupBy("economy_id")
    schema = "economy_id bigint, indicator string, loading double, reading_count bigint"
    return scores_by_economy.applyInPandas(estimate_loadings, schema)


def _daily_scores(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute indicator z-scores, with one row per economy and observed day."""
    economy_window = Window.partitionBy("economy_id").orderBy("observation_date")
    preceding_window = economy_window.rowsBetween(Window.unboundedPreceding, -1)
    indicators = {"yield_spread": F.col("long_yield") - F.col("short_yield")}
    for debt_col in ("card", "credit"):
        current = F.when(
            F.col(debt_col) > 0,
            F.struct("observation_date", F.log(debt_col).alias("level")),
        )
        previous = F.last(current, ignorenulls=True).over(preceding_window)
        elapsed_days = F.datediff("observation_date", previous["observation_date"])
        indicators[f"{debt_col}_growth"] = (
            F.log(debt_col) - previous["level"]
        ) / elapsed_days
    indicators_df = pivot_daily_measures(
        observations, catalog, _INDICATOR_MEASURES
    ).withColumns(indicators)
    return (
        with_z_scores(indicators_df, INDICATOR_SIGNS, period="observation_date")
        .select(
            "economy_id",
            F.unix_date("observation_date").alias("day"),
            month_number("observation_date").alias("month"),
            *(F.col(f"z_{name}").alias(name) for name in INDICATOR_SIGNS),
        )
        .dropna(how="all", subset=list(INDICATOR_SIGNS))
    )


def _fit_loadings(scores: pd.DataFrame) -> pd.DataFrame:
    """Fit each indicator's `loading` and `gain` (weight per observation) for one economy.

    Noise variance is scaled by the indicator's observations per month, so that a daily series
    does not get thirty times the weight of a monthly one.
    """
    z_scores = scores[list(INDICATOR_SIGNS)].dropna(axis="columns", how="all")
    monthly_means = z_scores.groupby(scores.month).mean()
    signs = np.array([INDICATOR_SIGNS[name] for name in z_scores])
    is_observed = monthly_means.notna().to_numpy(dtype=float)
    overlap_months = is_observed.T @ is_observed
    weighted_correlation = overlap_months * np.nan_to_num(
        monthly_means.corr().to_numpy()
    )
    weighted_prior = _PRIOR_MONTHS * _PRIOR_CORRELATION * np.outer(signs, signs)
    correlation = (weighted_correlation + weighted_prior) / (
        overlap_months + _PRIOR_MONTHS
    )
    np.fill_diagonal(correlation, 1)

    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    loadings = eigenvectors[:, -1] * np.sqrt(eigenvalues[-1])
    loadings *= np.sign(loadings @ signs)
    counts = z_scores.count().to_numpy()
    noise_variance = (
        np.maximum(1 - loadings**2, _MIN_NOISE_SHARE)
        * counts
        / overlap_months.diagonal()
    )
    return pd.DataFrame(
        {
            "indicator": z_scores.columns,
            "loading": loadings,
            "reading_count": counts,
            "gain": loadings / noise_variance,
        }
    )


def _smooth_factor(scores: pd.DataFrame, persistence: float) -> pd.DataFrame:
    """Smooth a unit-variance AR(1) factor by solving a tridiagonal system over observed days."""
    scores = scores.sort_values("day")
    fit = _fit_loadings(scores)
    observed_days = scores.day.to_numpy()
    z_scores = scores[fit.indicator].to_numpy(dtype=float)
    gains = fit.gain.to_numpy()
    is_observed = ~np.isnan(z_scores)

    decay = np.append(0, persistence ** np.diff(observed_days))
    coupling = decay / (1 - decay**2)
    prior_precision = 1 + decay * coupling + np.roll(decay * coupling, -1)
    precision = prior_precision + is_observed @ (gains * fit.loading.to_numpy())
    factor = solve_banded(
        precision, -coupling, np.zeros_like(coupling), np.nan_to_num(z_scores) @ gains
    )

    days = np.arange(observed_days[0], observed_days[-1] + 1)
    return pd.DataFrame(
        {
            "economy_id": scores.economy_id.iloc[0],
            "day": days,
            "stress_factor": _interpolate_factor(
                days, observed_days, factor, persistence
            ),
            "reading_count": np.bincount(
                observed_days - days[0], is_observed.sum(axis=1)
            ).astype(int),
        }
    )


def _interpolate_factor(
    days: np.ndarray, observed_days: np.ndarray, factor: np.ndarray, persistence: float
) -> np.ndarray:
    """Return the factor's expected value on each day, given the adjacent observed days."""
    prev_index = np.searchsorted(observed_days, days, side="right") - 1
    prev_decay = persistence ** (days - observed_days[prev_index])
    next_decay = persistence ** (
        np.append(observed_days[1:], np.inf)[prev_index] - days
    )
    next_factor = np.append(factor[1:], 0)[prev_index]
    weighted_sum = (
        prev_decay * (1 - next_decay**2) * factor[prev_index]
        + next_decay * (1 - prev_decay**2) * next_factor
    )
    return weighted_sum / (1 - (prev_decay * next_decay) ** 2)
