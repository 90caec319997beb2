"""Test estimates and models against brute force, error bounds or synthetic ground truth."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from macrolake.analytics import (
    baseline,
    factor,
    nowcast,
    queries,
    regimes,
    seasonality,
    trends,
)
from macrolake.definitions import sql_definition
from macrolake.measures import STRESS_SIGNS
from macrolake.quality.observations import spot_check_sample
from macrolake.sources.readers import read_table
from macrolake.sources.specs import CATALOG, FACT, OBSERVATIONS
from tests.support import (
    assert_same_rows,
    make_daily_rows,
    create_df,
    month_key,
    run_sql,
    collect_sorted_tuples,
)


def query_grouped_rows(data_dir, statement, key_width=1) -> dict:
    """Query the tables and `valid` CTE, grouping sorted rows by the first `key_width` columns."""
    groups = defaultdict(list)
    query = f"WITH valid AS ({sql_definition('valid_observations')}) {statement} ORDER BY ALL"
    for row in run_sql(data_dir, query)[1]:
        groups[row[:key_width]].append(row[key_width:])
    return groups


def load_fact_pdf(data_dir) -> pd.DataFrame:
    fact_pdf = pd.read_parquet(f"{data_dir}/{FACT.name}.parquet").drop(
        columns="load_ts_utc"
    )
    return fact_pdf.set_index(list(FACT.key)).sort_index().astype(float)


def compute_z_scores(data_dir, columns) -> pd.DataFrame:
    fact_pdf = load_fact_pdf(data_dir)[list(columns)]
    by_economy = fact_pdf.groupby("economy_id")
    z_scores = (fact_pdf - by_economy.transform("mean")) / by_economy.transform("std")
    return z_scores[by_economy.transform("nunique") > 1].dropna()


def brute_force_sigma_clip(values):
    inliers, iterations = [int(value * 10**6) for value in values], 0
    while len(set(inliers)) > 1:
        n, total = len(inliers), sum(inliers)
        threshold = Fraction(9 * sum((n * x - total) ** 2 for x in inliers), n - 1)
        next_inliers = [x for x in inliers if (n * x - total) ** 2 <= threshold]
        if len(next_inliers) == n:
            break
        inliers, iterations = next_inliers, iterations + 1
    mean = (Decimal(sum(inliers)) / len(inliers)).quantize(1, ROUND_HALF_UP).scaleb(-6)
    stddev = statistics.stdev(inliers) / 10**6 if len(set(inliers)) > 1 else None
    return iterations, len(inliers), len(values) - len(inliers), mean, stddev


def brute_force_ewma(points):
    ewma, previous_day = 0.0, None
    for day, value in points:
        decay = 0.5 ** ((day - previous_day).days / 90) if previous_day else 0.0
        ewma = decay * ewma + (1 - decay) * float(value)
        previous_day = day
        yield day, value, ewma


def test_robust_baseline_matches_brute_force(spark, data_dir):
    series = query_grouped_rows(
        data_dir, "SELECT series_id, observation_value FROM valid"
    )
    expected = [
        (*key, *brute_force_sigma_clip([v for v, in rows]))
        for key, rows in series.items()
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.robust_baseline(spark, data_dir)), expected
    )


@pytest.mark.parametrize("tail_size", [1, 3, 200])
def test_robust_baseline_is_exact_for_any_tail_size(spark, tail_size):
    series = {
        "on the limit": [0] * 17 + [1, -1],
        "cascade": [0, 1] * 20
        + [sign * 5**power for power in range(2, 9) for sign in (1, -2)],
        "largest values": [10**12 - 1] * 300 + [1 - 10**12] * 2,
        "heavy tails": (np.random.default_rng(2).standard_t(2, 900) * 1e5)
        .astype(int)
        .tolist(),
        "single": [-7],
    }
    rows = [
        row for name, values in series.items() for row in make_daily_rows(name, values)
    ]
    result_df = baseline.robust_baseline(
        create_df(spark, OBSERVATIONS, rows), tail_size=tail_size
    )
    expected = [
        (name, *brute_force_sigma_clip(values)) for name, values in series.items()
    ]
    assert_same_rows(collect_sorted_tuples(result_df), expected)


def test_smoothing_matches_recursive_ewma(spark, data_dir):
    series = query_grouped_rows(
        data_dir, f"FROM ({sql_definition('one_value_per_date')})"
    )
    expected = [
        (*key, *row)
        for key, points in series.items()
        for row in brute_force_ewma(points)
    ]
    assert_same_rows(
        collect_sorted_tuples(queries.smoothed_series(spark, data_dir)), expected
    )


def test_smoothing_is_numerically_stable_over_long_date_ranges(spark):
    offsets = [*range(0, 170_000, 130), 900_000, 900_001]
    points = [
        (date(1600, 1, 1) + timedelta(offset), offset % 977 - 400) for offset in offsets
    ]
    rows = [
        {"observation_date": day, "observation_value": value} for day, value in points
    ]
    result_df = trends.smoothed_series(create_df(spark, OBSERVATIONS, rows)).drop(
        "series_id"
    )
    assert_same_rows(collect_sorted_tuples(result_df), brute_force_ewma(points))


def test_credit_trend_matches_dense_hp_filter(spark, data_dir):
    expected = []
    credit = load_fact_pdf(data_dir).consumer_credit_total
    for economy_id, values in credit[credit > 0].groupby("economy_id"):
        if len(values) < 3:
            continue
        keys = values.index.get_level_values("month_key").to_numpy()
        months = keys // 10000 * 12 + keys // 100 % 100
        identity = np.eye(months[-1] - months[0] + 1)
        selector = identity[months - months[0]]
        second_diff = np.diff(identity, 2, axis=0)
        log_trend = np.linalg.solve(
            selector.T @ selector + 129600 * second_diff.T @ second_diff,
            selector.T @ np.log(values),
        )
        trend = np.exp(selector @ log_trend)
        for key, value, level in zip(keys.tolist(), values, trend.tolist()):
            expected.append((economy_id, key, level, value / level))
    assert_same_rows(
        collect_sorted_tuples(queries.credit_trend_gap(spark, data_dir)),
        expected,
        tolerance=1e-7,
    )


def test_learned_weights_match_first_principal_component(spark, data_dir):
    scores = compute_z_scores(data_dir, STRESS_SIGNS) * list(STRESS_SIGNS.values())
    expected = []
    if len(scores):
        _, singular_values, components = np.linalg.svd(
            scores - scores.mean(), full_matrices=False
        )
        loadings = (components[0] * np.sign(components[0].sum())).tolist()
        var_ratio = float(singular_values[0] ** 2 / (singular_values**2).sum())
        expected = [
            (name, w, var_ratio, len(scores)) for name, w in zip(STRESS_SIGNS, loadings)
        ]
    assert_same_rows(
        collect_sorted_tuples(queries.learned_index_weights(spark, data_dir)), expected
    )


def test_normal_range_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    groups = query_grouped_rows(
        data_dir,
        "SELECT measure, year(observation_date), observation_value"
        " FROM valid JOIN series_catalog USING (series_id) WHERE measure IS NOT NULL",
        key_width=2,
    )
    result = collect_sorted_tuples(queries.approx_normal_ranges(spark, data_dir))
    assert [row[:2] for row in result] == list(groups)
    for measure, year, count, min_value, max_value, *estimates in result:
        values = [value for value, in groups[measure, year]]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tol = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * count <= max_rank + tol
            )


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    weeks = query_grouped_rows(
        data_dir,
        "SELECT fetched_ts_utc::DATE - dayofweek(fetched_ts_utc)::INT, series_id, observation_date"
        f" FROM ({sql_definition('staged_rows')})",
    )
    result = collect_sorted_tuples(queries.approx_bronze_cardinality(spark, data_dir))
    seen = set()
    assert [row[:2] for row in result] == [
        (week, len(keys)) for (week,), keys in weeks.items()
    ]
    for (*_, distinct, cumulative), keys in zip(result, weeks.values()):
        seen.update(keys)
        assert (distinct, cumulative) == pytest.approx(
            (len(set(keys)), len(seen)), rel=0.05, abs=2
        )


def test_sample_is_complete_uniform_and_deterministic(spark, data_dir):
    series = query_grouped_rows(
        data_dir,
        "SELECT series_id, observation_date, obs_id, observation_value FROM valid",
    )
    observations_df = read_table(spark, data_dir, OBSERVATIONS)
    sample = collect_sorted_tuples(spot_check_sample(observations_df))
    assert sample == collect_sorted_tuples(
        spot_check_sample(observations_df.repartition(5))
    )
    assert [row[:3] for row in sample] == [
        (name, index + 1, len(rows))
        for (name,), rows in series.items()
        for index in range(min(5, len(rows)))
    ]
    assert [(row[0], row[3]) for row in sample] == sorted(
        {(row[0], row[3]) for row in sample}
    )
    pct_ranks = [
        (series[name,].index((day, i, v)) + 0.5) / n for name, _, n, i, day, v in sample
    ]
    assert abs(sum(pct_ranks) - len(pct_ranks) / 2) <= 1.5 * math.sqrt(len(pct_ranks))


def test_nowcast_holdout_rmse_is_within_tolerance_of_ols_baseline(spark, data_dir):
    fact_pdf = (
        load_fact_pdf(data_dir).dropna(subset=list(nowcast.FEATURES)).assign(one=1.0)
    )
    is_holdout = fact_pdf.index.get_level_values("month_key") > 20250000
    train = fact_pdf[~is_holdout].dropna(subset=nowcast.LABEL)
    holdout = fact_pdf[is_holdout]
    predictions = collect_sorted_tuples(queries.delinquency_nowcast(spark, data_dir))
    assert [row[:2] for row in predictions] == list(holdout.index)
    if len(train):
        features = [*nowcast.FEATURES, "one"]
        ols_pred = (
            holdout[features]
            @ np.linalg.lstsq(train[features], train[nowcast.LABEL])[0]
        )
        nowcast_rmse, ols_rmse = (
            math.sqrt(((holdout[nowcast.LABEL] - predicted) ** 2).mean())
            for predicted in ([row[3] for row in predictions], ols_pred)
        )
        assert nowcast_rmse <= 1.1 * ols_rmse
        metrics = queries.delinquency_nowcast_error(spark, data_dir).first()
        assert metrics.rmse == pytest.approx(nowcast_rmse)


def test_nowcast_ignores_holdout_labels_and_requires_training_rows(spark):
    def predict(*labels):
        keys = [20241031, 20241130, 20250131]
        rows = [
            dict(
                economy_id=1,
                month_key=k,
                unemployment_rate=u,
                dff_avg=1,
                cc_delinquency_rate=y,
            )
            for k, u, y in zip(keys, (1, 2, 4), labels)
        ]
        return collect_sorted_tuples(
            nowcast.delinquency_nowcast(create_df(spark, FACT, rows)), "predicted_rate"
        )

    assert predict(3, 5, 99) == predict(3, 5, None) == [(9.0,)]
    assert predict(None, None, 99) == []


@pytest.mark.parametrize("economies", [2, 4, 5])
def test_nowcast_fits_per_economy_intercepts_with_few_economies(spark, economies):
    rows = [
        dict(
            economy_id=e,
            month_key=k,
            unemployment_rate=u,
            dff_avg=1,
            cc_delinquency_rate=u + e,
        )
        for e in range(economies)
        for k, u in [(20241031, 1), (20241130, 2), (20250131, 4)]
    ]
    predictions_df = nowcast.delinquency_nowcast(create_df(spark, FACT, rows))
    expected = [(economy_id, 4 + economy_id) for economy_id in range(economies)]
    assert (
        collect_sorted_tuples(predictions_df, "economy_id", "predicted_rate")
        == expected
    )


def assert_valid_regimes(result):
    points = np.array([row[2:5] for row in result], float)
    labels = np.array([row[5] for row in result])
    regime_ids = range(1, min(4, len(np.unique(points, axis=0))) + 1)
    assert set(labels) == set(regime_ids)
    centroids = np.array(
        [points[labels == regime_id].mean(axis=0) for regime_id in regime_ids]
    )
    assert (np.diff(centroids @ [1, 1, -1]) >= 0).all()
    nearest_labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) + 1
    assert (nearest_labels == labels).mean() >= 0.95


def test_regimes_are_compact_ordered_and_deterministic(spark, data_dir):
    result = collect_sorted_tuples(queries.stress_regimes(spark, data_dir))
    z_scores = compute_z_scores(data_dir, regimes.FEATURE_MEASURES.values())
    assert [row[:2] for row in result] == list(z_scores.index)
    if result:
        rounded_scores = np.array([row[2:5] for row in result], float)
        assert np.allclose(rounded_scores, z_scores, rtol=0, atol=5.1e-5)
        assert_valid_regimes(result)
        repartitioned_df = read_table(spark, data_dir, FACT).repartition(7)
        assert result == collect_sorted_tuples(regimes.stress_regimes(repartitioned_df))


@pytest.mark.parametrize("levels", [[1, 2], [1, 1, 2, 2, 3], [1, 1.01, 1.02, 1.03, 50]])
def test_regimes_handle_few_or_near_duplicate_points(spark, levels):
    rows = [
        {"economy_id": 1, "month_key": month_key(2020, i)}
        | dict.fromkeys(regimes.FEATURE_MEASURES.values(), level)
        for i, level in enumerate(levels, 1)
    ]
    assert_valid_regimes(
        collect_sorted_tuples(regimes.stress_regimes(create_df(spark, FACT, rows)))
    )


def test_seasonal_adjustment_recovers_synthetic_trends(spark):
    def apply_seasonal_factor(trend, seasonal):
        return trend * (1 + seasonal / 10)

    rng = np.random.default_rng(5)
    months = [date(2010 + m // 12, m % 12 + 1, 1) for m in range(120)]
    weeks = [date(2010, 1, 6) + timedelta(7 * week) for week in range(420)]
    series_configs = {
        "growing": ("M", months, lambda t: 100 * 1.1**t, apply_seasonal_factor),
        "signed": (
            "Q",
            months[::3],
            lambda t: t - 5,
            lambda trend, seasonal: trend + 3 * seasonal,
        ),
        "weekly": ("W", weeks, lambda t: 50 + t, apply_seasonal_factor),
        "seasonless": ("M", months, lambda t: 20 + t, lambda trend, seasonal: trend),
        "short": (
            "M",
            months[:20],
            lambda t: 9,
            lambda trend, seasonal: trend + seasonal,
        ),
    }
    rows = []
    for name, (_, days, trend_fn, apply_seasonality) in series_configs.items():
        for day in days:
            years = (day - months[0]).days / 365.25
            seasonal = math.sin(2 * math.pi * years)
            value = apply_seasonality(trend_fn(years), seasonal) + rng.normal(0, 0.05)
            row = {
                "series_id": name,
                "observation_date": day,
                "observation_value": round(value, 4),
            }
            rows.append({**row, "trend": trend_fn(years)})
    excluded_rows = [
        {"series_id": "growing", "observation_value": 1},
        *make_daily_rows("adjusted", [1]),
    ]
    catalog = [
        {"series_id": name, "native_frequency": config[0], "seasonal_adjustment": "NSA"}
        for name, config in series_configs.items()
    ] + [{"series_id": "adjusted", "seasonal_adjustment": "SA"}]

    result = seasonality.seasonal_adjustment(
        create_df(spark, OBSERVATIONS, rows + excluded_rows),
        create_df(spark, CATALOG, catalog),
    )
    result = (
        result.orderBy("obs_id").toPandas().assign(trend=[row["trend"] for row in rows])
    )
    series = dict(list(result.groupby("series_id")))
    methods = {
        "growing": "multiplicative",
        "signed": "additive",
        "weekly": "multiplicative",
    }
    for name, method in methods.items():
        series_pdf = series[name]
        raw_error = series_pdf.observation_value.astype(float) - series_pdf.trend
        adjusted_error = series_pdf.adjusted_value - series_pdf.trend
        assert (
            set(series_pdf.method) == {method}
            and adjusted_error.std() < raw_error.std() / 10
        )
    assert series["seasonless"].seasonal_component.abs().max() < 0.02
    assert (
        set(series["short"].method) == {"none"}
        and not series["short"].seasonal_component.any()
    )


def test_seasonal_adjustment_handles_gaps_and_uses_measure_seasonality_for_short_series(
    spark,
):
    months = {
        "gappy": set(range(42)) - {13, 25},
        "short": range(14),
        "alone": range(14),
    }
    rows = [
        {
            "series_id": name,
            "observation_date": date(2020 + month // 12, month % 12 + 1, 1),
            "observation_value": round(
                100 * math.exp(0.02 * math.sin(month * math.pi / 6)), 6
            ),
        }
        for name, month_offsets in months.items()
        for month in month_offsets
    ]
    unadjusted = {"native_frequency": "M", "seasonal_adjustment": "NSA"}
    measures = {
        "gappy": "cc_balance_avg",
        "short": "cc_balance_avg",
        "alone": "dff_avg",
    }
    catalog = [
        unadjusted | {"series_id": name, "measure": m} for name, m in measures.items()
    ]
    result_pdf = seasonality.seasonal_adjustment(
        create_df(spark, OBSERVATIONS, rows), create_df(spark, CATALOG, catalog)
    ).toPandas()
    value_range = result_pdf.groupby("series_id").adjusted_value.agg(np.ptp)
    assert (
        value_range["gappy"] < 0.3
        and value_range["short"] < 0.3
        and value_range["alone"] > 3.9
    )


def test_seasonal_adjustment_preserves_all_valid_unadjusted_rows(spark, data_dir):
    expected = query_grouped_rows(
        data_dir,
        "SELECT obs_id FROM valid JOIN series_catalog USING (series_id)"
        " WHERE seasonal_adjustment = 'NSA'",
    )
    result_pdf = queries.seasonal_adjustment(spark, data_dir).toPandas()
    assert sorted(result_pdf.obs_id) == [obs_id for obs_id, in expected]
    reconstructed = (result_pdf.adjusted_value + result_pdf.seasonal_component).astype(
        float
    )
    assert np.allclose(reconstructed, result_pdf.observation_value.astype(float))


def test_factor_tracks_ground_truth_better_than_any_single_series(spark):
    rng = np.random.default_rng(11)
    num_days = 4000
    start = date(2010, 1, 1)
    latent = np.zeros(num_days)
    for day in range(1, num_days):
        latent[day] = 0.998 * latent[day - 1] + rng.normal(0, 0.063)
    configs = {
        "dff_avg": (1, range(2000, 3900)),
        "dgs10_avg": (-1, range(2500, num_days)),
        "dgs2_avg": (0, range(2500, num_days)),
        "unemployment_rate": (1, range(0, 3800, 30)),
        "cc_delinquency_rate": (1, range(400, 3700, 91)),
    }
    series = {
        measure: pd.Series(
            9 + sign * latent[days] + rng.normal(0, 0.4, len(days)), days
        ).round(4)
        for measure, (sign, days) in configs.items()
    }
    rows = [
        {
            "series_id": measure,
            "observation_date": start + timedelta(day),
            "observation_value": v,
        }
        for measure, values in series.items()
        for day, v in values.items()
    ]
    catalog = [
        {"series_id": measure, "measure": measure, "economy_id": 1}
        for measure in configs
    ]
    tables = create_df(spark, OBSERVATIONS, rows), create_df(spark, CATALOG, catalog)

    factor_pdf = (
        factor.mixed_frequency_factor(*tables).orderBy("observation_date").toPandas()
    )
    assert list(factor_pdf.observation_date) == [
        start + timedelta(day) for day in range(num_days)
    ]
    latent = pd.Series(latent)
    best_series_corr = max(
        abs(v.reindex(latent.index).ffill().corr(latent)) for v in series.values()
    )
    assert factor_pdf.stress_factor.corr(latent) > max(best_series_corr, 0.9)
    loadings = dict(
        collect_sorted_tuples(factor.factor_loadings(*tables), "indicator", "loading")
    )
    assert {name: np.sign(loading) for name, loading in loadings.items()} == {
        name: sign for name, sign in factor.INDICATOR_SIGNS.items() if sign
    }


def test_factor_is_finite_and_has_no_date_gaps(spark, data_dir):
    factor_pdf = queries.mixed_frequency_factor(spark, data_dir).toPandas()
    assert np.isfinite(factor_pdf.stress_factor.astype(float)).all()
    for _, days in factor_pdf.groupby("economy_id").observation_date:
        assert len(days) == days.nunique() == (days.max() - days.min()).days + 1
    loadings_pdf = queries.mixed_frequency_loadings(spark, data_dir).toPandas()
    assert loadings_pdf.reading_count.sum() == factor_pdf.reading_count.sum()
