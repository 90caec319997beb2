"""Seasonal adjustment for series that are not adjusted at the source.

Uses classical decomposition: the trend is a centred one-year moving average, and a seasonal effect
is the season's median deviation from that trend. Patterns are estimated on one row per series and
month (or quarter), so the observations themselves only need an aggregation and a lookup join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.dates import month_number
from macrolake.operators.observations import valid_observations
from macrolake.operators.skew import join_aggregate
from macrolake.sources.scratch import materialize

# Series that share these keys are expected to have similar seasonal patterns.
_POOLING_KEYS = ["measure", "seasons", "multiplicative"]


def seasonal_patterns(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate each unadjusted series' seasonal `effects`, starting in January; null if unknown.

    A strictly positive series is `multiplicative`, and its effects are on a log scale. A series'
    own effects are weighted by `strength` and shrunk towards the pooled mean pattern of series with
    the same measure. A series with too little history for its own pattern uses the pooled one.
    """
    unadjusted_series = catalog.filter("seasonal_adjustment = 'NSA'").selectExpr(
        "series_id",
        "measure",
        "native_frequency",
        "IF(native_frequency = 'Q', 4, 12) AS seasons",
    )
    levels = materialize(_period_means(observations, unadjusted_series))
    series_patterns = materialize(
        levels.select("series_id", "native_frequency", *_POOLING_KEYS)
        .distinct()
        .join(_estimate_series_patterns(_detrend(levels)), "series_id", "left")
    )
    # Exclude null measures, which would otherwise pool unrelated series together.
    pooled_patterns = (
        series_patterns.filter("measure IS NOT NULL")
        .select(
            *_POOLING_KEYS, "strength", F.posexplode("own").alias("season", "effect")
        )
        .groupBy(*_POOLING_KEYS, "season")
        .agg(F.expr("avg(strength * effect) AS effect"))
        .groupBy(_POOLING_KEYS)
        .agg(_collect_by_season(F.col("effect")).alias("pooled"))
    )
    strength = F.col("strength")
    shrunk_effects = F.zip_with(
        "own",
        F.coalesce("pooled", F.array_repeat(F.lit(0.0), F.col("seasons"))),
        lambda series_effect, pooled_effect: strength * series_effect
        + (1 - strength) * pooled_effect,
    )
    effects = F.coalesce(shrunk_effects, "pooled")
    return join_aggregate(
        series_patterns, pooled_patterns, _POOLING_KEYS, "left"
    ).select(
        "series_id",
        "native_frequency",
        "seasons",
        "multiplicative",
        F.when(F.array_max(effects) > 0, effects).alias("effects"),
    )


def seasonal_adjustment(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Remove the seasonal component from each valid observation of the unadjusted series.

    `method` is multiplicative, additive, or none if no pattern is known for the series.
    Effects for daily and weekly values are interpolated between the two nearest months to avoid
    discontinuities at month boundaries. The observations are joined only once, to a materialised
    table, so that Spark can split the partitions of a skewed series.
    """
    patterns = materialize(seasonal_patterns(observations, catalog))
    day = F.col("observation_date")
    num_seasons = F.col("seasons")
    mid_month_offset = (F.dayofmonth(day) - 0.5) / F.dayofmonth(F.last_day(day)) - 0.5
    season_position = F.when(
        F.col("native_frequency").isin("M", "Q"),
        F.floor((F.month(day) - 1) * num_seasons / 12),
    ).otherwise(F.month(day) - 1 + mid_month_offset)

    def get_effect(season: Column) -> Column:
        return F.get("effects", F.pmod(season, num_seasons).cast("int"))

    lower_season = F.floor("place")
    weight = F.col("place") - lower_season
    effect = (1 - weight) * get_effect(lower_season) + weight * get_effect(
        lower_season + 1
    )
    value = F.col("observation_value").cast("double")
    is_multiplicative = F.col("multiplicative")
    adjusted = F.when(is_multiplicative, value / F.exp("effect")).otherwise(
        value - F.col("effect")
    )
    method = F.when(F.isnull("effects"), "none").when(
        is_multiplicative, "multiplicative"
    )
    return (
        valid_observations(observations)
        .drop("native_frequency")
        .join(patterns, "series_id")
        .withColumn("place", season_position)
        .withColumn("effect", F.zeroifnull(effect))
        .select(
            "obs_id",
            "series_id",
            "observation_date",
            "observation_value",
            method.otherwise("additive").alias("method"),
            (value - adjusted).alias("seasonal_component"),
            adjusted.alias("adjusted_value"),
        )
    )


def _period_means(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Compute the mean `level` per series and period, pre-aggregating by month before the join."""
    monthly_stats = (
        valid_observations(observations)
        .groupBy("series_id", month_number("observation_date").alias("month"))
        .agg(
            F.sum("observation_value").alias("total"),
            F.count("*").alias("points"),
            F.min("observation_value").alias("least"),
        )
    )
    mean = F.col("mean")
    return (
        monthly_stats.join(series, "series_id")
        .groupBy(
            *series.columns,
            F.floor(F.col("month") * F.col("seasons") / 12).alias("period")
        )
        .agg(
            F.expr("double(sum(total)) / sum(points) AS mean"),
            F.min("least").alias("least"),
        )
        .withColumn(
            "multiplicative", F.min("least").over(Window.partitionBy("series_id")) > 0
        )
        .withColumn(
            "level", F.when(F.col("multiplicative"), F.log(mean)).otherwise(mean)
        )
    )


def _detrend(levels: DataFrame) -> DataFrame:
    """Subtract the trend from each period, linearly interpolating gaps of up to a quarter."""
    num_seasons = F.col("seasons")
    period = F.col("period")
    level = F.col("level")
    series_window = Window.partitionBy("series_id").orderBy("period")
    step = F.lead(period).over(series_window) - period
    trend = F.when(num_seasons == 4, _centred_annual_mean(4)).otherwise(
        _centred_annual_mean(12)
    )
    return (
        levels.withColumn(
            "step", F.when(step <= num_seasons / 4 + 1, step).otherwise(1)
        )
        .withColumn(
            "slope",
            F.zeroifnull(F.lead(level).over(series_window) - level) / F.col("step"),
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.col("step") - 1)))
        .withColumns(
            {
                "period": F.expr("period + ahead"),
                "level": F.expr("level + slope * ahead"),
            }
        )
        .withColumns({"season": period % num_seasons, "detrended": level - trend})
        .filter("detrended IS NOT NULL")
    )


def _estimate_series_patterns(detrended: DataFrame) -> DataFrame:
    """Estimate the unpooled seasonal effects (`own`) of each series with enough history.

    A series must cover every season, with at least a quarter of them observed twice or more.
    Effects are medians across years, for robustness to outliers, and are centred to sum to zero.
    `strength` is the fraction of their variance not explained by year-to-year noise.
    """
    num_seasons = F.col("seasons")
    num_years = F.col("years")
    observed = F.when(F.col("ahead") == 0, F.col("detrended"))
    season_stats = detrended.groupBy("series_id", num_seasons, "season").agg(
        F.count(observed).alias("years"),
        F.percentile(observed, [0.25, 0.5, 0.75]).alias("quartiles"),
        F.avg("detrended").alias("bridged"),
    )
    effect = F.coalesce(F.get("quartiles", 1), "bridged")
    # For normal data, the IQR is 1.349 standard deviations and the sample median has pi / 2 times
    # the variance of the mean. Small samples shrink the IQR by a factor of about (n - 1) / (n + 1).
    scaled_iqr = (F.get("quartiles", 2) - F.get("quartiles", 0)) / 1.349
    stddev = F.try_divide(scaled_iqr * (num_years + 1), num_years - 1)
    noise_variance = F.avg(F.pi() / 2 * stddev * stddev / F.nullifzero(num_years))
    return (
        season_stats.groupBy("series_id", num_seasons)
        .agg(
            _collect_by_season(effect).alias("raw"),
            F.avg(effect).alias("centre"),
            F.count_if(num_years > 1).alias("seen_twice"),
            F.greatest(
                1 - F.try_divide(noise_variance, F.var_samp(effect)), F.lit(0.0)
            ).alias("strength"),
        )
        .filter("size(raw) = seasons AND 4 * seen_twice >= seasons")
        .selectExpr(
            "series_id", "strength", "transform(raw, effect -> effect - centre) AS own"
        )
    )


def _collect_by_season(effect: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct("season", effect.alias("effect"))))[
        "effect"
    ]


def _centred_annual_mean(num_seasons: int) -> Column:
    """Return the centred one-year moving average with half-weight endpoints; null if incomplete."""
    half_year = num_seasons // 2
    year_window = (
        Window.partitionBy("series_id")
        .orderBy("period")
        .rangeBetween(-half_year, half_year)
    )
    endpoint_sum = F.first("level").over(year_window) + F.last("level").over(
        year_window
    )
    is_complete = F.count("*").over(year_window) > num_seasons
    return F.when(
        is_complete, (F.sum("level").over(year_window) - endpoint_sum / 2) / num_seasons
    )
