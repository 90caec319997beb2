"""Views of the typed observations for analysts."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.decimals import exact_mean, unrounded_mean
from macrolake.measures import VALUE_TYPE
from macrolake.operators.observations import (
    pivot_daily_measures,
    in_date_range,
    valid_observations,
    with_measure,
)
from macrolake.operators.ordering import (
    BLOCK,
    cumulative_frame,
    assign_range_blocks,
    with_running_total,
)
from macrolake.sources.scratch import materialize


@dataclass(frozen=True)
class Slice:
    """A named filter on measures and the date range [`start`, `before`); `before` is optional."""

    name: str
    measures: tuple[str, ...]
    start: date
    before: date | None = None

    @classmethod
    def of_month(
        cls, name: str, measures: tuple[str, ...], year: int, month: int
    ) -> Self:
        next_month_start = date(year + month // 12, month % 12 + 1, 1)
        return cls(name, measures, date(year, month, 1), next_month_start)


def get_slice_observations(
    observations: DataFrame, catalog: DataFrame, slices: Sequence[Slice]
) -> DataFrame:
    """Return one row per slice and matching valid observation, scanning the date ranges once."""
    date_filters = [in_date_range(s.start, s.before) for s in slices]
    slice_names = [
        F.when(date_filter & F.col("measure").isin(*s.measures), s.name)
        for s, date_filter in zip(slices, date_filters)
    ]
    candidates_df = valid_observations(observations).filter(
        reduce(operator.or_, date_filters)
    )
    return with_measure(
        candidates_df, catalog, *{m for s in slices for m in s.measures}
    ).select(
        F.explode(F.array_compact(F.array(*slice_names))).alias("slice_name"),
        "obs_id",
        "series_id",
        "observation_date",
        "observation_value",
    )


def rank_slice_observations(
    observations: DataFrame, catalog: DataFrame, slices: Sequence[Slice]
) -> DataFrame:
    """Add a `recency` rank per slice and series to `get_slice_observations`, latest first."""
    slices_df = materialize(get_slice_observations(observations, catalog, slices))
    # A single date can have any number of rows, so split each date into blocks by ID.
    blocks_df = assign_range_blocks(
        slices_df, -F.col("obs_id").cast("double")
    ).withColumn(BLOCK, F.struct(-F.unix_date("observation_date"), BLOCK))
    order_by = [F.desc("observation_date"), F.desc("obs_id")]
    ranked_df = with_running_total(
        blocks_df, "recency", F.lit(1), ["slice_name", "series_id"], order_by
    )
    return ranked_df.select(*slices_df.columns, F.col("recency").cast("int"))


def latest_observation(observations: DataFrame, today: date) -> DataFrame:
    """Return each series' latest valid observation and its age in days."""
    latest_record = F.max(
        F.struct("observation_date", "obs_id", "observation_value", "native_frequency")
    )
    return (
        valid_observations(observations)
        .groupBy("series_id")
        .agg(latest_record.alias("latest"))
        .select(
            "series_id",
            "latest.native_frequency",
            F.col("latest.observation_date").alias("latest_observation_date"),
            F.col("latest.observation_value").alias("latest_value"),
            F.datediff(F.lit(today), "latest.observation_date").alias("age_days"),
        )
    )


def month_mean_vs_last(observations: DataFrame) -> DataFrame:
    """Return the mean and last value per month for each daily series."""
    last_record = F.max(F.struct("observation_date", "observation_value"))
    return (
        valid_observations(observations)
        .filter("native_frequency = 'D'")
        .groupBy("series_id", F.trunc("observation_date", "month").alias("month_start"))
        .agg(
            exact_mean("observation_value").alias("month_avg"),
            last_record["observation_value"].alias("last_value_in_month"),
            F.min("observation_date").alias("first_obs_date"),
            last_record["observation_date"].alias("last_obs_date"),
            F.count("*").alias("obs_days_in_month"),
        )
    )


def calendar_period_rollup(observations: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate each series by week, quarter and year, excluding dates not in the calendar.

    Rows are pre-aggregated by (week, quarter), since all three grains can be rolled up from
    those partial aggregates.
    """
    dates_df = calendar.select(
        F.col("calendar_date").alias("observation_date"),
        "week_start_date",
        F.trunc("calendar_date", "quarter").alias("quarter_start"),
    )
    partial_agg_df = (
        valid_observations(observations)
        .join(dates_df, "observation_date")
        .groupBy("series_id", "week_start_date", "quarter_start")
        .agg(
            F.count("*").alias("points"),
            F.min("observation_value").alias("least"),
            F.max("observation_value").alias("largest"),
            F.sum("observation_value").alias("total"),
        )
    )
    period_start_by_grain = F.create_map(
        *(F.lit("week"), "week_start_date"),
        *(F.lit("quarter"), "quarter_start"),
        *(F.lit("year"), F.trunc("quarter_start", "year")),
    )
    return (
        partial_agg_df.select(
            "*", F.explode(period_start_by_grain).alias("grain", "period_start")
        )
        .groupBy("series_id", "grain", "period_start")
        .agg(
            F.sum("points").alias("point_count"),
            F.min("least").alias("min_value"),
            F.max("largest").alias("max_value"),
            unrounded_mean(F.sum("total"), F.sum("points"))
            .cast(VALUE_TYPE)
            .alias("mean_value"),
        )
    )


def daily_aligned_panel(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each daily policy rate with the latest lower-frequency indicators as of that date.

    Measures are pivoted to one row per economy and day, so the as-of join is a single forward fill.
    """
    low_freq_measures = {
        "card_balance": "cc_balance_avg",
        "consumer_credit": "consumer_credit_total",
        "unemployment": "unemployment_rate",
        "delinquency": "cc_delinquency_rate",
    }
    running_window = cumulative_frame(
        Window.partitionBy("economy_id").orderBy("observation_date")
    )
    delinquency_date = F.max(
        F.when(F.isnotnull("delinquency"), F.col("observation_date"))
    )
    return (
        pivot_daily_measures(
            observations, catalog, {"policy_rate": "dff_avg", **low_freq_measures}
        )
        .select(
            "economy_id",
            "observation_date",
            "policy_rate",
            *(
                F.last(name, ignorenulls=True).over(running_window).alias(name)
                for name in low_freq_measures
            ),
            F.datediff("observation_date", delinquency_date.over(running_window)).alias(
                "delinquency_age_days"
            ),
        )
        .filter("policy_rate IS NOT NULL")
    )


def yield_inversion_spells(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find periods with a negative yield spread. Days without quotes do not end a period."""
    running_window = cumulative_frame(
        Window.partitionBy("economy_id").orderBy("observation_date")
    )
    min_spread_record = F.min(F.struct("spread", "observation_date"))
    return (
        pivot_daily_measures(
            observations, catalog, {"long": "dgs10_avg", "short": "dgs2_avg"}
        )
        .withColumn("spread", F.col("long") - F.col("short"))
        .filter("spread IS NOT NULL")
        .withColumn("spell", F.count_if(F.col("spread") >= 0).over(running_window))
        .filter("spread < 0")
        .groupBy("economy_id", "spell")
        .agg(
            F.min("observation_date").alias("start_date"),
            F.max("observation_date").alias("end_date"),
            F.count("*").alias("quoted_days"),
            min_spread_record["spread"].alias("deepest_spread"),
            min_spread_record["observation_date"].alias("deepest_date"),
        )
        .drop("spell")
    )
