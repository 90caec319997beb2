"""Month-end close checks, from silver observations to the gold fact table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.functions.decimals import exact_mean
from macrolake.operators.observations import HAS_VALUE, in_month, filter_by_series
from macrolake.quality.fact import reconcile_measures


def month_close_check(
    observations: DataFrame,
    catalog: DataFrame,
    fact: DataFrame,
    month: date,
    series_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Summarize the month containing `month` per catalog series, optionally limited to `series_ids`.

    `availability` distinguishes a pending release (`awaited`) from a gap followed by later values
    (`absent`). `verdict` compares the measure derived from the series with its published value.
    """
    observation_date = F.col("observation_date")
    is_valid = observation_date.isNotNull() & F.expr(HAS_VALUE)
    is_valid_in_month = is_valid & in_month(month)
    value = F.col("value_in_month")
    last_in_month = F.max(F.when(value.isNotNull(), F.struct(observation_date, value)))
    series_stats = (
        filter_by_series(observations, series_ids)
        .withColumn(
            "value_in_month", F.when(is_valid_in_month, F.col("observation_value"))
        )
        .groupBy("series_id")
        .agg(
            F.count_if(in_month(month)).alias("all_points"),
            F.count(value).alias("valid_points"),
            exact_mean("value_in_month").alias("month_avg"),
            last_in_month["value_in_month"].alias("last_value_in_month"),
            F.max(F.when(is_valid, observation_date)).alias("latest_observation_date"),
        )
    )
    latest_date = F.col("latest_observation_date")
    availability = (
        F.when(F.col("valid_points") > 0, "present")
        .when(latest_date.isNull(), "no_data")
        .when(latest_date < month.replace(day=1), "awaited")
        .otherwise("absent")
    )
    reconciliation = reconcile_measures(fact, observations, catalog, month, series_ids)
    return (
        filter_by_series(catalog, series_ids)
        .join(series_stats, "series_id", "left")
        .fillna({"all_points": 0, "valid_points": 0})
        .join(reconciliation, ["economy_id", "measure"], "left")
        .select(
            "series_id",
            "economy_id",
            "measure",
            *series_stats.columns[1:],
            availability.alias("availability"),
            "gold_value",
            "verdict",
        )
    )
