"""Dashboard datasets derived from the published monthly fact table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.dates import key_month_number
from macrolake.functions.decimals import MILLION
from macrolake.functions.months import economy_month_window, lag_months
from macrolake.operators.ordering import top_n_per_group, unbounded_frame

CORE_METRICS = (
    "stress_index",
    "unemployment_rate",
    "cc_delinquency_rate",
    "consumer_credit_total",
)
COMPARED_METRICS = (
    "unemployment_rate",
    "cc_delinquency_rate",
    "consumer_credit_total",
    "cc_balance_avg",
    "dff_avg",
)

_MONTH_KEY_COLUMNS = ["economy_id", "month_key"]


def latest_months(fact: DataFrame, months: int = 24) -> DataFrame:
    """Return the latest `months` rows for each economy, ranked by `recency`."""
    latest_df = top_n_per_group(
        fact, ["economy_id"], [F.desc("month_key")], months, "recency"
    )
    return latest_df.select(
        *_MONTH_KEY_COLUMNS,
        "recency",
        *(c for c in fact.columns if c not in _MONTH_KEY_COLUMNS),
    )


def kpi_cards(fact: DataFrame, metrics: Sequence[str] = CORE_METRICS) -> DataFrame:
    """Compare the two latest non-null values per economy and metric, regardless of any gap."""
    recency_window = Window.partitionBy("economy_id", "metric").orderBy(
        F.desc("month_key")
    )
    return (
        _unpivot_metrics(fact, metrics)
        .select(
            "economy_id",
            "metric",
            F.col("month_key").alias("latest_month_key"),
            F.col("metric_value").alias("latest_value"),
            F.lead("month_key").over(recency_window).alias("previous_month_key"),
            F.lead("metric_value").over(recency_window).alias("previous_value"),
            F.row_number().over(recency_window).alias("recency"),
        )
        .filter("recency = 1")
        .withColumn("value_change", F.col("latest_value") - F.col("previous_value"))
        .drop("recency")
    )


def kpi_sparklines(
    fact: DataFrame, metrics: Sequence[str] = CORE_METRICS, months: int = 12
) -> DataFrame:
    """Return each metric's values for the trailing calendar months ending at its latest value."""
    month_number = key_month_number()
    age_months = (
        F.max(month_number).over(Window.partitionBy("economy_id", "metric"))
        - month_number
    )
    return (
        _unpivot_metrics(fact, metrics)
        .withColumn("months_before_latest", age_months)
        .filter(F.col("months_before_latest") < months)
        .select(
            "economy_id", "metric", "month_key", "months_before_latest", "metric_value"
        )
    )


def rebased_comparison(
    fact: DataFrame, metrics: Sequence[str] = COMPARED_METRICS, months: int = 36
) -> DataFrame:
    """Rebase each metric to 100 at its first value within the economy's trailing months."""
    month_number = key_month_number()
    age_months = (
        F.max(month_number).over(Window.partitionBy("economy_id")) - month_number
    )
    trailing_df = fact.withColumn("age", age_months).filter(F.col("age") < months)
    base_value = (
        F.first("metric_value").over(economy_month_window("metric")).cast("double")
    )
    return _unpivot_metrics(trailing_df, metrics).select(
        "economy_id",
        "metric",
        "month_key",
        F.first("month_key")
        .over(economy_month_window("metric"))
        .alias("base_month_key"),
        "metric_value",
        F.when(base_value > 0, F.col("metric_value") / base_value * 100).alias(
            "rebased"
        ),
    )


def stress_trend(fact: DataFrame) -> DataFrame:
    """Label each month's stress level relative to normal and its month-over-month direction."""
    stress_index = F.col("stress_index")
    return (
        fact.filter(stress_index.isNotNull())
        .select(
            *_MONTH_KEY_COLUMNS,
            stress_index,
            _label_by_sign(stress_index, "above", "below", "normal").alias(
                "stress_level"
            ),
            (stress_index - lag_months(stress_index, 1)).alias("monthly_change"),
        )
        .withColumn(
            "direction",
            _label_by_sign(F.col("monthly_change"), "rising", "easing", "flat"),
        )
    )


def rate_pressure(fact: DataFrame) -> DataFrame:
    """Return short-term rates, yield spread, 12-month policy rate change and an inversion flag."""
    rate_columns = ["dff_avg", "sofr_avg", "t10y2y_avg"]
    return fact.dropna(how="all", subset=rate_columns).select(
        *_MONTH_KEY_COLUMNS,
        *rate_columns,
        (F.col("sofr_avg") - F.col("dff_avg")).alias("funding_gap"),
        (F.col("dff_avg") - lag_months("dff_avg", 12)).alias("policy_change_12m"),
        (F.col("t10y2y_avg") < 0).alias("is_inverted"),
    )


def credit_vs_labor(fact: DataFrame) -> DataFrame:
    """Return year-over-year household debt growth with unemployment and delinquency rates."""
    debt_columns = ["consumer_credit_total", "cc_balance_avg"]
    stress_columns = ["unemployment_rate", "cc_delinquency_rate"]

    def yoy_growth_pct(column: str) -> Column:
        prior_year = F.col(f"year_before.{column}")
        return F.try_divide(
            (F.col(column) - prior_year).cast("double") * 100, prior_year
        )

    return (
        fact.dropna(how="all", subset=debt_columns + stress_columns)
        .withColumn("year_before", lag_months(F.struct(*debt_columns), 12))
        .select(
            *_MONTH_KEY_COLUMNS,
            (F.col("consumer_credit_total").cast("double") / MILLION).alias(
                "credit_trillions"
            ),
            yoy_growth_pct("consumer_credit_total").alias("credit_yoy_pct"),
            yoy_growth_pct("cc_balance_avg").alias("card_yoy_pct"),
            *stress_columns,
        )
    )


def stress_ranking(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top economies by stress, with the count of all economies above normal."""
    scored_df = fact.filter("stress_index IS NOT NULL").select(
        *_MONTH_KEY_COLUMNS, "stress_index"
    )
    order_by = [F.desc("stress_index"), "economy_id"]
    monthly_counts_df = scored_df.groupBy("month_key").agg(
        F.count("*").alias("economies_scored"),
        F.count_if(F.col("stress_index") > 0).alias("economies_above_normal"),
    )
    return (
        top_n_per_group(scored_df, ["month_key"], order_by, top_n, "stress_rank")
        .select("month_key", "stress_rank", "economy_id", "stress_index")
        .join(monthly_counts_df, "month_key")
    )


def stress_episodes(fact: DataFrame) -> DataFrame:
    """Find runs of consecutive months with above-normal stress, with their length and peak."""
    month_window = economy_month_window()
    peak_month = F.max_by("month_key", F.struct("stress_index", -F.col("month_key")))
    return (
        fact.filter("stress_index IS NOT NULL")
        .withColumn(
            "last_scored", F.max("month_key").over(unbounded_frame(month_window))
        )
        .filter("stress_index > 0")
        # Gaps and islands: month number minus row number is constant across consecutive months.
        .withColumn("episode", key_month_number() - F.row_number().over(month_window))
        .groupBy("economy_id", "episode")
        .agg(
            F.min("month_key").alias("start_month_key"),
            F.max("month_key").alias("end_month_key"),
            F.count("*").cast("int").alias("month_count"),
            F.max("stress_index").alias("peak_index"),
            peak_month.alias("peak_month_key"),
            F.bool_or(F.col("month_key") == F.col("last_scored")).alias("is_ongoing"),
        )
        .drop("episode")
    )


def _unpivot_metrics(fact: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null metric. Unlike `unpivot`, this preserves partitioning."""
    metric_map = F.create_map(
        *(col for metric in metrics for col in (F.lit(metric), F.col(metric)))
    )
    return fact.select(
        *_MONTH_KEY_COLUMNS, F.explode(metric_map).alias("metric", "metric_value")
    ).filter("metric_value IS NOT NULL")


def _label_by_sign(value: Column, positive: str, negative: str, zero: str) -> Column:
    return F.when(value > 0, positive).when(value < 0, negative).when(value == 0, zero)
