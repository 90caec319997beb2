"""Data quality checks for the gold monthly fact table."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macrolake.functions.dates import date_key, key_month_number, month_number
from macrolake.measures import OBSERVED_MEASURES
from macrolake.operators.calendar import join_calendar
from macrolake.operators.observations import in_month, filter_by_series
from macrolake.operators.ordering import top_n_per_group
from macrolake.operators.rollup import monthly_measures
from macrolake.sources.ranges import task_count

# The spread is rounded separately, so it may be off from the difference of the rounded yields
# by one unit in the last decimal place.
SPREAD_TOLERANCE = Decimal("0.000001")

_MONTH_KEY_COLUMNS = ["economy_id", "month_key"]
_HAS_YIELDS = "dgs10_avg IS NOT NULL AND dgs2_avg IS NOT NULL"
_IS_LAGGING = (
    "(dgs10_avg IS NOT NULL OR dff_avg IS NOT NULL)"
    " AND (consumer_credit_total IS NULL OR unemployment_rate IS NULL"
    " OR cc_delinquency_rate IS NULL)"
)


def gold_validation_report(
    fact: DataFrame, calendar: DataFrame, observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the sign-off check results for each published economy.

    Quarterly values outside quarter-end months and months with publication lag are expected, so
    they are counted but do not fail validation.
    """
    is_published = F.isnotnull("load_ts_utc")
    is_quarter_end = key_month_number() % 3 == 2
    mismatch_count_sql = " + ".join(
        f"int({m} IS DISTINCT FROM silver.{m})" for m in OBSERVED_MEASURES
    )
    return (
        join_calendar(
            _join_recomputed_measures(fact, observations, catalog), calendar, "left"
        )
        .groupBy("economy_id")
        .agg(
            F.count_if(is_published).alias("month_count"),
            F.count_if(is_published & F.isnull("date_key")).alias(
                "missing_calendar_keys"
            ),
            F.count_if(F.expr(_HAS_YIELDS) & ~_spread_within_tolerance()).alias(
                "spread_mismatches"
            ),
            F.count_if(F.isnotnull("cc_delinquency_rate") & ~is_quarter_end).alias(
                "off_quarter_end"
            ),
            F.count_if(F.expr(_IS_LAGGING)).alias("lagging_months"),
            F.sum(F.expr(mismatch_count_sql)).alias("unreconciled_cells"),
        )
        .filter("month_count > 0")
        .withColumn(
            "passed",
            F.expr(
                "missing_calendar_keys + spread_mismatches + unreconciled_cells = 0"
            ),
        )
    )


def reconcile_measures(
    fact: DataFrame,
    observations: DataFrame,
    catalog: DataFrame,
    month: date | None = None,
    series_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Compare each gold measure with its value recomputed from silver, where either is non-null.

    `month` filters to one month, and `series_ids` to the measures derived from those series.
    Each measure is still recomputed from all of its source series.
    """
    if month:
        fact = fact.filter(F.col("month_key") == date_key(F.last_day(F.lit(month))))
        observations = observations.filter(in_month(month))
    measure_structs = [
        F.struct(
            F.lit(measure).alias("measure"),
            F.col(f"silver.{measure}").cast("decimal(22,6)").alias("silver_value"),
            F.col(measure).cast("decimal(22,6)").alias("gold_value"),
        )
        for measure in OBSERVED_MEASURES
    ]
    silver = F.col("silver_value")
    gold = F.col("gold_value")
    verdict = (
        F.when(gold.isNull(), "silver_only")
        .when(silver.isNull(), "gold_only")
        .when(silver == gold, "match")
        .otherwise("differs")
    )
    comparison = (
        _join_recomputed_measures(fact, observations, catalog)
        .select(*_MONTH_KEY_COLUMNS, F.inline(F.array(*measure_structs)))
        .filter(silver.isNotNull() | gold.isNotNull())
        .withColumns({"difference": silver - gold, "verdict": verdict})
    )
    if not series_ids:
        return comparison
    selected_series = filter_by_series(catalog, series_ids)
    return comparison.join(
        selected_series, ["economy_id", "measure"], "left_semi"
    ).select(comparison.columns)


def reconcile_spread(fact: DataFrame) -> DataFrame:
    """Compare the published spread with the difference between the published yields."""
    return fact.filter(_HAS_YIELDS).select(
        *_MONTH_KEY_COLUMNS,
        "dgs10_avg",
        "dgs2_avg",
        "t10y2y_avg",
        F.expr("dgs10_avg - dgs2_avg").alias("expected_t10y2y"),
        _spread_within_tolerance().alias("within_tolerance"),
    )


def quarterly_placement_check(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return months with a quarterly delinquency rate, flagging those that are not a quarter end."""
    return join_calendar(
        fact.filter("cc_delinquency_rate IS NOT NULL"), calendar, "left"
    ).select(
        *_MONTH_KEY_COLUMNS,
        "cc_delinquency_rate",
        "calendar_date",
        "quarter_num",
        "month_num",
        (F.col("month_num") % 3 != 0).alias("off_quarter_end"),
    )


def publication_lag(fact: DataFrame, max_months: int = 50) -> DataFrame:
    """Return each economy's latest months that have market rates but lack a later-released indicator."""
    flags = {
        "has_rates": "dgs10_avg",
        "has_total_sl": "consumer_credit_total",
        "has_unrate": "unemployment_rate",
        "has_delinq": "cc_delinquency_rate",
    }
    lagging = fact.filter(_IS_LAGGING).select(
        *_MONTH_KEY_COLUMNS,
        *(
            F.isnotnull(measure).cast("int").alias(flag)
            for flag, measure in flags.items()
        ),
    )
    latest = top_n_per_group(
        lagging, ["economy_id"], [F.desc("month_key")], max_months, "recency"
    )
    return latest.drop("recency")


def stress_distribution(fact: DataFrame) -> DataFrame:
    """Return the stress index count, range and mean per economy; the mean should be near zero."""
    return fact.groupBy("economy_id").agg(
        F.count("*").alias("month_count"),
        F.count("stress_index").alias("non_null_stress_rows"),
        F.min("stress_index").alias("min_stress"),
        F.max("stress_index").alias("max_stress"),
        F.expr("try_divide(double(sum(stress_index)), count(stress_index))").alias(
            "avg_stress"
        ),
    )


def recently_changed_months(fact: DataFrame) -> DataFrame:
    """Return each month with the recency rank and size of the load that last changed it.

    `months_back` is the month's age at the time of that load.
    """
    load_window = Window.partitionBy("economy_id").orderBy(F.desc("load_ts_utc"))
    same_load_window = load_window.rangeBetween(Window.currentRow, Window.currentRow)
    return fact.select(
        *_MONTH_KEY_COLUMNS,
        "load_ts_utc",
        F.dense_rank().over(load_window).alias("load_rank"),
        F.count("*").over(same_load_window).alias("months_in_load"),
        (month_number("load_ts_utc") - key_month_number()).alias("months_back"),
    )


def _join_recomputed_measures(
    fact: DataFrame, observations: DataFrame, catalog: DataFrame
) -> DataFrame:
    recomputed = monthly_measures(
        observations, catalog, tasks=task_count(observations)
    ).select(*_MONTH_KEY_COLUMNS, F.struct(*OBSERVED_MEASURES).alias("silver"))
    return fact.join(recomputed, _MONTH_KEY_COLUMNS, "full")


def _spread_within_tolerance() -> Column:
    abs_diff = F.abs(F.expr("t10y2y_avg - (dgs10_avg - dgs2_avg)"))
    return F.coalesce(abs_diff <= SPREAD_TOLERANCE, F.lit(False))
