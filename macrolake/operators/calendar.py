"""The daily calendar dimension."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.functions.dates import date_key, week_start


def build_date_range(
    spark: SparkSession, today: date, lookback_days: int, lookahead_days: int
) -> DataFrame:
    """Return every `calendar_date` from the lookback date to the lookahead date, inclusive."""
    num_days = lookback_days + lookahead_days + 1
    if num_days < 1:
        raise ValueError("The calendar window ends before it starts")
    start_date = F.lit(today - timedelta(days=lookback_days))
    return spark.range(num_days, numPartitions=1).select(
        F.date_add(start_date, F.col("id").cast("int")).alias("calendar_date")
    )


def build_observation_date_range(
    observations: DataFrame, padding_days: int = 365
) -> DataFrame:
    """Return every `calendar_date` between the first and last observed month ends, plus padding."""
    start_date = F.date_sub(F.last_day(F.min("observation_date")), padding_days)
    end_date = F.date_add(F.last_day(F.max("observation_date")), padding_days)
    date_range = observations.agg(F.sequence(start_date, end_date).alias("days"))
    return date_range.select(F.explode("days").alias("calendar_date"))


def build_missing_calendar_rows(dates: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build dimension rows for the `dates` that are missing from `calendar`."""
    day = F.col("calendar_date")
    return dates.join(calendar, "calendar_date", "left_anti").select(
        date_key(day).alias("date_key"),
        day,
        F.year(day).cast("smallint").alias("year_num"),
        F.quarter(day).cast("tinyint").alias("quarter_num"),
        F.month(day).cast("tinyint").alias("month_num"),
        F.date_format(day, "MMMM").alias("month_name"),
        week_start(day).alias("week_start_date"),
        (day == F.last_day(day)).alias("is_month_end"),
    )


def join_calendar(
    fact: DataFrame, calendar: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join monthly fact rows to the calendar dimension on `month_key` = `date_key`."""
    return fact.join(calendar, F.col("month_key") == F.col("date_key"), how)


def orphan_month_keys(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return fact months that have no calendar row and are therefore dropped from the extract."""
    months = fact.groupBy("month_key").agg(
        F.count("*").alias("fact_rows"), F.min("economy_id").alias("first_economy_id")
    )
    return join_calendar(months, calendar, "left_anti")
