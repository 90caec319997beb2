"""Data quality checks for silver observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.functions.dates import date_key
from macrolake.operators.observations import HAS_VALUE, valid_observations
from macrolake.operators.ordering import top_n_per_group
from macrolake.sources.scratch import materialize

UNFLAGGED_NULL = "observation_value IS NULL AND NOT is_missing"

# Maximum expected gap between dates, by frequency. The daily limit covers a weekend plus a holiday.
MAX_GAP_DAYS = {"D": 4, "W": 7, "M": 31, "Q": 92}


def silver_validation_report(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Run the four sign-off checks in a single scan, counting failing rows and series for each."""
    row_count = F.col("row_count")
    has_date = F.isnotnull("observation_date")
    series_counts = (
        observations.groupBy("series_id", "observation_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.expr(UNFLAGGED_NULL)).alias("unflagged"),
        )
        .groupBy("series_id")
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(has_date & (row_count > 1), row_count)).alias(
                "duplicate_keys"
            ),
            F.sum(F.when(~has_date, row_count)).alias("null_dates"),
            F.sum("unflagged").alias("unflagged_nulls"),
        )
        .join(
            series.select("series_id", F.lit(True).alias("is_known")),
            "series_id",
            "left",
        )
        .withColumn("unknown_series", F.when(F.isnull("is_known"), row_count))
    )
    checks = [
        F.struct(
            F.lit(check).alias("check_name"),
            F.zeroifnull(F.sum(row_count)).alias("rows_checked"),
            F.zeroifnull(F.sum(check)).alias("failing_rows"),
            F.count_if(F.col(check) > 0).alias("failing_series"),
        )
        for check in (
            "duplicate_keys",
            "null_dates",
            "unflagged_nulls",
            "unknown_series",
        )
    ]
    return (
        series_counts.agg(F.array(*checks).alias("checks"))
        .select(F.inline("checks"))
        .withColumn("passed", F.col("failing_rows") == 0)
    )


def series_coverage(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return the row count and date range per known series, including rows with missing values."""
    coverage = observations.groupBy("series_id").agg(
        F.count("*").alias("row_count"),
        F.min("observation_date").alias("min_observation"),
        F.max("observation_date").alias("max_observation"),
    )
    return series.select("series_id", "series_name").join(coverage, "series_id")


def series_missing_rate(observations: DataFrame) -> DataFrame:
    """Return the rate of source-flagged missing values and count of unparseable values per series."""
    return (
        observations.groupBy("series_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("is_missing").alias("missing_count"),
            F.count_if(F.expr(UNFLAGGED_NULL)).alias("unflagged_nulls"),
        )
        .withColumn("missing_rate", F.col("missing_count") / F.col("row_count"))
    )


def duplicate_observations(observations: DataFrame, series: DataFrame) -> DataFrame:
    """Return duplicate dates per known series; `distinct_values` is 1 when the duplicates agree.

    Duplicates are detected from the key columns alone, then only the matching rows are aggregated.
    """
    key = ["series_id", "observation_date"]
    key_counts = observations.dropna(subset=key).groupBy(key).count()
    duplicate_keys = materialize(key_counts.filter("count > 1").select(key))
    return (
        observations.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(F.struct("observation_value")).alias("distinct_values"),
            F.min("obs_id").alias("first_obs_id"),
            F.max("obs_id").alias("last_obs_id"),
        )
        .join(series, "series_id")
        .select(
            *key,
            "series_name",
            "row_count",
            "distinct_values",
            "first_obs_id",
            "last_obs_id",
        )
    )


def suspect_observations(observations: DataFrame) -> DataFrame:
    """Return one row per observation and violation: a null date or a value/`is_missing` mismatch."""
    conditions = {
        "null_date": "observation_date IS NULL",
        "unflagged_null": UNFLAGGED_NULL,
        "flagged_value": "observation_value IS NOT NULL AND is_missing",
    }
    violations = F.array(
        *(F.when(F.expr(condition), name) for name, condition in conditions.items())
    )
    return observations.filter(
        " OR ".join(f"({condition})" for condition in conditions.values())
    ).select(
        "obs_id",
        F.explode(F.array_compact(violations)).alias("problem"),
        "series_id",
        "observation_date",
        "observation_value",
        "run_id",
        "source_raw_id",
    )


def monthly_grain_check(observations: DataFrame) -> DataFrame:
    """Check that each month of a monthly series has exactly one observation and that it is valid."""
    return (
        observations.filter("native_frequency = 'M' AND observation_date IS NOT NULL")
        .groupBy(
            "series_id", date_key(F.last_day("observation_date")).alias("month_key")
        )
        .agg(
            F.count("*").alias("all_points"),
            F.count_if(F.expr(HAS_VALUE)).alias("valid_points"),
        )
        .withColumn("grain_ok", F.expr("all_points = 1 AND valid_points = 1"))
    )


def series_gaps(observations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find gaps between consecutive valid dates that exceed the limit for the series' frequency.

    Only each series' set of distinct dates is shuffled. Its size is bounded by the date range,
    regardless of duplicate rows.
    """
    max_gap_by_frequency = F.create_map(
        *(F.lit(item) for pair in MAX_GAP_DAYS.items() for item in pair)
    )
    dates = (
        valid_observations(observations)
        .groupBy("series_id")
        .agg(F.sort_array(F.collect_set("observation_date")).alias("dates"))
    )
    date_pairs = F.arrays_zip(
        F.col("dates").alias("last_date_before"),
        F.slice("dates", 2, F.size("dates")).alias("first_date_after"),
    )
    return (
        dates.join(catalog, "series_id")
        .select("series_id", F.inline(date_pairs), "native_frequency")
        .withColumn("gap_days", F.datediff("first_date_after", "last_date_before"))
        .filter(
            F.col("gap_days")
            > F.try_element_at(max_gap_by_frequency, "native_frequency")
        )
    )


def spot_check_sample(
    observations: DataFrame, sample_size: int = 5, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of up to `sample_size` valid rows per series.

    Rows are ranked by a seeded hash of their id, so the sample is deterministic in any row order.
    """
    valid = valid_observations(observations)
    hash_order = [F.xxhash64(F.lit(seed), "obs_id"), "obs_id"]
    observation = F.struct("obs_id", "observation_date", "observation_value")
    sampled = (
        top_n_per_group(valid, ["series_id"], hash_order, sample_size, "ticket")
        .groupBy("series_id")
        .agg(F.collect_list(observation).alias("rows"))
    )
    valid_counts = valid.groupBy("series_id").agg(F.count("*").alias("valid_rows"))
    return (
        sampled.join(valid_counts, "series_id")
        .select("series_id", "valid_rows", F.posexplode(F.sort_array("rows")))
        .select("series_id", (F.col("pos") + 1).alias("draw_no"), "valid_rows", "col.*")
    )
