"""Filtering and aligning typed observations."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from macrolake.sources.scratch import ScratchDir

RowFilter = Callable[[DataFrame], DataFrame]

HAS_VALUE = "observation_value IS NOT NULL AND NOT is_missing"

MAX_SERIES_IN_PREDICATE = 100

# Memory limit for a broadcast list of series, and the overhead of each entry on top of its id.
MAX_SERIES_FILTER_BYTES = 64 << 20
_ENTRY_OVERHEAD_BYTES = 64


def valid_observations(observations: DataFrame) -> DataFrame:
    """Return the rows that have a date and a value and are not flagged as missing."""
    return observations.filter(f"observation_date IS NOT NULL AND {HAS_VALUE}")


def in_date_range(start: date | None = None, end: date | None = None) -> Column:
    """Build a predicate for observation dates from `start` (inclusive) to `end` (exclusive).

    Either bound is optional. Unlike a month or year filter, a range is pushed down to the scan.
    """
    obs_date = F.col("observation_date")
    condition = obs_date.isNotNull() if start is None else obs_date >= start
    return condition if end is None else condition & (obs_date < end)


def in_month(month: date) -> Column:
    """Build a predicate for observation dates in the same month as `month`."""
    first_day = month.replace(day=1)
    return in_date_range(first_day, (first_day + timedelta(days=31)).replace(day=1))


def filter_by_series(rows: DataFrame, series_ids: Sequence[str] | None) -> DataFrame:
    """Filter rows to `series_ids`, or return all rows if none are given."""
    return rows.filter(F.col("series_id").isin(*series_ids)) if series_ids else rows


def filter_observations(
    observations: DataFrame, series_ids: Sequence[str] | None, month: date | None
) -> DataFrame:
    """Filter observations by series and by month. Both filters are optional."""
    filtered = filter_by_series(observations, series_ids)
    return filtered.filter(in_month(month)) if month else filtered


def build_series_filter(target_series: DataFrame, scratch: ScratchDir) -> RowFilter:
    """Build a best-effort filter that prunes series not in `target_series` to reduce later work."""
    return build_series_split_filters(target_series, scratch)[0]


def build_series_split_filters(
    target_series: DataFrame, scratch: ScratchDir
) -> tuple[RowFilter, RowFilter]:
    """Build a filter for the rows of the series in `target_series`, and its complement.

    A few series become a predicate pushed down to the file scan, and more use a broadcast join.
    Above the broadcast limit, filtering would need an extra shuffle, so the filter keeps all rows.
    """
    size_metrics = Observation()
    entry_bytes = F.octet_length("series_id") + _ENTRY_OVERHEAD_BYTES
    aggs = F.count("*").alias("series"), F.sum(entry_bytes).alias("bytes")
    series = scratch.keep(
        target_series.select("series_id").distinct().observe(size_metrics, *aggs)
    )
    if size_metrics.get["series"] <= MAX_SERIES_IN_PREDICATE:
        is_included = F.col("series_id").isin(
            [row.series_id for row in series.collect()]
        )
        is_excluded = ~F.coalesce(is_included, F.lit(False))
        return lambda rows: rows.filter(is_included), lambda rows: rows.filter(
            is_excluded
        )
    if size_metrics.get["bytes"] <= MAX_SERIES_FILTER_BYTES:
        return (
            lambda rows: rows.join(F.broadcast(series), "series_id", "left_semi"),
            lambda rows: rows.join(F.broadcast(series), "series_id", "left_anti"),
        )
    return lambda rows: rows, lambda rows: rows.limit(0)


def one_value_per_date(observations: DataFrame) -> DataFrame:
    """Deduplicate by series and date, keeping the valid value with the highest `obs_id`.

    The result has at most one row per series and calendar day, so it is safe to window by series.
    """
    return (
        valid_observations(observations)
        .groupBy("series_id", "observation_date")
        .agg(F.max_by("observation_value", "obs_id").alias("observation_value"))
    )


def with_measure(rows: DataFrame, catalog: DataFrame, *measures: str) -> DataFrame:
    """Inner join the catalog to add `economy_id` and `measure`, filtered to `measures` if given."""
    lookup = catalog.select("series_id", "economy_id", "measure")
    if measures:
        lookup = lookup.filter(F.col("measure").isin(*measures))
    return rows.join(lookup, "series_id")


def pivot_daily_measures(
    observations: DataFrame, catalog: DataFrame, columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per economy and date, with each measure's maximum valid value that day.

    `columns` maps the name of each result column to its measure.
    """
    aggs = [
        F.max(F.when(F.col("measure") == measure, F.col("observation_value"))).alias(
            name
        )
        for name, measure in columns.items()
    ]
    return (
        with_measure(valid_observations(observations), catalog, *columns.values())
        .groupBy("economy_id", "observation_date")
        .agg(*aggs)
    )
