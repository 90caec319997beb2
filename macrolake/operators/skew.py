"""Helpers for handling data skew, where one key accounts for much of a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from macrolake.sources.scratch import ScratchDir

# Maximum number of rows per key that a window may process in a single task.
MAX_GROUP_ROWS = 100_000

BROADCAST_LIMIT_BYTES = 64 << 20


def broadcast_if_small(
    rows: DataFrame, row_bytes: Column, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Measure the rows and add a broadcast hint if they fit; otherwise let Spark plan the join."""
    size_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(rows) if size_bytes <= limit_bytes else rows


def join_aggregate(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on its grouping keys, while still letting Spark split a hot key.

    Adaptive execution splits a skewed partition only if both sides come straight from a shuffle,
    but a plain join would reuse the aggregate's partitioning. Null-safe equality partitions by
    different expressions, which forces another shuffle of the small side and enables the split.
    """
    aliases = {key: f"summary_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(summary.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def find_skewed_series(
    rows: DataFrame, scratch: ScratchDir, *group_cols: str
) -> DataFrame | None:
    """Return the series that have too many rows for a window, or None if there are none.

    With `group_cols`, rows are counted per group within each series. Whole series are counted
    first, which is cheap and usually sufficient. Operators use a single window for non-skewed
    series, and incur extra shuffles only for the skewed ones.
    """
    skewed_series = _find_oversized_series(rows, scratch)
    if skewed_series is None or not group_cols:
        return skewed_series
    return _find_oversized_series(
        split_by_skew(rows, skewed_series)[1], scratch, *group_cols
    )


def split_by_skew(
    rows: DataFrame, skewed_series: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows by series into a (non-skewed, skewed) pair of DataFrames."""
    non_skewed = rows.join(skewed_series, "series_id", "left_anti")
    return non_skewed, rows.join(skewed_series, "series_id", "left_semi")


def _find_oversized_series(
    rows: DataFrame, scratch: ScratchDir, *group_cols: str
) -> DataFrame | None:
    group_sizes = rows.groupBy("series_id", *group_cols).agg(F.count("*").alias("size"))
    series = (
        group_sizes.filter(F.col("size") > MAX_GROUP_ROWS)
        .select("series_id")
        .distinct()
    )
    metrics = Observation()
    series = scratch.keep(series.observe(metrics, F.count("*").alias("series")))
    return series if metrics.get["series"] else None
