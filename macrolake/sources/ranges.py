"""Range partitioning for many small rows that resemble adjacent rows, such as observations.

These rows compress about 10x, so tasks that Spark sizes by shuffle bytes get more rows than they
can sort in memory. Hash partitioning also scatters similar rows, which hurts compression in every
downstream shuffle and file.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000

# Map tasks feeding a wide shuffle also buffer all their rows, and 1 MB of a file can hold 500,000.
# Keep input splits small, and write their source files with a matching row group size.
SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": str(4 << 20)}
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 << 20)}


def task_count(rows: DataFrame) -> int:
    """Count `rows` and return the number of tasks needed: either one, or at least one per core."""
    num_tasks = math.ceil(rows.count() / ROWS_PER_TASK)
    return (
        max(num_tasks, rows.sparkSession.sparkContext.defaultParallelism)
        if num_tasks > 1
        else 1
    )


def repartition_by_range(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition `rows` by `columns`, targeting `ROWS_PER_TASK` rows per partition.

    Windows and aggregations on these columns then need no further shuffle. The input is counted
    and sampled first, so it should be cheap to read. Small inputs are hash-partitioned to avoid
    the sampling cost.
    """
    num_tasks = task_count(rows)
    return (
        rows.repartitionByRange(num_tasks, *columns)
        if num_tasks > 1
        else rows.repartition(*columns)
    )


def merge_by_key(
    existing_df: DataFrame,
    rows: DataFrame,
    key: Sequence[str],
    partition_cols: Sequence[str],
    leaving: DataFrame | None = None,
) -> DataFrame:
    """Delete the keys in `leaving` from `existing_df` and upsert `rows`, in a single shuffle.

    The result is partitioned with `repartition_by_range`, starting with `partition_cols`, whose
    values must not change for a given key. Keys containing a null never match.
    """
    range_cols = list(dict.fromkeys([*partition_cols, *key]))
    combined_df = existing_df.withColumn(
        "is_new", F.lit(None).cast("boolean")
    ).unionByName(rows.withColumn("is_new", F.lit(True)))
    if leaving is not None:
        tombstones_df = leaving.select(*range_cols, F.lit(False).alias("is_new"))
        combined_df = combined_df.unionByName(tombstones_df, allowMissingColumns=True)
    key_window = Window.partitionBy(*dict.fromkeys([*key, *partition_cols]))
    is_unchanged = (F.count("is_new").over(key_window) == 0) | has_null(key)
    return (
        repartition_by_range(combined_df, *range_cols)
        .withColumn("stays", F.coalesce("is_new", is_unchanged))
        .filter("stays")
        .select(existing_df.columns)
    )


def has_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true when any of `columns` is null."""
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))
