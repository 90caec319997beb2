"""Order-dependent operations on groups that may be too large for one task.

A plain window is fine where the calendar bounds the group size, as for the distinct dates of a
series or the months of an economy. The payloads of a run or the log rows of a series are unbounded.
For those, rows are split into ordered range blocks, each block is processed independently, and
only one summary row per block passes through the window over the whole group.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

BLOCK = "block"

_BLOCKS_PER_PARTITION = 2


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to run from the first row of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Set the window frame to the whole partition, preserving the window's ordering."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], *order_cols: str
) -> DataFrame:
    """Return the first row of each group when sorted by `order_cols` in descending order."""
    return top_n_per_group(
        rows, keys, [F.desc(name) for name in order_cols], 1, "place"
    ).drop("place")


def generate_id(above: int) -> Column:
    """Generate unique ids greater than `above`. Ids increase in row order but have gaps.

    Write the rows without another shuffle: each task then uses its own id range, so the ids
    stay unique across task retries.
    """
    return F.monotonically_increasing_id() + (above + 1)


def assign_range_blocks(
    rows: DataFrame, position: Column, sized_by: DataFrame | None = None
) -> DataFrame:
    """Add a `block` column that buckets rows evenly and is non-decreasing in numeric `position`.

    The boundaries are quantiles of `position`, computed eagerly in one pass over `sized_by`. It
    defaults to `rows`, but a cheaper upstream table works as well.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = _BLOCKS_PER_PARTITION * num_partitions
    position = position.cast("double").alias("position")
    quantiles = (
        (rows if sized_by is None else sized_by)
        .select(position)
        .approxQuantile(
            "position",
            [i / num_blocks for i in range(1, num_blocks)],
            0.25 / num_blocks,
        )
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    bucketizer = Bucketizer(splits=splits, inputCol="position", outputCol=BLOCK)
    return bucketizer.transform(rows.select("*", position)).drop("position")


def with_running_total(
    rows: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the running total of `value` within each group, including the current row.

    Requires a `block` column that is non-decreasing in `order`; it is dropped from the result.
    """
    block_keys = [*keys, BLOCK]
    across_blocks = cumulative_frame(Window.partitionBy(*keys).orderBy(BLOCK))
    offsets = (
        rows.groupBy(*block_keys)
        .agg(F.sum(value).alias("subtotal"))
        .select(
            *block_keys,
            (F.sum("subtotal").over(across_blocks) - F.col("subtotal")).alias("carry"),
        )
    )
    within_block = cumulative_frame(Window.partitionBy(*block_keys).orderBy(*order))
    return (
        rows.join(offsets, block_keys)
        .withColumn(output_col, F.col("carry") + F.sum(value).over(within_block))
        .drop(BLOCK, "carry")
    )


def with_stretches(
    rows: DataFrame, state: Column, keys: Sequence[str], order: str
) -> DataFrame:
    """Number the stretches of consecutive rows with the same `state` struct (gaps and islands).

    Adds the 1-based `stretch_no`, the group's `stretch_count`, and the previous row's state as
    `previous_state`. Each group must fit in a single task.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    num_stretches = F.count_if(~state.eqNullSafe(F.col("previous_state")))
    return rows.withColumn("previous_state", F.lag(state).over(window)).withColumns(
        {
            "stretch_no": num_stretches.over(cumulative_frame(window)),
            "stretch_count": num_stretches.over(unbounded_frame(window)),
        }
    )


def with_stretches_by_block(
    rows: DataFrame, state: Column, keys: Sequence[str], order: str
) -> DataFrame:
    """Skew-safe variant of `with_stretches`. Requires a `block` column and reads `rows` twice."""
    block_keys = [*keys, BLOCK]
    block_stretches = with_stretches(rows, state, block_keys, order)
    boundaries = block_stretches.groupBy(*block_keys, "stretch_count").agg(
        F.min_by(state, order).alias("first_state"),
        F.max_by(state, order).alias("last_state"),
    )
    across_blocks = Window.partitionBy(*keys).orderBy(BLOCK)
    num_stretches = F.expr("sum(stretch_count - int(first_state <=> state_before))")
    offsets = boundaries.withColumn(
        "state_before", F.lag("last_state").over(across_blocks)
    ).select(
        *block_keys,
        "state_before",
        (
            num_stretches.over(cumulative_frame(across_blocks)) - F.col("stretch_count")
        ).alias("carry"),
        num_stretches.over(unbounded_frame(across_blocks)).alias("overall"),
    )
    adjusted_cols = {
        "previous_state": F.coalesce("previous_state", "state_before"),
        "stretch_no": F.col("stretch_no") + F.col("carry"),
        "stretch_count": F.col("overall"),
    }
    joined = block_stretches.join(offsets.hint("merge"), block_keys)
    return joined.withColumns(adjusted_cols).drop(
        BLOCK, "state_before", "carry", "overall"
    )
