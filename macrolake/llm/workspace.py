"""Intermediate tables for the corpus operators, on storage that survives executor loss."""

from pyspark.sql import DataFrame

from macrolake.sources.scratch import ScratchDir

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Sending an Arrow batch to Python holds several copies of it, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}
# Any lower limit makes Spark check the batch size per row, which dominates the cost of small rows.
_SMALL_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}


class Workspace(ScratchDir):
    """A scratch directory that cleans up each step's shuffle files once its result is written.

    Peak local disk usage is then that of the largest step rather than the sum of all steps.
    Operators also materialize an aggregate before joining it back to its source rows, because
    Spark only optimizes a skewed join when both sides come directly from a shuffle.
    """

    # These tables are mostly hashes, which are incompressible.
    _encoding = {}

    def keep(
        self, rows: DataFrame, *, small_rows: bool = False, **options: str
    ) -> DataFrame:
        """Materialize `rows`. With `small_rows`, Arrow batches are limited by row count only."""
        conf = rows.sparkSession.conf
        settings = _STEP_SETTINGS | (_SMALL_ROW_SETTINGS if small_rows else {})
        original_settings = {name: conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                conf.set(name, value)
            return super().keep(rows, **options)
        finally:
            for name, value in original_settings.items():
                conf.set(name, value)


def materialize_result(rows: DataFrame) -> DataFrame:
    """Materialize rows that back a returned DataFrame, keeping them until the application ends."""
    return Workspace(rows.sparkSession).keep(rows)
