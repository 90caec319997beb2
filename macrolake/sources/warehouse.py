"""A file-based warehouse with one directory per layer and one subdirectory per table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macrolake.sources.exports import CsvExport
from macrolake.sources.readers import read_table
from macrolake.sources.scratch import ScratchDir
from macrolake.sources.specs import CORE_TABLES, TableSpec
from macrolake.sources.table import DEFAULT_BUCKETS, PrecomputedMerge, Table


class Warehouse:
    """Stateless access to the tables under `location`. Jobs share state only through the files.

    New tables use `buckets` hash partitions; existing tables keep their bucket count.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int = DEFAULT_BUCKETS
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self._buckets = buckets

    @staticmethod
    def sandbox(
        spark: SparkSession, data_dir: str = "", *specs: TableSpec
    ) -> "Warehouse":
        """Create a temporary warehouse seeded with the given tables from `data_dir`.

        The tables are copy-on-write, so `data_dir` is never modified.
        """
        return _SandboxWarehouse(spark, data_dir, specs)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.spark, self.location, spec, self._buckets)

    def writable(self, spec: TableSpec) -> Table:
        """Return the table for writing, after recovering any interrupted commit."""
        table = self.table(spec)
        table.recover()
        return table

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def export(self, name: str) -> CsvExport:
        return CsvExport(self.spark, self.location, name)

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint path, next to the tables it must stay consistent with."""
        return f"{self.location}/streams/{name}"

    def register_views(self) -> None:
        """Register the current state of each core table as a temporary view of the same name."""
        for spec in CORE_TABLES:
            self.read(spec).createOrReplaceTempView(spec.name)


class _SandboxWarehouse(Warehouse):
    def __init__(self, spark: SparkSession, data_dir: str, specs: Sequence[TableSpec]):
        super().__init__(spark, ScratchDir(spark).path)
        self._copies = {
            spec: _CopyOnWriteTable(spark, self.location, spec, data_dir)
            for spec in specs
        }

    def table(self, spec: TableSpec) -> Table:
        return self._copies.get(spec) or super().table(spec)


class _CopyOnWriteTable(Table):
    """Reads from the source table, plus any appended rows, until the first rewrite."""

    def __init__(
        self, spark: SparkSession, location: str, spec: TableSpec, data_dir: str
    ):
        super().__init__(spark, location, spec)
        self._original: str | None = data_dir

    def exists(self) -> bool:
        return True

    def read(
        self, around: DataFrame | None = None, *, audit: bool = False
    ) -> DataFrame:
        if self._original is None:
            return super().read(around, audit=audit)
        df = read_table(self.spark, self._original, self.spec, around)
        df = self.spec.stored.conform(df) if audit else df
        return (
            df.unionByName(super().read(around, audit=audit))
            if super().exists()
            else df
        )

    def replace(self, df: DataFrame, buckets: int | None = None) -> None:
        super().replace(df, buckets)
        self._original = None

    def _merge(
        self, df: DataFrame, leaving: DataFrame | None, affected_partitions: Sequence
    ) -> None:
        if self._original is None:
            super()._merge(df, leaving, affected_partitions)
        else:
            merged_df = self._merged(self.read(audit=True), df, leaving)
            self._publish(merged_df, self._partition_name())
            self._original = None

    def _splice(
        self, precomputed: PrecomputedMerge, affected_partitions: Sequence | None
    ) -> None:
        super()._splice(
            precomputed, affected_partitions if self._original is None else None
        )
        self._original = None
