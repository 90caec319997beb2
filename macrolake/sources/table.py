"""Warehouse tables, stored as partitioned directories that any Parquet reader can query."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from macrolake.session import CONCURRENT_WRITE_SETTINGS, configured
from macrolake.sources.folders import HadoopFolder, StagedOutput
from macrolake.sources.parquet import COMPRESSION_OPTIONS
from macrolake.sources.ranges import (
    ROWS_PER_TASK,
    repartition_by_range,
    merge_by_key,
    task_count,
)
from macrolake.sources.specs import NULL, TableSpec

DEFAULT_BUCKETS = 8

# Bucket directories are named like bucket_of_8=3, so the path records the bucket count.
_BUCKET_COLUMN_PREFIX = "bucket_of_"


class PrecomputedMerge(NamedTuple):
    """A precomputed upsert result: `rows` plus the existing rows selected by `staying`."""

    rows: DataFrame
    staying: Callable[[DataFrame], DataFrame]


class Table:
    """Reads and writes one table. Concurrent writers are not supported.

    An upsert rewrites only the affected partitions and invalidates any DataFrames read before it.
    `buckets` applies when the table is first written.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        buckets: int = DEFAULT_BUCKETS,
    ):
        self.spark = spark
        self.spec = spec
        self._output = StagedOutput(spark, location, f"{spec.layer}/{spec.name}")
        self.path = self._output.path
        self._folder = HadoopFolder(spark, self.path)
        self._buckets = buckets

    def exists(self) -> bool:
        return bool(self._folder.names()) or self._output.is_being_replaced()

    def recover(self) -> None:
        """Complete a write that was interrupted during its commit."""
        self._output.finish()

    def create(self) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        if self.exists():
            return False
        self._write_layout(self.path, self._partition_name())
        return True

    def add_missing_columns(self) -> list[str]:
        """Evolve the stored schema to match the spec, and return the names of the added columns.

        Existing rows are not rewritten: columns missing from a Parquet file are read as null.
        """
        if not self._folder.names():
            return []
        existing_cols = self.spark.read.parquet(self.path, mergeSchema=True).columns
        new_fields = [
            field
            for field in self.spec.stored.fields
            if field.name not in existing_cols
        ]
        if any(field.default != NULL for field in new_fields):
            raise ValueError(f"Only nullable columns can be added to {self.spec.name}")
        if new_fields:
            self._write_layout(self.path, self._partition_name())
        return [field.name for field in new_fields]

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the stored schema."""
        null_exprs = (
            f"CAST(NULL AS {f.data_type}) AS {f.name}" for f in self.spec.stored.fields
        )
        return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")

    def read(
        self, around: DataFrame | None = None, *, audit: bool = False
    ) -> DataFrame:
        """Read the table with a plain scan, including audit columns if `audit` is set.

        If `around` is given, the scan may be pruned to the partitions that its rows map to.
        """
        should_prune = (
            around is not None and self._folder.names() and self._partition_name()
        )
        df = self._scan(self._partitions_of(around) if should_prune else None)
        return df if audit else df.select(self.spec.columns)

    def highest(self, id_column: str, lower_bound: int = 0) -> int:
        """Return the maximum ID in `id_column`, or `lower_bound` if no ID exceeds it.

        Files with no ID above `lower_bound` are skipped.
        """
        if not self.exists():
            return lower_bound
        candidates_df = self.read().filter(F.col(id_column) > lower_bound)
        return candidates_df.agg(F.max(id_column)).first()[0] or lower_bound

    def append(self, df: DataFrame) -> None:
        """Append `df`, whose keys must not already exist in the table.

        The input is shuffled only if the table has sorted buckets. In that case it is read more
        than once, both here and in `replace`, so it should be materialized.
        """
        self.recover()
        partition_col = self._partition_name()
        df = self._placed(df, partition_col)
        if self._has_sorted_buckets():
            df = self._gathered(df, partition_col)
        self._writer(df, partition_col).mode("append").parquet(self.path)

    def upsert(
        self,
        df: DataFrame,
        leaving: DataFrame | None = None,
        precomputed: PrecomputedMerge | None = None,
    ) -> None:
        """Upsert `df` by key and delete the rows in `leaving`.

        Both are read more than once, so they should be materialized. Keys must be unique in `df`,
        and an update must not change a row's partition or bucketing column. If both inputs are
        empty, nothing is written.

        Passing a `precomputed` merge skips the shuffle and the sort. Each new file is then a
        concatenation of the sorted runs that its task read.
        """
        if not self.spec.key:
            raise ValueError(f"{self.spec.name} has no key and can only be appended to")
        self.recover()
        df = self.spec.stored.conform(df)
        changes_df = (
            df if leaving is None else df.unionByName(leaving, allowMissingColumns=True)
        )
        affected_partitions = self._partitions_of(changes_df)
        if affected_partitions and precomputed is not None:
            self._splice(
                precomputed, affected_partitions if self._partition_name() else None
            )
        elif affected_partitions:
            self._merge(df, leaving, affected_partitions)

    def replace(self, df: DataFrame, buckets: int | None = None) -> None:
        """Overwrite the table with `df`, changing the bucket count if `buckets` is given."""
        partition_col = self._partition_name(buckets)
        self._publish(
            self._gathered(self._placed(df, partition_col), partition_col),
            partition_col,
        )

    def compact(self, buckets: int | None = None) -> None:
        """Compact the table into a small number of sorted files."""
        self.replace(self.read(audit=True), buckets)

    def _merge(
        self, df: DataFrame, leaving: DataFrame | None, affected_partitions: Sequence
    ) -> None:
        partition_col = self._partition_name()
        affected_partitions = affected_partitions if partition_col else None
        self._publish(
            self._merged(self._scan(affected_partitions), df, leaving),
            partition_col,
            affected_partitions,
        )

    def _merged(
        self, existing_df: DataFrame, df: DataFrame, leaving: DataFrame | None
    ) -> DataFrame:
        """Return `existing_df` with upserts and deletes applied, partitioned for writing."""
        partition_col = self._partition_name()
        key_cols = list(self.spec.key)
        existing_df = self._placed(existing_df, partition_col)
        df = self._placed(df, partition_col)
        if self.spec.bucket_by:
            if leaving is not None:
                leaving = leaving.withColumn(
                    partition_col, self._partition_value(partition_col)
                )
            return merge_by_key(
                existing_df, df, key_cols, [partition_col, self.spec.bucket_by], leaving
            )
        changed_keys_df = (
            df.select(key_cols)
            if leaving is None
            else df.select(key_cols).union(leaving.select(key_cols))
        )
        return self._gathered(
            existing_df.join(changed_keys_df, key_cols, "left_anti").unionByName(df),
            partition_col,
        )

    def _splice(
        self, precomputed: PrecomputedMerge, affected_partitions: Sequence | None
    ) -> None:
        partition_col = self._partition_name()
        existing_df = (
            self.read(audit=True)
            if affected_partitions is None
            else self._scan(affected_partitions)
        )
        df = self._placed(precomputed.rows, partition_col)
        if affected_partitions is not None:
            df = df.filter(F.col(partition_col).isin(affected_partitions))
        df = df.unionByName(
            self._placed(precomputed.staying(existing_df), partition_col)
        )
        with configured(df.sparkSession, CONCURRENT_WRITE_SETTINGS):
            self._publish(
                df.coalesce(task_count(df)),
                partition_col,
                affected_partitions,
                sort=False,
            )

    def _scan(self, partitions: Sequence | None) -> DataFrame:
        if self._output.is_being_replaced():
            raise OSError(
                f"{self.path} is being rewritten. If that job was stopped, run it again."
            )
        if not self._folder.names():
            return self.empty()
        df = self.spark.read.schema(self.spec.stored.ddl).parquet(self.path)
        if partitions is not None and self._partition_name() in df.columns:
            df = df.filter(F.col(self._partition_name()).isin(partitions))
        return df.select(self.spec.stored.columns)

    def _partition_name(self, buckets: int | None = None) -> str | None:
        if not self.spec.bucket_by:
            return self.spec.period and self.spec.period.name
        existing_names = (
            n.split("=")[0]
            for n in self._folder.names()
            if n.startswith(_BUCKET_COLUMN_PREFIX)
        )
        new_name = f"{_BUCKET_COLUMN_PREFIX}{buckets or self._buckets}"
        return new_name if buckets else next(existing_names, new_name)

    def _partition_value(self, partition_col: str | None) -> Column:
        if self.spec.bucket_by:
            buckets = int(partition_col.removeprefix(_BUCKET_COLUMN_PREFIX))
            return F.pmod(F.xxhash64(self.spec.bucket_by), F.lit(buckets)).cast("int")
        return F.expr(self.spec.period.first_day) if partition_col else F.lit(0)

    def _partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values of `df`: at most one per bucket or calendar day."""
        partitions_df = df.select(
            self._partition_value(self._partition_name())
        ).distinct()
        return [value for (value,) in partitions_df.collect()]

    def _placed(self, df: DataFrame, partition_col: str | None) -> DataFrame:
        df = self.spec.stored.conform(df)
        return (
            df.withColumn(partition_col, self._partition_value(partition_col))
            if partition_col
            else df
        )

    def _has_sorted_buckets(self) -> bool:
        return bool(self.spec.bucket_by and self.spec.cluster_by)

    def _gathered(self, df: DataFrame, partition_col: str | None) -> DataFrame:
        if self._has_sorted_buckets():
            return repartition_by_range(
                df, partition_col, *dict.fromkeys(self.spec.cluster_by + self.spec.key)
            )
        # Unlike `repartition`, this lets Spark split a large partition over several tasks.
        return df.hint("rebalance", *([partition_col] if partition_col else []))

    def _writer(
        self, df: DataFrame, partition_col: str | None, sort: bool = True
    ) -> DataFrameWriter:
        partition_cols = [partition_col] if partition_col else []
        if sort and (sort_cols := [*partition_cols, *self.spec.cluster_by]):
            df = df.sortWithinPartitions(sort_cols)
        return df.write.partitionBy(partition_cols).options(
            maxRecordsPerFile=ROWS_PER_TASK, **COMPRESSION_OPTIONS
        )

    def _publish(
        self,
        df: DataFrame,
        partition_col: str | None,
        affected_partitions: Sequence | None = None,
        sort: bool = True,
    ) -> None:
        def write(path: str) -> None:
            self._writer(df, partition_col, sort).parquet(path)
            written_partitions = {
                name.partition("=")[2]
                for name in HadoopFolder(self.spark, path).names()
            }
            for empty_partition in (
                set(map(str, affected_partitions or ())) - written_partitions
            ):
                self.empty().write.parquet(f"{path}/{partition_col}={empty_partition}")
            if (
                partition_col
                and affected_partitions is None
                and not any(written_partitions)
            ):
                self._write_layout(path, partition_col)

        self._output.replace(write, only_partitions=affected_partitions is not None)

    def _write_layout(self, path: str, partition_col: str | None) -> None:
        """Append an empty Parquet file so that readers can infer the schema."""
        placeholder_value = 0 if self.spec.bucket_by else "1970-01-01"
        self.empty().write.parquet(
            f"{path}/{partition_col}={placeholder_value}" if partition_col else path,
            "append",
        )
