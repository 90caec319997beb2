"""Read input files using their declared schemas."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macrolake.sources.specs import TableSpec
from macrolake.sources.table import Table


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], ddl: str
) -> DataFrame:
    """Create a small local relation, so Spark knows its size and needs no Python worker."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def table_path(data_dir: str, spec: TableSpec) -> str:
    """Return the path of a plain table in `data_dir`: NAME.parquet, a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{spec.name}.parquet"


def read_files(
    spark: SparkSession, path: str, spec: TableSpec, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC or JSON Lines files, failing on records that do not match the schema."""
    return spark.read.load(path, format=file_format, schema=spec.ddl, mode="FAILFAST")


def read_table(
    spark: SparkSession, data_dir: str, spec: TableSpec, around: DataFrame | None = None
) -> DataFrame:
    """Read a table from `data_dir`, which is a warehouse or a directory of plain Parquet tables.

    For a warehouse, `around` enables partition pruning, as in `Table.read`.
    """
    table = Table(spark, data_dir, spec)
    if table.exists():
        return table.read(around)
    return read_files(spark, table_path(data_dir, spec), spec)


def read_tables(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read several tables from `data_dir`, in the order of `specs`."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def stream_files(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_format: str = "parquet",
    max_batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream files from a directory recursively, splitting any backlog into micro-batches."""
    return spark.readStream.load(
        path,
        format=file_format,
        schema=spec.ddl,
        mode="FAILFAST",
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        # By default, Spark ignores files more than a week older than the newest one.
        maxFileAge="36500d",
    )


def spread_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has too few input splits to use them.

    Parsing a payload costs ten times as much as shuffling it, so this pays off when reading a few
    large files. Input that already has enough splits is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism)
