"""Warehouse setup and maintenance: table creation, import, schema migration and compaction."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrolake.plans.parallel import run_in_parallel
from macrolake.sources.readers import read_table
from macrolake.sources.specs import (
    CORE_TABLES,
    ID_HIGH_WATER_MARKS,
    PAYLOADS,
    TableSpec,
)
from macrolake.sources.warehouse import Warehouse


def create_tables(warehouse: Warehouse) -> list[str]:
    """Create any missing layers and core tables, and return the names of the new tables."""
    created = run_in_parallel(
        warehouse.spark, *(warehouse.table(spec).create for spec in CORE_TABLES)
    )
    return [spec.name for spec, is_new in zip(CORE_TABLES, created) if is_new]


def import_tables(warehouse: Warehouse, data_dir: str) -> None:
    """Populate each empty core table from the plain tables in `data_dir`, copying rows as is."""

    def import_if_empty(spec: TableSpec) -> None:
        if warehouse.writable(spec).read().isEmpty():
            warehouse.table(spec).replace(read_table(warehouse.spark, data_dir, spec))

    run_in_parallel(
        warehouse.spark, *(partial(import_if_empty, spec) for spec in CORE_TABLES)
    )


def migrate_tables(warehouse: Warehouse, *specs: TableSpec) -> dict[str, list[str]]:
    """Add declared columns missing from stored tables, and return the added names by table.

    For example, this adds `source_raw_id` to observations that predate lineage tracking.
    """
    return {
        spec.name: warehouse.table(spec).add_missing_columns()
        for spec in specs or CORE_TABLES
    }


def compact_tables(
    warehouse: Warehouse, *specs: TableSpec, buckets: int | None = None
) -> None:
    """Compact tables into fewer files, rebucketing them if `buckets` is given.

    Defaults to all tables except the raw payloads table, which is the largest. No job runs
    compaction automatically.
    """
    specs = specs or [
        spec for spec in (*CORE_TABLES, ID_HIGH_WATER_MARKS) if spec != PAYLOADS
    ]

    def compact(spec: TableSpec) -> None:
        if (table := warehouse.writable(spec)).exists():
            table.compact(buckets)

    run_in_parallel(warehouse.spark, *(partial(compact, spec) for spec in specs))


def build_table_inventory(warehouse: Warehouse) -> DataFrame:
    """Return the layer and the column, row and null cell counts of each core table."""

    def summarize_table(spec: TableSpec) -> DataFrame:
        df = warehouse.read(spec)
        return df.agg(
            F.lit(spec.layer).alias("layer"),
            F.lit(spec.name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            F.count("*").alias("row_count"),
            sum(F.count_if(F.isnull(column)) for column in df.columns).alias(
                "null_cells"
            ),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, CORE_TABLES))
