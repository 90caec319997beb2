import csv
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from macrolake.clock import utc_now
from macrolake.plans import bootstrap
from macrolake.sources.folders import HadoopFolder
from macrolake.sources.readers import read_table
from macrolake.sources.scratch import ScratchDir, get_checkpoint_dir
from macrolake.sources.specs import (
    CORE_TABLES,
    NULL,
    OBSERVATIONS,
    TRACKER,
    Field,
    TableSpec,
)
from macrolake.sources.warehouse import Warehouse
from tests.support import get_physical_plan, collect_sorted_tuples

NOTES_SPEC = TableSpec(
    "ops",
    "notes",
    (Field("id", "bigint"), Field("note", "string", NULL)),
    key=("id",),
    bucket_by="id",
)


def create_notes_df(spark, *rows):
    return spark.createDataFrame(rows, NOTES_SPEC.ddl).coalesce(1)


def test_upsert_keeps_latest_value_per_key_even_if_null(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.append(create_notes_df(spark, (1, "a"), (2, "b")))
    table.upsert(create_notes_df(spark, (2, "c"), (3, "d")))
    table.upsert(create_notes_df(spark, (2, None)))
    table.append(create_notes_df(spark, (4, "e")))
    assert collect_sorted_tuples(table.read()) == [
        (1, "a"),
        (2, None),
        (3, "d"),
        (4, "e"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(table.path), "id", "note"
    ) == collect_sorted_tuples(table.read())
    assert "Join" not in get_physical_plan(table.read())
    assert table.highest("id") == 4


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.replace(create_notes_df(spark, (1, "a")))
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).withColumn("note", F.assert_true(F.col("id") < 8)))
    table.upsert(create_notes_df(spark, (2, "b")))
    assert collect_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]


@pytest.mark.parametrize("moves", range(6))
def test_interrupted_upsert_is_atomic(spark, warehouse, monkeypatch, moves):
    table = warehouse.table(NOTES_SPEC)
    original_move = HadoopFolder.move
    allowed_moves = iter(range(moves))
    table.replace(create_notes_df(spark, (1, "old"), (2, "old")))

    def move_or_fail(*args):
        next(allowed_moves)
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(HadoopFolder, "move", move_or_fail)
        table.upsert(create_notes_df(spark, (1, "new"), (2, "new")))
    if moves:
        with pytest.raises(OSError, match="being rewritten"):
            read_table(spark, warehouse.location, NOTES_SPEC)
    assert (
        collect_sorted_tuples(warehouse.writable(NOTES_SPEC).read(), "note")
        == [("new" if moves else "old",)] * 2
    )


def test_upsert_archives_replaced_and_deleted_rows(spark, warehouse):
    table = warehouse.table(NOTES_SPEC)
    table.replace(create_notes_df(spark, (1, "first"), (2, "leaves")))
    table.upsert(
        create_notes_df(spark, (1, "second")), leaving=create_notes_df(spark, (2, None))
    )
    assert collect_sorted_tuples(table.read()) == [(1, "second")]
    archived_df = spark.read.parquet(
        f"{warehouse.location}/replaced", recursiveFileLookup=True
    )
    assert collect_sorted_tuples(archived_df) == [(1, "first"), (2, "leaves")]


def test_table_keeps_bucket_count_until_rebucketed(spark, warehouse):
    Warehouse(spark, warehouse.location, buckets=3).table(NOTES_SPEC).create()
    table = warehouse.table(NOTES_SPEC)
    table.upsert(spark.range(50))
    assert spark.read.parquet(table.path).columns[-1] == "bucket_of_3"
    bootstrap.compact_tables(warehouse, NOTES_SPEC, buckets=5)
    table.upsert(create_notes_df(spark, (7, "changed")))
    assert len(list(Path(table.path).glob("bucket_of_5=*/*.parquet"))) == 5
    assert table.read().count() == 50


def test_sandbox_writes_do_not_modify_source_table(spark, warehouse):
    warehouse.table(NOTES_SPEC).upsert(create_notes_df(spark, (1, "a"), (2, "b")))
    sandbox_table = Warehouse.sandbox(spark, warehouse.location, NOTES_SPEC).table(
        NOTES_SPEC
    )
    sandbox_table.upsert(create_notes_df(spark, (1, "changed")))
    assert collect_sorted_tuples(sandbox_table.read()) == [(1, "changed"), (2, "b")]
    sandbox_table.replace(create_notes_df(spark, (9, "z")))
    assert collect_sorted_tuples(sandbox_table.read()) == [(9, "z")]
    assert collect_sorted_tuples(read_table(spark, warehouse.location, NOTES_SPEC)) == [
        (1, "a"),
        (2, "b"),
    ]


def test_omitted_columns_get_their_defaults(spark, warehouse):
    input_df = spark.sql(
        "SELECT 1 silver_load_tracker_id, 'r' run_id, 'j' job_name, 'STARTED' status"
    )
    warehouse.table(TRACKER).append(input_df)
    row = warehouse.read(TRACKER).first()
    assert (row.source_layer, row.target_layer, row.batch_size) == (
        "bronze",
        "silver",
        1000,
    )
    assert row.finished_utc_dt is None
    assert abs(row.created_utc_dt - utc_now()) < timedelta(minutes=5)
    with pytest.raises(ValueError, match="status"):
        warehouse.table(TRACKER).append(input_df.drop("status"))


def test_create_tables_skips_existing_tables(spark, warehouse):
    assert bootstrap.create_tables(warehouse) == [spec.name for spec in CORE_TABLES]
    assert bootstrap.create_tables(warehouse) == []
    observations_df = spark.read.parquet(warehouse.table(OBSERVATIONS).path)
    assert observations_df.dtypes[:-1] == [
        (field.name, field.data_type) for field in OBSERVATIONS.fields
    ]


def test_migration_adds_a_nullable_column_once(spark, warehouse):
    warehouse.table(replace(NOTES_SPEC, fields=NOTES_SPEC.fields[:1])).replace(
        spark.range(1)
    )
    assert bootstrap.migrate_tables(warehouse, NOTES_SPEC) == {"notes": ["note"]}
    assert bootstrap.migrate_tables(warehouse, NOTES_SPEC) == {"notes": []}
    warehouse.table(NOTES_SPEC).append(create_notes_df(spark, (1, "a")))
    assert collect_sorted_tuples(warehouse.read(NOTES_SPEC)) == [(0, None), (1, "a")]
    with pytest.raises(ValueError, match="nullable"):
        fields_with_required_column = (*NOTES_SPEC.fields, Field("author", "string"))
        bootstrap.migrate_tables(
            warehouse, replace(NOTES_SPEC, fields=fields_with_required_column)
        )


def test_export_writes_sorted_standard_csv_and_overwrites_previous_export(
    spark, warehouse
):
    notes = ["a, b", 'say "hi"', "two\nlines", "cr\r\nlf", "  padded ", "Łódź \\"]
    export = warehouse.export("notes")
    export.publish(create_notes_df(spark, (99, "old")), "id")
    export.publish(create_notes_df(spark, *reversed(list(enumerate(notes)))), "id")
    exported_notes = []
    for part_path in sorted(
        Path(warehouse.location, "exports", "notes").rglob("*.csv")
    ):
        with part_path.open(newline="", encoding="utf-8") as file:
            exported_notes += [row["note"] for row in csv.DictReader(file)]
    assert exported_notes == notes


def test_scratch_dir_is_under_checkpoint_dir_and_cleanup_preserves_siblings(spark):
    with ScratchDir(spark) as other_scratch:
        with ScratchDir(spark) as scratch:
            assert scratch.keep(spark.range(3)).count() == 3
            assert scratch.path.startswith(get_checkpoint_dir(spark))
        assert not Path(urlparse(scratch.path).path).exists()
        assert Path(urlparse(other_scratch.path).path).exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
