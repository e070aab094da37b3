"""Tests for table storage and scratch folder management."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from carbontally.concurrency import run_concurrently
from carbontally.sources.filesystem import ManagedFolder
from carbontally.sources.scratch import create_scratch_folder, scratch_scope, stage
from carbontally.sources.table import Table
from tests.builders import make_df, write_lines
from tests.comparison import assert_same_rows

SCHEMA = "name string, value int, part int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "things"), SCHEMA, "part")


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, SCHEMA, values)


def test_missing_table_reads_as_empty_with_schema(table):
    assert not table.exists() and table.read().isEmpty()
    assert table.read().dtypes == [
        ("name", "string"),
        ("value", "int"),
        ("part", "int"),
    ]


def test_only_new_rows_are_appended(table, rows):
    table.append_new(rows(("a", None, 1), ("a", None, 1)))
    batch_df = rows(("a", None, 1), ("b", 2, 2))

    assert_same_rows(
        table.append_new(batch_df, around=batch_df.select("part", "name")),
        [("b", 2, 2)],
    )
    assert table.append_new(
        batch_df.limit(0), around=batch_df.limit(0).select("part", "name")
    ).isEmpty()
    assert_same_rows(table.read(), batch_df)


def test_append_without_new_rows_writes_no_files(spark, tmp_path, table, rows):
    for target_table in (table, Table(spark, str(tmp_path / "flat"), SCHEMA)):
        target_table.append(rows(("a", 1, 1)))
        paths_before = set(tmp_path.rglob("*"))
        assert (
            target_table.append_new(rows(("a", 1, 1))).isEmpty()
            and set(tmp_path.rglob("*")) == paths_before
        )


def test_append_from_many_tasks_writes_one_file_per_partition(spark, table):
    input_df = spark.range(100, numPartitions=10).selectExpr(
        "'a' AS name", "int(id) AS value", "int(id % 2) AS part"
    )
    assert len(table.append(input_df).inputFiles()) == 2


def test_upsert_rewrites_only_affected_partitions(table, rows):
    table.append(rows(("a", 1, 1), ("b", 1, 2), ("c", 1, 2), ("gone", 1, 4)))
    files_before = table.files()
    table.upsert(
        rows(("b", 5, 2), ("d", 5, 3)), ["name"], withdrawn=rows(("gone", 1, 4))
    )
    table.append(rows(("e", 7, 2)))

    assert_same_rows(
        table.read(), [("a", 1, 1), ("b", 5, 2), ("c", 1, 2), ("d", 5, 3), ("e", 7, 2)]
    )
    assert {
        Path(file).parent.name for file in files_before.keys() & table.files().keys()
    } == {"part=1"}


def test_replace_exposes_only_new_rows_and_archives_old_files(
    spark, tmp_path, table, rows
):
    table.append(rows(("old", 1, 1)))
    Table(spark, table.path, SCHEMA, "part").replace(rows(("new", 2, 2)))

    assert_same_rows(spark.read.parquet(table.path), [("new", 2, 2)])
    assert len(list(tmp_path.glob("_retired/things/*/part=1/part-*"))) == 1


def test_replace_rejects_folder_with_non_table_files(tmp_path, table, rows):
    write_lines(tmp_path / "things/notes.txt", "not a table")
    with pytest.raises(FileExistsError):
        table.replace(rows(("a", 1, 1)))
    assert [path.name for path in tmp_path.rglob("*")] == ["things", "notes.txt"]


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1, 1)))
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            table.read().withColumn("value", F.raise_error("disk full").cast("int"))
        )
    table.append(rows(("b", 2, 1)))

    assert_same_rows(table.read(), [("a", 1, 1), ("b", 2, 1)])


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(table, rows):
    table.append(rows(("a", 1, 1), ("c", 3, 2)))
    table.append(rows(("b", 2, 1)))
    files_before = table.files()
    table.compact(target_bytes=100)
    assert table.files() == files_before

    table.compact(target_bytes=1 << 20)
    files_after = table.files()
    table.compact(target_bytes=1 << 20)

    assert_same_rows(table.read(), [("a", 1, 1), ("b", 2, 1), ("c", 3, 2)])
    assert table.files() == files_after and len(files_after) == 2
    assert {
        Path(file).parent.name for file in files_before.keys() & files_after.keys()
    } == {"part=2"}


def test_managed_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_scratch_scope_cleans_up_only_its_own_folders(spark, rows):
    outer_staged_df = stage(rows(("a", 1, 1)))
    with scratch_scope():
        (folder,) = run_concurrently(
            spark, lambda: Path(urlparse(create_scratch_folder(spark, "work")).path)
        )
        assert folder.is_dir()

    assert not folder.exists() and outer_staged_df.count() == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "work"
        )
