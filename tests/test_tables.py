"""Test table storage, merge operations and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import crash_at, settings, values
from tideledger.operators.merge import insert_new, upsert
from tideledger.sources.files import Folder
from tideledger.sources.literals import create_literal_df
from tideledger.sources.scratch import (
    materialize,
    get_checkpoint_dir,
    short_lived_scratch,
)
from tideledger.sources.tables import TableLayout, Table


@pytest.fixture
def rows(spark):
    return (
        lambda *records, schema="id string, part string, amount int": create_literal_df(
            spark, records, schema
        )
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(
        spark, str(tmp_path / "items"), TableLayout("part", cluster_by=("id",))
    )
    return table.replace(rows(("a", "one", 1), ("b", "two", 2), ("c", None, 3)))


def test_unpublished_table_cannot_be_read(warehouse, rows):
    with crash_at("items"):
        warehouse["items"].replace(rows(("a", "one", 1)))
    assert warehouse.table_names() == []
    with pytest.raises(FileNotFoundError):
        warehouse["items"].read()


def test_failed_write_leaves_table_unchanged(table, rows):
    with crash_at("items"):
        upsert(table, rows(("a", "two", 9)), "id")
    assert values(table.read(), "id", "amount") == [("a", 1), ("b", 2), ("c", 3)]
    assert len(table.unused_folders()) == 1


def test_existing_reader_keeps_snapshot_and_new_reader_sees_latest(spark, table, rows):
    snapshot_df = table.read()
    Table(spark, table.path, table.layout).replace(rows(("z", "one", 0)))
    assert (snapshot_df.count(), values(table.read(), "id")) == (3, [("z",)])


def test_published_version_cannot_be_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("1.json", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "other")
    assert folder.read_text("1.json") == "é"


def test_upsert_moves_rows_and_rewrites_only_affected_partitions(table, rows):
    original_files = table.read(["two"]).inputFiles()
    for _ in range(2):
        upsert(table, rows(("a", "three", 9), ("c", "three", 8), ("d", None, 7)), "id")
    assert values(table.read(), "*") == [
        ("a", "three", 9),
        ("b", "two", 2),
        ("c", "three", 8),
        ("d", None, 7),
    ]
    assert table.read(["two"]).inputFiles() == original_files
    assert table.read(["one"]).inputFiles() == []
    assert not [folder for folder in table.unused_folders() if folder.endswith("=two")]


def test_ordered_upsert_ignores_stale_updates(table, rows):
    upsert(table, rows(("a", "two", 5), ("b", "one", 0)), "id", [F.desc("amount")])
    assert values(table.read(), "*") == [
        ("a", "two", 5),
        ("b", "two", 2),
        ("c", None, 3),
    ]


@pytest.mark.parametrize("keys", [("a", "a"), ("a", None)])
def test_upsert_rejects_duplicate_or_null_keys(table, rows, keys):
    with pytest.raises(ValueError, match="null or comes more than once"):
        upsert(table, rows(*((key, "one", 0) for key in keys)), "id")


def test_insert_new_preserves_existing_rows(table, rows):
    insert_new(table, rows(("a", "two", 9), ("d", "one", 4)), "id")
    assert values(table.read(), "id", "amount") == [
        ("a", 1),
        ("b", 2),
        ("c", 3),
        ("d", 4),
    ]


def test_schema_evolution_only_adds_columns(table, rows):
    table.append(
        rows(("new", "d", "one"), schema="note string, id string, part string")
    )
    assert table.read().columns == ["id", "part", "amount", "note"]
    assert values(table.read(["one"]), "id", "amount", "note") == [
        ("a", 1, None),
        ("d", None, "new"),
    ]
    with pytest.raises(ValueError, match="amount"):
        table.append(
            rows(("e", "one", 0.5), schema="id string, part string, amount double")
        )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    partition_col = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 100).cast("string")
    )
    rows = spark.range(0, 300_000, 1, 16).select(
        F.xxhash64("id").alias("id"), partition_col.alias("part")
    )
    table = Table(
        spark,
        str(tmp_path),
        TableLayout("part", gather_by=("part",), cluster_by=("id",)),
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.replace(rows)
    assert len(table.read(["hot"]).inputFiles()) > 3


def test_compaction_preserves_rows_and_commit_metadata(table, rows):
    expected = values(table.append(rows(("d", "one", 4)), {"batch_id": 3}).read(), "*")
    version = table.compact().version()
    assert (values(table.read(), "*"), version.marks, len(version.folders)) == (
        expected,
        {"batch_id": 3},
        3,
    )


def test_tables_can_be_queried_with_sql(spark, warehouse, rows):
    warehouse["items"].replace(rows(("a", "one", 1), ("b", "two", 2)))
    warehouse.register_views()
    assert spark.sql("SELECT sum(amount) FROM items").first()[0] == 3


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(3).coalesce(1), "numbers").inputFiles()
    assert Path(file.removeprefix("file:")).is_relative_to(
        get_checkpoint_dir(spark).removeprefix("file:")
    )


def test_scratch_context_removes_only_its_own_files(spark, tmp_path):
    outside_df = materialize(spark.range(3), "outside")
    with short_lived_scratch(spark):
        [file] = materialize(spark.range(3).coalesce(1), "inside").inputFiles()
    assert not Path(file.removeprefix("file:")).exists()
    assert outside_df.count() == 3
    with pytest.raises(FileExistsError), Folder(
        spark, str(tmp_path)
    ).created_for_block():
        pass
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
