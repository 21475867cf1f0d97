from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from kiosque.errors import SchemaError
from kiosque.sources.paths import StoragePath
from kiosque.sources.scratch import materialize, scratch_scope, shared_folder
from kiosque.sources.tables import KeyedTable, Table, TotalsTable
from tests.support import rows

SCHEMA = "key string, n bigint"


@pytest.fixture
def pairs(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def test_table_starts_empty_and_supports_append_and_replace(spark, tmp_path, pairs):
    table = Table(spark, tmp_path, SCHEMA)
    assert not table.exists() and rows(table.read()) == []
    table.append(pairs(("a", 1)))
    table.append(pairs(("a", 1)))
    snapshot_df = table.read()
    table.replace(pairs(("b", 2)))
    assert rows(table.read()) == [("b", 2)]
    assert rows(snapshot_df) == [("a", 1), ("a", 1)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = Table(spark, tmp_path, SCHEMA)
    table.replace(pairs(("a", 1)))
    with pytest.raises(PySparkException):
        table.replace(
            pairs(("b", 2), ("c", 3)).filter(assert_true(col("n") < 3).isNull())
        )
    assert rows(table.read()) == [("a", 1)]
    table.replace(pairs(("b", 2)))
    assert rows(table.read()) == [("b", 2)]


@pytest.mark.parametrize(
    "columns", [["key", "n", "1 AS extra"], ["key"], ["key", "string(n) AS n"]]
)
def test_append_rejects_schema_mismatch(spark, tmp_path, pairs, columns):
    with pytest.raises(SchemaError):
        Table(spark, tmp_path, SCHEMA).append(pairs(("a", 1)).selectExpr(*columns))


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(
    spark, tmp_path, pairs
):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.replace(pairs(("a", 1), ("b", 1), ("c", 1)))
    table.upsert(pairs(("a", 2), ("b", 2), ("d", 2)))
    table.upsert(pairs(("a", None)))
    expected = [("a", None), ("b", 2), ("c", 1), ("d", 2)]
    assert rows(table.read()) == expected
    table.compact()
    assert rows(table.read()) == expected
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert len(table.unused_folders()) == 3


def test_small_upserts_are_compacted_without_rewriting_large_snapshot(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr("kiosque.sources.tables.COMPACT_AFTER", 3)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.replace(spark.range(20_000).selectExpr("string(id) AS key", "id AS n"))
    snapshot_files = set(table.read().inputFiles())
    for change in [
        ("1", -1),
        ("2", -2),
        ("1", -3),
        ("new", -4),
        ("2", -5),
        ("new", -6),
    ]:
        table.upsert(pairs(change))
    assert rows(table.read().filter("n < 3")) == [
        ("0", 0),
        ("1", -3),
        ("2", -5),
        ("new", -6),
    ]
    assert snapshot_files < set(table.read().inputFiles())
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_newer_than_stored_filters_out_stale_rows(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.replace(pairs(("a", 5), ("b", 5), ("c", None)))
    incoming_df = pairs(("a", 4), ("b", 6), ("c", 1), ("d", 1))
    assert rows(table.newer_than_stored(incoming_df, "n")) == [
        ("b", 6),
        ("c", 1),
        ("d", 1),
    ]


def test_adding_named_batch_is_idempotent_after_compaction(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr("kiosque.sources.tables.COMPACT_AFTER", 2)
    totals = TotalsTable(spark, tmp_path, SCHEMA, "n")
    totals.add(pairs(("a", 1), (None, 1), ("b", 2)), "day-1")
    totals.add(pairs((None, 2), ("b", -2)), "2024/03/30 *")
    totals.add(pairs(("a", 1), (None, 1), ("b", 2)), "day-1")
    totals.add(pairs((None, 2), ("b", -2)), "2024/03/30 *")
    assert rows(totals.read()) == [("a", 1), (None, 3)]


def test_materialize_writes_to_shared_folder(spark, pairs):
    materialized_df = materialize(pairs(("a", 1)))
    assert all(
        str(shared_folder(spark)).removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark, pairs):
    unscoped_df = materialize(pairs(("a", 1)))
    with scratch_scope():
        scoped_files = materialize(unscoped_df).inputFiles()
    assert not any(StoragePath(spark, file).exists() for file in scoped_files)
    assert rows(materialize(unscoped_df)) == [("a", 1)]


def test_shared_folder_does_not_fall_back_to_local_path_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
