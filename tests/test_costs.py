"""Tests for how often plans scan text columns and write their largest tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from kiosque.functions.analysis import Field
from kiosque.operators.stored_index import StoredIndex
from kiosque.plans import search, words
from kiosque.sources.scratch import materialize, materialized, release
from tests.support import get_executed_plan, rows


@pytest.fixture
def writes(spark, monkeypatch):
    """Record the executed plan and columns of every Parquet write."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        recorded_writes.append((get_executed_plan(writer._df), writer._df.columns))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return recorded_writes


def count_text_scans(plans):
    return sum(
        len(re.findall(r"FileScan parquet \[[^\]]*\bdescription#", plan))
        for plan in plans
    )


@pytest.mark.parametrize(
    ("plan", "most"),
    [
        (search.search_page, 2),
    ],
)
def test_texts_are_scanned_once_for_search_and_once_for_display(
    spark, odd_dir, writes, plan, most
):
    result = plan(spark, odd_dir)
    assert (
        1
        <= count_text_scans(
            [get_executed_plan(result), *(write_plan for write_plan, _ in writes)]
        )
        <= most
    )


def test_matrix_pairs_are_written_once_without_broadcast_joins(
    spark, odd_dir, writes, as_if_large
):
    words.word_cooccurrence_matrix(spark, odd_dir)
    assert [columns[:2] for _, columns in writes if "weight" in columns] == [
        ["word_a", "word_b"]
    ]


def test_index_update_writes_postings_once(spark, tmp_path, writes):
    old_df, new_df = (
        spark.createDataFrame([(1, text)], "id long, text string")
        for text in ("un deux", "deux trois")
    )
    index = StoredIndex(str(tmp_path), old_df, "id", [Field("text")]).build()
    writes.clear()
    for _ in range(2):
        index.update(new_df, old_df, generation=1)
    assert sum("positions" in columns for _, columns in writes) == 1
    assert rows(index.frequencies(), "term", "df") == [("deux", 1), ("trois", 1)]


def test_materialized_step_deletes_intermediates_and_keeps_result_until_released(spark):
    files = {}

    @materialized
    def step():
        intermediate_df = materialize(spark.range(3))
        files["inner"] = intermediate_df.inputFiles()
        return intermediate_df.filter("id > 1")

    def files_exist(name):
        return any(Path(file.removeprefix("file:")).exists() for file in files[name])

    result = step()
    files["result"] = result.inputFiles()
    assert rows(result) == [(2,)] and files_exist("result") and not files_exist("inner")
    release(result)
    assert not files_exist("result")
