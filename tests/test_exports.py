import datetime as dt
import json

import pytest

from kiosque.jobs.exports import HostedIndex, export_tasks, export_texts
from kiosque.operators.corpus import length_histogram
from kiosque.operators.curation import curate
from kiosque.plans.corpus import build_text_corpus
from tests.made_up import DAY, make_df, record
from tests.support import Crash, crash_after, connect_duckdb, rows


def read_json_lines(files):
    return [
        json.loads(line)
        for file in sorted(files)
        for line in file.read_text().splitlines()
    ]


def test_publish_upserts_records_by_id_and_preserves_null_fields(spark, tmp_path):
    index = HostedIndex(spark, str(tmp_path))
    index.publish(
        curate(
            make_df(
                spark, "landed_articles", [record(1, "a"), record(2, "b", author="old")]
            )
        )
    )
    index.publish(
        curate(make_df(spark, "landed_articles", [record(3, "b", author="new")]))
    )
    assert rows(index.records.read(), "title", "author") == [("a", None), ("b", "new")]

    written = read_json_lines(tmp_path.glob("records/**/part-*"))
    assert sorted(entry["title"] for entry in written) == ["a", "b"]
    assert {tuple(entry) for entry in written} == {tuple(index.records.schema.names)}
    assert {entry["publishedAt"] for entry in written} == {1711792800000}
    assert index.settings.read().first().searchableAttributes == [
        "content",
        "description",
        "title",
    ]


def test_publish_interrupted_during_file_swap_loses_no_records(
    spark, tmp_path, monkeypatch
):
    index = HostedIndex(spark, str(tmp_path))
    first_batch, second_batch = (
        curate(make_df(spark, "landed_articles", [record(1, title)])) for title in "ab"
    )
    index.publish(first_batch)
    crash_after(monkeypatch, "move_to")
    with pytest.raises(Crash):
        index.publish(second_batch)
    index.publish(second_batch)
    assert sorted(
        entry["title"] for entry in read_json_lines(tmp_path.glob("records/**/part-*"))
    ) == ["a", "b"]


def test_export_tasks_writes_size_limited_json_arrays_for_selected_partition(
    spark, tmp_path
):
    records = make_df(
        spark,
        "landed_articles",
        [*(record(n, f"t{n}") for n in range(5)), record(9, "other", hour=7)],
    )
    export_tasks(
        records,
        f"{tmp_path}/landing",
        f"{tmp_path}/landing-tasks",
        DAY,
        0,
        tasks_per_file=2,
    )
    batches = [
        json.loads(file.read_text())
        for file in sorted(tmp_path.glob("landing-tasks/2024-03-30/*/part-*"))
    ]
    assert [len(tasks) for tasks in batches] == [2, 2, 1]
    data = {
        "text": "t0\nNone\nNone",
        "source": "Le Phare",
        "publishedAt": "2024-03-30T10:00:00Z",
        "urlToImage": None,
    }
    assert batches[0][0] == {"data": data}


@pytest.mark.parametrize(
    "output", ["landing", "landing/tasks", "other/../landing/tasks"]
)
def test_export_tasks_rejects_output_path_inside_landing_zone(spark, tmp_path, output):
    with pytest.raises(ValueError, match="inside the landing folder"):
        export_tasks(
            make_df(spark, "landed_articles", []),
            f"file:{tmp_path}/landing/",
            f"{tmp_path}/{output}",
        )


def test_export_texts_writes_only_id_timestamp_and_text_newest_first(spark, tmp_path):
    articles = [
        {"article_id": "undated", "title": "t"},
        {
            "article_id": "old",
            "title": "t",
            "content": "",
            "published_at": dt.datetime(2024, 1, 1),
        },
        {
            "article_id": "new",
            "author": "x",
            "published_at": dt.datetime(2024, 2, 1, microsecond=1),
        },
    ]
    export_texts(make_df(spark, "indexed_articles", articles), f"{tmp_path}/texts")
    assert read_json_lines(tmp_path.glob("texts/part-*")) == [
        {
            "article_id": "new",
            "published_at": "2024-02-01T00:00:00.000001",
            "all_text": [],
        },
        {
            "article_id": "old",
            "published_at": "2024-01-01T00:00:00.000000",
            "all_text": ["t", ""],
        },
        {"article_id": "undated", "published_at": None, "all_text": ["t"]},
    ]


def test_corpus_files_are_in_publication_order(spark, odd_dir, tmp_path, as_if_large):
    row_count = build_text_corpus(spark, odd_dir, str(tmp_path)).count()
    stored_rows = (
        connect_duckdb(odd_dir)
        .sql(f"SELECT seq_no FROM '{tmp_path}/corpus/*.parquet'")
        .fetchall()
    )
    assert stored_rows == [(seq_no,) for seq_no in range(row_count)]


def test_length_histogram_puts_equal_length_texts_in_middle_bin(spark):
    bins = rows(
        length_histogram(
            spark.createDataFrame([("abc",), ("🔴🔴🔴",)], "full_text string")
        )
    )
    assert [count for *_, count in bins] == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert (bins[0][1], bins[-1][2]) == (2.5, 3.5)
