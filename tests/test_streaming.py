"""Test that streaming results match batch results regardless of arrival order or interruptions."""

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from kiosque.plans import streams
from kiosque.sources.landing import LandingZone
from kiosque.sources.stores import Collection, Quarantine
from kiosque.sources.warehouse import stream_table
from kiosque.streaming.ingest import (
    SchemaValidator,
    PublishWindowFilter,
    upsert_landing_stream,
)
from kiosque.streaming.runner import StreamConfig
from tests.made_up import (
    DAY,
    add_parquet_file,
    make_df,
    make_edge_case_tables,
    record,
    write_warehouse,
)
from tests.support import assert_matches_sql, crash_after, rows, get_reference_sql


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (streams.stream_hourly_crawl, "feed_articles"),
        (streams.stream_daily_counts, "feed_articles"),
        (streams.stream_search_alerts, "feed_articles"),
        (streams.stream_schema_gate, "landed_lines"),
        (streams.stream_index_upsert, "landed_articles"),
        (streams.stream_stray_records, "landed_articles"),
        (streams.stream_weekly_facets, "landed_articles"),
        (streams.stream_source_directory, "landed_articles"),
        (streams.stream_associated_words, "landed_articles"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_mid_batch_crash(
    spark, tmp_path, monkeypatch, plan, table
):
    monkeypatch.setattr("kiosque.sources.tables.COMPACT_AFTER", 2)
    tables = make_edge_case_tables(seed=1)
    records = tables.pop(table)
    random.Random(0).shuffle(records)
    data_dir = write_warehouse(tmp_path, tables)
    output_dir = f"{tmp_path}/output"

    add_parquet_file(tmp_path, table, records[0::3])
    plan(spark, data_dir, output_dir)

    add_parquet_file(tmp_path, table, records[1::3])
    crash_after(monkeypatch, "touch")
    with pytest.raises(StreamingQueryException, match="Crash"):
        plan(spark, data_dir, output_dir)

    add_parquet_file(tmp_path, table, records[2::3])
    plan(spark, data_dir, output_dir)
    assert_matches_sql(
        plan(spark, data_dir, output_dir).toArrow(), data_dir, get_reference_sql(plan)
    )


def test_stream_upserts_landed_files_and_backfill_does_not_overwrite_newer_records(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, tmp_path / "landing")
    collection = Collection(spark, tmp_path / "collection")
    quarantine = Quarantine(spark, tmp_path / "quarantine")

    def write_to_landing(*records):
        landing.write_records(
            make_df(spark, "landed_articles", list(records)), ["record_id"]
        )

    def run_stream():
        upsert_landing_stream(
            landing, collection, quarantine, StreamConfig(f"{tmp_path}/checkpoint")
        ).awaitTermination()

    write_to_landing(
        record(1, "a", author="first"),
        record(2, "a", author="second"),
        record(3, "b", author="first"),
    )
    run_stream()

    prev_day = DAY - dt.timedelta(1)
    next_day = DAY + dt.timedelta(1)
    write_to_landing(
        record(4, "a", day=prev_day),
        record(5, "c", day=prev_day),
        record(6, "b", day=next_day),
    )
    write_to_landing(record(7, "d", hour=5, published_at="hier"))
    crash_after(monkeypatch, "touch")
    with pytest.raises(StreamingQueryException, match="Crash"):
        run_stream()
    assert rows(collection.articles(), "title", "author") == [
        ("a", "second"),
        ("b", "first"),
    ]

    run_stream()
    assert rows(collection.articles(), "title", "author") == [
        ("a", "second"),
        ("b", None),
        ("c", None),
    ]
    assert rows(quarantine.read(), "landing_hour", "reason") == [(5, "bad_date")]

    files_before_rerun = sorted((tmp_path / "collection").rglob("*"))
    run_stream()
    assert sorted((tmp_path / "collection").rglob("*")) == files_before_rerun


def test_rewriting_landing_partition_updates_its_articles(spark, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing")
    collection = Collection(spark, tmp_path / "collection")
    quarantine = Quarantine(spark, tmp_path / "quarantine")
    initial_records = [
        *(record(i, f"t{i}") for i in range(20)),
        record(20, "a", author="wrong"),
    ]
    for records in (initial_records, [record(0, "a", author="corrected")]):
        landing.write_records(make_df(spark, "landed_articles", records), ["record_id"])
        upsert_landing_stream(
            landing, collection, quarantine, StreamConfig(f"{tmp_path}/checkpoint")
        ).awaitTermination()
    assert rows(collection.articles().filter("title = 'a'"), "author") == [
        ("corrected",)
    ]


def test_schema_validator_separates_accepted_and_rejected_lines(
    spark, odd_dir, tmp_path
):
    validator = SchemaValidator(
        stream_table(spark, odd_dir, "landed_lines"), str(tmp_path)
    )
    validator.start(StreamConfig(f"{tmp_path}/checkpoint")).awaitTermination()
    counts = dict(rows(validator.counts.read().groupBy("outcome").sum("n_lines")))
    assert validator.accepted.read().count() == counts.pop("accepted")
    assert (
        counts.pop("blank")
        and dict(rows(validator.rejected.read().groupBy("reason").count())) == counts
    )


def test_publish_window_filter_routes_each_record_to_exactly_one_table(spark, tmp_path):
    add_parquet_file(
        tmp_path, "landed_articles", [record(1, "a"), record(2, "b", hour=9)]
    )
    window_filter = PublishWindowFilter(
        stream_table(spark, str(tmp_path), "landed_articles", files_per_batch=1),
        str(tmp_path),
    )
    query = window_filter.start(
        StreamConfig(f"{tmp_path}/checkpoint", interval="100 milliseconds")
    )
    query.processAllAvailable()
    query.stop()
    assert rows(window_filter.in_window.read(), "record_id") == [(1,)]
    assert rows(window_filter.strays.read(), "record_id", "reason") == [(2, "after")]
