import datetime as dt
import json

import pytest
from pyspark.sql.functions import lit

from kiosque.errors import DataCheckError, SchemaError
from kiosque.jobs.ingest import ingest, read_records, validate_and_route_lines
from kiosque.jobs.text_collections import (
    CollectionSpec,
    TextCollection,
    read_json_lines,
)
from kiosque.operators.curation import load_records
from kiosque.operators.matching import single_request
from kiosque.plans.ingest import crawl_to_index, repair_missing_days
from kiosque.sources.landing import LandingZone
from kiosque.sources.stores import Collection, Quarantine
from tests.made_up import DAY, make_df, make_feed_item, record, write_warehouse
from tests.support import (
    Crash,
    assert_matches_sql,
    crash_after,
    rows,
    get_reference_sql,
)

# Synthetic JSON lines: valid, blank, truncated, and one with a field that is not in the schema.
LINES = ['{"title":  "bon"}', " ", '{"title": "coup', '{"title": "long", "body": 1}']


@pytest.fixture
def collection(spark, tmp_path):
    return Collection(spark, tmp_path / "collection")


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, tmp_path / "quarantine")


@pytest.fixture
def load(spark):
    return lambda *records: load_records(
        make_df(spark, "landed_articles", list(records))
    )


@pytest.fixture
def lines(spark):
    partition = {"landing_day": DAY, "landing_hour": 0}
    return make_df(
        spark,
        "landed_lines",
        [{"line_id": n, **partition, "raw_line": line} for n, line in enumerate(LINES)],
    )


def test_deduplication_keeps_entire_last_record_of_latest_partition(load):
    records = [
        record(1, "t", author="first"),
        record(2, "t", url="last"),
        record(
            9,
            "t",
            day=DAY - dt.timedelta(1),
            author="backfilled",
            published_at="2030-01-01T00:00:00Z",
        ),
    ]
    assert rows(load(*records).articles, "author", "url") == [(None, "last")]


def test_ingest_creates_collection_then_upserts_idempotently(
    load, collection, quarantine
):
    assert (
        ingest(
            load(record(1, "a"), record(2, "b", author="x")), collection, quarantine
        ).n_written
        == 2
    )
    update = load(record(3, "b"), record(4, "c"), record(5, "d", published_at="hier"))
    expected = [("a", None, "kept"), ("b", None, "replaced"), ("c", None, "inserted")]
    assert (
        rows(
            ingest(update, collection, quarantine).outcomes(),
            "title",
            "author",
            "outcome",
        )
        == expected
    )

    stored_rows = rows(collection.read())
    ingest(update, collection, quarantine)
    assert rows(collection.read()) == stored_rows
    assert rows(quarantine.read(), "reason") == [("bad_date",)]


def test_forced_ingest_overwrites_collection(load, collection, quarantine):
    ingest(load(record(1, "a")), collection, quarantine)
    ingest(load(record(2, "b")), collection, quarantine, force=True)
    assert rows(collection.articles(), "title") == [("b",)]


def test_strict_ingest_raises_before_writing_to_collection(
    load, collection, quarantine
):
    with pytest.raises(DataCheckError, match="bad_date"):
        ingest(
            load(record(1, "a"), record(2, "b", published_at="")),
            collection,
            quarantine,
            strict=True,
        )
    assert not collection.exists()


def test_load_records_rejects_unexpected_columns(spark):
    with pytest.raises(SchemaError, match="body"):
        load_records(make_df(spark, "landed_articles", []).withColumn("body", lit("x")))


def test_collection_rejects_unexpected_columns(load, collection, quarantine):
    loaded = load(record(1, "a"))
    with pytest.raises(SchemaError, match="body"):
        ingest(
            loaded._replace(articles=loaded.articles.withColumn("body", lit("x"))),
            collection,
            quarantine,
        )


def test_strict_validation_routes_lines_unchanged_and_reports_errors(
    spark, tmp_path, lines
):
    with pytest.raises(DataCheckError) as exc_info:
        validate_and_route_lines(lines, str(tmp_path), strict=True)
    assert exc_info.value.count == 2
    assert rows(spark.read.parquet(f"{tmp_path}/accepted"), "raw_line") == [(LINES[0],)]
    assert rows(spark.read.parquet(f"{tmp_path}/rejected"), "raw_line") == [
        (LINES[2],),
        (LINES[3],),
    ]


def test_lenient_read_quarantines_only_malformed_lines(
    spark, tmp_path, lines, quarantine
):
    landing = LandingZone(spark, tmp_path / "landing")
    landing.write_lines(lines, ["line_id"])
    assert rows(read_records(landing.read_lines(), quarantine), "title") == [
        ("bon",),
        ("long",),
    ]
    assert rows(quarantine.read(), "landing_day", "landing_hour", "raw_line") == [
        (DAY, 0, LINES[2])
    ]


def test_crawl_to_index_resumes_without_recrawling(
    spark, odd_dir, tmp_path, monkeypatch
):
    # The second marker file signals that the crawl is complete.
    crash_after(monkeypatch, "touch", calls=2)
    with pytest.raises(Crash):
        crawl_to_index(spark, odd_dir, str(tmp_path))
    assert list(tmp_path.glob("landing/2024-*"))
    assert_matches_sql(
        crawl_to_index(spark, odd_dir, str(tmp_path)).toArrow(),
        odd_dir,
        get_reference_sql(crawl_to_index),
    )
    assert not (tmp_path / "landing" / "_replaced").exists()


def test_late_arriving_data_does_not_overwrite_newer_records(
    load, collection, quarantine
):
    ingest(load(record(1, "a", author="later")), collection, quarantine)
    previous_day = DAY - dt.timedelta(1)
    report = ingest(
        load(record(2, "a", day=previous_day), record(3, "b", day=previous_day)),
        collection,
        quarantine,
    )
    assert rows(report.arrivals(), "title", "outcome") == [
        ("a", "superseded"),
        ("b", "inserted"),
    ]
    assert rows(collection.articles(), "title", "author") == [
        ("a", "later"),
        ("b", None),
    ]


def test_repair_backfills_only_missing_days_and_reports_empty_days(
    spark, tmp_path, collection
):
    first_day = DAY - dt.timedelta(1)
    last_day = DAY + dt.timedelta(2)
    items = [
        make_feed_item(n, f"{DAY}T10:00:00Z", title=title, author="repair")
        for n, title in enumerate("abc")
    ]
    tables = {
        "landed_articles": [
            record(1, "a", day=first_day, author="first"),
            record(2, "b", day=last_day, author="last"),
        ],
        "feed_articles": [*items, make_feed_item(9, f"{first_day}T10:00:00Z")],
        "source_directory": [
            {"source_name": "Le Phare", "site_domain": "phare.example"}
        ],
        "indexed_articles": [],
    }
    repaired = repair_missing_days(
        spark, write_warehouse(tmp_path, tables), str(tmp_path)
    )
    assert rows(repaired, "outcome") == [("inserted",), ("replaced",), ("superseded",)]
    assert rows(collection.articles(), "title", "author") == [
        ("a", "repair"),
        ("b", "last"),
        ("c", "repair"),
    ]
    assert [partition.name for partition in tmp_path.glob("landing/2024-*")] == [
        str(DAY)
    ]
    gaps = rows(spark.read.parquet(f"{tmp_path}/gaps"), "landing_day", "status")
    assert gaps == [(DAY, "written"), (DAY + dt.timedelta(1), "empty")]


def test_text_collection_indexes_custom_fields(spark, tmp_path):
    notes = [
        {"ref": "n1", "head": "ancienne"},
        {"ref": "n1", "head": "Les écoles", "body": "l'école"},
        {"ref": "n2"},
    ]
    (tmp_path / "notes.json").write_text("\n".join(map(json.dumps, notes)))
    documents = read_json_lines(
        spark, f"{tmp_path}/notes.json", "ref string, head string, body string", "ref"
    )
    spec = CollectionSpec(
        "ref", ["head", "body"], language="fr", stop_words=["l", "les"]
    )
    TextCollection(spark, str(tmp_path)).store(documents, spec)

    reopened = TextCollection(spark, str(tmp_path))
    assert rows(reopened.term_statistics()) == [("fr", "écol", 1, 2)]
    assert rows(reopened.documents(), "ref") == [("n1",), ("n2",)]
    assert rows(
        reopened.search(single_request(spark, query_text="ÉCOLE")),
        "lang",
        "ref",
        "total",
    ) == [("fr", "n1", 1)]
