import datetime as dt
import json

import pytest

from kiosque.errors import DataCheckError
from kiosque.jobs.crawl import backfill, crawl, merge_directory, refresh_directory
from kiosque.operators.audits import check_windows
from kiosque.operators.feed import FeedFilter, keyset_batches, select_items
from kiosque.sources.landing import LandingZone
from kiosque.sources.stores import OutletDirectory
from tests.made_up import DAY, make_df, make_feed_item, record
from tests.support import Crash, crash_after, rows

CRAWL_TIME = dt.datetime(2024, 3, 31, 0, 5)


@pytest.fixture
def feed(spark):
    items = [
        make_feed_item(1, "2024-03-29T23:59:59Z"),
        make_feed_item(2, "2024-03-30T00:00:00Z"),
        make_feed_item(3, "2024-03-30T23:59:59Z"),
        make_feed_item(3, "2024-03-30T23:59:59Z"),
        make_feed_item(4, "2024-03-31T00:00:00Z"),
        make_feed_item(5, "2024-03-30T12:00:00Z", "Écho", "https://echo.example/a"),
        make_feed_item(6, "2024-03-30T12:00:00Z", lang="de"),
    ]
    return make_df(spark, "feed_articles", items)


@pytest.fixture
def directory(spark, tmp_path):
    store = OutletDirectory(spark, tmp_path / "directory")
    store.replace(
        spark.createDataFrame(
            [("Le Phare", "phare.example"), ("Ancien", "ancien.example")], store.schema
        )
    )
    return store


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def landed(landing):
    """Return the partition and title of each record in the landing zone, in file order."""
    lines = landing.read_lines().orderBy("origin").collect()
    return [(line.origin[:13], json.loads(line.raw_line)["title"]) for line in lines]


def test_nightly_crawl_writes_previous_day_newest_first_and_is_idempotent(
    feed, directory, landing
):
    for _ in range(2):
        assert rows(crawl(feed, directory, landing, CRAWL_TIME)) == [
            (DAY, 0, 2, "written")
        ]
        assert landed(landing) == [
            ("2024-03-30/00", "titre 3"),
            ("2024-03-30/00", "titre 2"),
        ]


def test_hourly_crawl_writes_last_completed_hour(feed, directory, landing):
    crawl(feed, directory, landing, CRAWL_TIME, window_hours=1)
    assert landed(landing) == [("2024-03-30/23", "titre 3")]


def test_crawl_can_refresh_directory_first(feed, directory, landing):
    crawl(feed, directory, landing, CRAWL_TIME, refresh_sources=True)
    assert [title for _, title in landed(landing)] == ["titre 3", "titre 5", "titre 2"]


def test_empty_window_raises_and_creates_no_partition(feed, directory, landing):
    with pytest.raises(DataCheckError, match="empty"):
        crawl(feed, directory, landing, dt.datetime(2024, 5, 1))
    assert landing.path.glob("2024-*") == []


def test_interrupted_backfill_resumes_and_preserves_other_days(
    feed, directory, landing, monkeypatch
):
    crawl(feed, directory, landing, CRAWL_TIME + dt.timedelta(1))
    date_range = (dt.date(2024, 3, 28), DAY)
    crash_after(monkeypatch, "move_to")
    with pytest.raises(Crash):
        backfill(feed, directory.read(), landing, *date_range)
    assert landed(landing) == [
        ("2024-03-29/00", "titre 1"),
        ("2024-03-31/00", "titre 4"),
    ]

    report = backfill(feed, directory.read(), landing, *date_range)
    assert rows(report, "n_articles", "status") == [
        (0, "empty"),
        (1, "written"),
        (2, "written"),
    ]
    assert [title for _, title in landed(landing)] == [
        "titre 1",
        "titre 3",
        "titre 2",
        "titre 4",
    ]


def test_refresh_directory_drops_stale_outlets(feed, directory):
    refresh_directory(feed, directory)
    assert rows(directory.read()) == [
        ("Le Phare", "phare.example"),
        ("Écho", "echo.example"),
    ]


def test_import_json_upserts_outlets(directory, tmp_path):
    (tmp_path / "outlets.json").write_text(
        json.dumps({"Ancien": "neuf.example", "Écho": "echo.example"}, indent=2)
    )
    directory.import_json(f"{tmp_path}/outlets.json")
    assert rows(directory.read(), "site_domain") == [
        ("echo.example",),
        ("neuf.example",),
        ("phare.example",),
    ]


def test_merge_directory_is_idempotent(feed, directory):
    assert rows(merge_directory(feed, directory), "outcome") == [
        ("added",),
        ("kept",),
        ("kept",),
    ]
    merged = rows(directory.read())
    assert rows(merge_directory(feed, directory), "outcome") == [("kept",)] * 3
    assert rows(directory.read()) == merged


def test_keyset_pagination_keeps_items_with_tied_timestamps_or_beyond_quota(spark):
    items = select_items(
        make_df(
            spark,
            "feed_articles",
            [make_feed_item(i, "2024-03-30T12:00:00Z") for i in range(5)],
        )
    )
    pages = rows(keyset_batches(items, page_size=2, quota=2).drop("publish_date"))
    assert pages == [
        (0, 3, 1, False),
        (1, 2, 2, True),
        (2, 2, 1, True),
        (3, 1, 2, True),
        (4, 1, 1, True),
    ]


def test_strict_window_check_raises_when_partition_time_span_is_too_wide(spark):
    def make_partition(end_ts):
        return make_df(
            spark,
            "landed_articles",
            [record(1, "a", hour=10), record(2, "b", hour=10, published_at=end_ts)],
        )

    assert rows(
        check_windows(make_partition("2024-03-30T11:00:00Z"), strict=True), "status"
    ) == [("ok",)]
    with pytest.raises(DataCheckError, match="too_wide"):
        check_windows(make_partition("2024-03-30T11:00:01Z"), strict=True)


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        ({"keywords": "LOI, projet"}, [0, 1, 2]),
        ({"keywords": "loi projet", "title_only": True}, [0]),
        ({"keywords": "?!"}, []),
        ({"phrase": "projet de loi"}, [0, 2]),
        ({"phrase": "projet de lo"}, []),
        ({"phrase": ""}, []),
        ({"language": None, "domains": ["echo.example"]}, [3]),
        ({"exclude_domains": ["phare.example"]}, [2]),
        (
            {"start": dt.datetime(2024, 3, 30, 1), "end": dt.datetime(2024, 3, 30, 2)},
            [1],
        ),
    ],
)
def test_feed_filter_selects_matching_items(spark, filters, expected):
    items = [
        make_feed_item(0, "2024-03-30T00:00:00Z", title="Un projet-de-loi"),
        make_feed_item(1, "2024-03-30T01:00:00Z", title="Projet", description="de loi"),
        make_feed_item(
            2, "2024-03-30T02:00:00Z", title=None, content="le projet de loi", url=None
        ),
        make_feed_item(
            3,
            "2024-03-30T03:00:00Z",
            title="Projet de loi",
            url="http://echo.example",
            lang=None,
        ),
    ]
    selected = FeedFilter(**filters).select(make_df(spark, "feed_articles", items))
    assert rows(selected, "item_id") == [(item_id,) for item_id in expected]
