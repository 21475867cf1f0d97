import datetime as dt
import json

import pytest

from kiosque.sources.landing import LandingZone
from tests.made_up import DAY, make_df, record
from tests.support import Crash, crash_after, rows, settings

NEXT_DAY = DAY + dt.timedelta(1)


def lines(spark, *entries):
    cols = ["landing_day", "landing_hour", "raw_line"]
    return make_df(
        spark,
        "landed_lines",
        [{"line_id": n, **dict(zip(cols, entry))} for n, entry in enumerate(entries)],
    )


def test_line_order_is_preserved_across_files_and_input_splits(spark, tmp_path):
    texts = [f"line {i * 7919 % 2000}\r" for i in range(2000)]
    landing = LandingZone(spark, tmp_path)
    landing.write_lines(
        lines(spark, *((DAY, 0, text) for text in texts)).repartition(5), ["line_id"]
    )
    assert len(list((tmp_path / "2024-03-30" / "00").glob("part-*"))) > 1
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert [
            row.raw_line for row in landing.read_lines().orderBy("origin").collect()
        ] == texts


def test_write_lines_overwrites_only_affected_partitions_and_archives_old_files(
    spark, tmp_path
):
    landing = LandingZone(spark, tmp_path)
    landing.write_lines(
        lines(
            spark, (DAY, 0, "old"), (DAY, 7, "other hour"), (NEXT_DAY, 0, "other day")
        ),
        ["line_id"],
    )
    landing.write_lines(lines(spark, (DAY, 0, "new")), ["line_id"])
    assert rows(landing.read_lines(), "raw_line") == [
        ("new",),
        ("other day",),
        ("other hour",),
    ]
    assert [
        file.read_text() for file in tmp_path.glob("_replaced/2024-03-30/00/*/part-*")
    ] == ["old\n"]


def test_read_lines_prunes_partitions_by_day_and_hour(spark, tmp_path):
    landing = LandingZone(spark, tmp_path)
    landing.write_lines(
        lines(spark, (DAY, 0, "a"), (DAY, 7, "b"), (NEXT_DAY, 0, "c")), ["line_id"]
    )
    assert rows(landing.read_lines([DAY]), "raw_line") == [("a",), ("b",)]
    assert rows(landing.read_lines(hour=0), "raw_line") == [("a",), ("c",)]
    assert rows(landing.read_lines([DAY], 7), "landing_day", "landing_hour") == [
        (DAY, 7)
    ]
    assert rows(landing.read_lines([NEXT_DAY], 7)) == []
    assert len(landing.read_lines(hour=7).inputFiles()) == 1


def test_read_lines_includes_externally_written_files_and_ignores_files_outside_partitions(
    spark, tmp_path
):
    (tmp_path / "2024-03-30" / "09").mkdir(parents=True)
    (tmp_path / "2024-03-30" / "09" / "news.json").write_text("first\nsecond")
    (tmp_path / "notes.txt").write_text("not in a day and hour folder")
    assert rows(LandingZone(spark, tmp_path).read_lines().drop("origin")) == [
        (DAY, 9, "first"),
        (DAY, 9, "second"),
    ]


def test_write_records_includes_all_eight_raw_fields(spark, tmp_path):
    LandingZone(spark, tmp_path).write_records(
        make_df(spark, "landed_articles", [record(1, "é\n")]), ["record_id"]
    )
    (file,) = tmp_path.glob("2024-03-30/00/part-*")
    assert json.loads(file.read_text()) == {
        "source": {"id": None, "name": "Le Phare"},
        "title": "é\n",
        "publishedAt": "2024-03-30T10:00:00Z",
        **dict.fromkeys(["author", "description", "url", "urlToImage", "content"]),
    }


def test_interrupted_batch_is_appended_exactly_once_on_retry(
    spark, tmp_path, monkeypatch
):
    landing = LandingZone(spark, tmp_path)
    landing.append_records(
        make_df(spark, "landed_articles", [record(0, "earlier", hour=2)]),
        ["record_id"],
        "first",
    )
    records = make_df(
        spark, "landed_articles", [record(i, "t", hour=i % 3) for i in range(9)]
    )
    crash_after(monkeypatch, "move_to")
    with pytest.raises(Crash):
        landing.append_records(records, ["record_id"], "second")
    for _ in range(2):
        landing.append_records(records, ["record_id"], "second")
        assert landing.read_lines().count() == 10
