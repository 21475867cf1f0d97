"""Test that a collection's index stays in sync after each ingest and supports all search types."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from kiosque.api import ArticleSearch
from kiosque.errors import StaleIndexError
from kiosque.functions.analysis import ArticleAnalysis
from kiosque.jobs.ingest import ingest
from kiosque.operators.curation import load_records
from kiosque.sources.stores import Collection, Quarantine
from tests.made_up import DAY, make_df, record
from tests.support import Crash, crash_after, rows

WORDS_ONLY = ArticleAnalysis(field_names=["content.words"])


@pytest.fixture
def collection(spark, tmp_path):
    return Collection(spark, tmp_path / "collection")


@pytest.fixture
def take_in(spark, tmp_path, collection):
    def ingest_articles(day_offset, force=False, **content_by_title):
        landing_day = DAY + dt.timedelta(day_offset)
        records = [
            record(0, title, day=landing_day, content=content)
            for title, content in content_by_title.items()
        ]
        load_result = load_records(make_df(spark, "landed_articles", records))
        ingest(
            load_result, collection, Quarantine(spark, tmp_path / "quarantine"), force
        )

    return ingest_articles


def get_indexed_word_frequencies(collection):
    index = collection.index()
    frequencies = dict(rows(index.frequencies(), "term", "df"))
    assert dict(rows(index.all_postings().groupBy("term").count())) == frequencies
    return frequencies


def test_indexed_searches_match_full_scan_after_ingest(collection, take_in):
    take_in(0, Santé="le vaccin de la ville", Écoles="budget de la ville de la côte")
    collection.build_index(ArticleAnalysis(["de", "la", "le"]))
    indexed_search = ArticleSearch(collection)
    take_in(1, Santé="le budget", Vaccins="la ville de la côte a son vaccin")
    unindexed_search = ArticleSearch(collection.articles(), ["de", "la", "le"])

    score = F.round("score", 9)
    queries = [
        lambda search: search.dataset("vaccin", stored_fields=["title"]).rows.select(
            "title", score
        ),
        lambda search: search.phrase("de la ville de"),
        lambda search: search.phrase("de la"),
        lambda search: search.despite_typos("budjet ville").ranked(),
        lambda search: search.facets("vaccin école"),
        lambda search: search.page("budgets").hits.select("title", score, "total"),
        lambda search: search.similar(
            like_text="ville côte", min_doc_freq=2
        ).rows.select("article_id", score),
    ]
    with ThreadPoolExecutor(len(queries)) as pool:
        index_results = list(
            pool.map(lambda query: rows(query(indexed_search)), queries)
        )
        scan_results = list(
            pool.map(lambda query: rows(query(unindexed_search)), queries)
        )
    assert (
        index_results == scan_results
        and all(index_results)
        and [title for title, _ in index_results[0]] == ["Vaccins"]
    )
    assert all(
        "/_index/" in file or "scratch" in file
        for file in indexed_search.phrase("de la").inputFiles()
    )


@pytest.mark.parametrize("markers_written", [2, 5])
def test_interrupted_ingest_is_detected_and_recovered_by_next_ingest(
    collection, take_in, monkeypatch, markers_written
):
    take_in(0, a="vieux commun", b="commun commun")
    collection.build_index(WORDS_ONLY)
    crash_after(monkeypatch, "touch", markers_written)
    with pytest.raises(Crash):
        take_in(2, a="neuf commun")
    with pytest.raises(StaleIndexError):
        collection.index()
    take_in(1, a="tardif", c="autre")
    assert get_indexed_word_frequencies(collection) == {
        "autre": 1,
        "commun": 2,
        "neuf": 1,
    }


def test_ingest_is_idempotent_and_compaction_and_rebuild_drop_old_versions(
    collection, take_in, monkeypatch
):
    monkeypatch.setattr("kiosque.sources.tables.COMPACT_AFTER", 2)
    take_in(0, a="un", b="un")
    collection.build_index(WORDS_ONLY)
    take_in(1, a="deux")
    n_writes = collection.n_writes()
    take_in(1, a="deux")
    assert collection.n_writes() == n_writes

    take_in(2, a="trois")
    assert get_indexed_word_frequencies(collection) == {"un": 1, "trois": 1}
    files = [
        file
        for file in collection.index().all_postings().inputFiles()
        if "/postings/" in file
    ]
    assert rows(collection.spark.read.parquet(*files), "term") == [("trois",), ("un",)]

    take_in(0, force=True, a="quatre")
    assert get_indexed_word_frequencies(collection) == {"quatre": 1}
