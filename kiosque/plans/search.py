"""Plans that run the saved search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kiosque.functions.analysis import ALL_TEXT, Field, word_analyzer
from kiosque.functions.french import light_stem
from kiosque.operators import facets
from kiosque.operators.corpus import corpus_texts
from kiosque.operators.matching import (
    count_hits,
    match_all_terms,
    match_any_term,
    match_phrase,
    single_request,
)
from kiosque.operators.pages import PAGE_BOOSTS, SearchPages, page_fields
from kiosque.operators.search import (
    as_datasets,
    best_hits,
    nearest,
    score_hits,
    with_stored_fields,
)
from kiosque.operators.stored_index import StoredIndex
from kiosque.operators.text_index import ScanIndex, StemmedIndex
from kiosque.operators.typos import TypoSearch
from kiosque.schemas import KEYWORD_FIELDS, TEXT_FIELDS
from kiosque.sources.scratch import output_folder
from kiosque.sources.warehouse import (
    read_stop_words,
    read_table,
    read_text_table,
    write_table,
)


def search_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return all articles matching each saved query, scored and numbered newest first.

    Writes the hit count per query to the ``sizes`` table.
    """
    articles, requests = _read_articles_and_requests(spark, data_dir)
    index = ScanIndex(articles)
    datasets = as_datasets(
        score_hits(index, requests), index, date_field="published_at"
    )
    write_table(count_hits(datasets, requests), f"{output_folder(spark, output)}/sizes")
    return datasets.select(
        "request_id", "article_id", "seq_no", "published_at", "score"
    )


def hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits for each saved query without scoring or fetching them."""
    articles, requests = _read_articles_and_requests(spark, data_dir)
    return count_hits(match_any_term(ScanIndex(articles), requests), requests)


def multi_field_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per query, matching on source name, title or description."""
    articles, requests = _read_articles_and_requests(spark, data_dir)
    return nearest(
        ScanIndex(
            articles, fields=facets.faceted_fields(read_stop_words(spark, data_dir))
        ),
        requests,
    )


def light_stem_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 articles per query, using light French stemming to match across accents and derived forms."""
    articles, requests = _read_articles_and_requests(spark, data_dir)
    analyzer = word_analyzer(read_stop_words(spark, data_dir))
    index = StemmedIndex(
        ScanIndex(articles, fields=[Field(name, analyzer) for name in TEXT_FIELDS]),
        light_stem,
    )
    return best_hits(score_hits(index, requests, PAGE_BOOSTS), "article_id")


def search_page(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the requested results page for each French search, with the title boosted and filters applied.

    Writes the ``totals`` and ``facets`` tables for every page, including empty pages.
    """
    output = output_folder(spark, output)
    articles, requests = _read_articles_and_requests(spark, data_dir)
    pages = SearchPages(
        ScanIndex(articles, fields=page_fields(read_stop_words(spark, data_dir))),
        requests,
    )
    write_table(pages.totals, f"{output}/totals")
    write_table(pages.facets, f"{output}/facets")
    display_columns = [
        "hit_rank",
        "score",
        "title",
        "source_name",
        "display_date",
        "total",
        "total_pages",
    ]
    return pages.hits.select("request_id", "article_id", *display_columns)


def search_page_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search page's multi-select source facet, where selecting a source does not hide the others."""
    articles, requests = _read_articles_and_requests(spark, data_dir)
    index = ScanIndex(articles, fields=page_fields(read_stop_words(spark, data_dir)))
    return facets.multi_select_source_facet(
        facets.source_counts(facets.find_flagged_matches(index, requests)), requests
    )


def faceted_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search's matches by source and by week, flagging the selected facet values."""
    articles, requests = _read_articles_and_requests(spark, data_dir)
    index = ScanIndex(
        articles, fields=facets.faceted_fields(read_stop_words(spark, data_dir))
    )
    return facets.source_and_week_facets(
        facets.find_flagged_matches(index, requests), requests
    )


def keyword_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent values of each keyword field and the count of articles with other values."""
    return facets.keyword_facets(
        read_table(spark, data_dir, "indexed_articles"), KEYWORD_FIELDS
    )


def weekly_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per source and week, filling missing weeks with zero."""
    articles = read_table(spark, data_dir, "indexed_articles")
    return facets.weekly_histogram(
        articles.dropna(subset=["source_name"]), ["source_name"]
    )


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the article fields that contain each query as an exact phrase."""
    articles, requests = _read_articles_and_requests(spark, data_dir)
    return match_phrase(articles, ["article_id"], requests, TEXT_FIELDS)


def typo_tolerant_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 fuzzy matches per search, ranked by recency and then by match quality."""
    ranked = _build_typo_search(spark, data_dir).ranked()
    ranking_columns = ["published_at", "typos", "proximity", "best_field", "n_exact"]
    return ranked.select("request_id", "article_id", "hit_rank", *ranking_columns)


def typo_search_source_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all hits of each typo-tolerant search by source."""
    return _build_typo_search(spark, data_dir).by_source()


def feed_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed items containing all terms of each query, flagging those whose title alone matches."""
    items, requests = _read_items_and_requests(spark, data_dir)
    return _with_title_flag(
        match_all_terms(
            ScanIndex(items, "item_id", [ALL_TEXT, Field("title")]), requests
        )
    )


def feed_phrase_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed items containing each query as an exact phrase, flagging title matches."""
    items, requests = _read_items_and_requests(spark, data_dir)
    return _with_title_flag(match_phrase(items, ["item_id"], requests, TEXT_FIELDS))


def nearest_texts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: str = "machine",
) -> DataFrame:
    """Build a stored index of the analysis corpus and return the 10 texts most relevant to ``query``."""
    texts = corpus_texts(read_text_table(spark, data_dir, "landed_articles"))
    index = StoredIndex(
        f"{output_folder(spark, output)}/index",
        texts,
        "record_id",
        [Field("full_text")],
    ).build()
    hits = nearest(index, single_request(spark, query_text=query))
    return with_stored_fields(hits, index, ["full_text"]).drop("request_id")


def nearest_documents_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most relevant long documents for each benchmark passage."""
    passages = (
        read_table(spark, data_dir, "benchmark")
        .select("item_id", "text")
        .toDF("request_id", "query_text")
    )
    index = ScanIndex(
        read_text_table(spark, data_dir, "documents"), "doc_id", [Field("text")]
    )
    return nearest(index, passages).withColumnRenamed("request_id", "item_id")


def _build_typo_search(spark: SparkSession, data_dir: str) -> TypoSearch:
    articles, requests = _read_articles_and_requests(spark, data_dir)
    return TypoSearch(ScanIndex(articles), requests)


def _with_title_flag(matches: DataFrame) -> DataFrame:
    return matches.groupBy("request_id", "item_id").agg(
        F.max(col("field_name") == "title").alias("in_title")
    )


def _read_items_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_text_table(spark, data_dir, "feed_articles"), read_table(
        spark, data_dir, "search_requests"
    )


def _read_articles_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_text_table(spark, data_dir, "indexed_articles"), read_table(
        spark, data_dir, "search_requests"
    )
