"""Search result pages: filtered, sorted and paginated hits with total counts and the outlet facet."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, least, lit, try_divide, when

from kiosque.functions.analysis import Field, french_fields
from kiosque.functions.scoring import quantize_score
from kiosque.functions.times import display_date
from kiosque.operators.facets import (
    FACETED_COLUMNS,
    add_filter_flags,
    multi_select_source_facet,
    source_counts,
)
from kiosque.operators.joins import skew_join
from kiosque.operators.matching import match_empty_queries
from kiosque.operators.ranking import TRIMMED_RANKS, number_rows, top_k
from kiosque.operators.search import (
    HITS_RETURNED,
    best_field_scores,
    term_hits,
    with_stored_fields,
)
from kiosque.operators.text_index import TextIndex
from kiosque.schemas import TEXT_FIELDS
from kiosque.sources.scratch import materialize

PAGE_BOOSTS = {"title": 4.0}


def page_fields(stop_words: Iterable[str]) -> list[Field]:
    """Return the index fields required to serve search pages."""
    return french_fields(TEXT_FIELDS, stop_words)


class SearchPages:
    """Results for a DataFrame of page requests. ``hits``, ``totals`` and ``facets`` share a single search.

    Each request has a query, filters, ``sort_by``, ``page_from`` and ``page_size``. When null, the last three
    default to relevance, offset 0 and ten hits. A request without a query matches every article with score 0.
    """

    def __init__(self, index: TextIndex, requests: DataFrame):
        self._index = index
        self._requests = requests
        term_matches = add_filter_flags(
            term_hits(index, requests, FACETED_COLUMNS), requests
        ).filter("in_dates")
        scored = materialize(best_field_scores(term_matches, index, PAGE_BOOSTS))
        unscored = add_filter_flags(
            match_empty_queries(index, requests, FACETED_COLUMNS), requests
        ).filter("in_dates")
        self._matches = scored.unionByName(unscored.withColumn("score", lit(0.0)))
        self._counts = materialize(source_counts(self._matches))

    @cached_property
    def totals(self) -> DataFrame:
        """One row per request with ``total`` and ``total_pages``, even if its page is empty."""
        counts = (
            self._counts.filter("in_sources")
            .groupBy("request_id")
            .agg(F.sum("n_articles").alias("total"))
        )
        pages = (
            self._requests.select("request_id", "sort_by", "page_from", "page_size")
            .join(counts, "request_id", "left")
            .fillna(
                {
                    "sort_by": "relevance",
                    "page_from": 0,
                    "page_size": HITS_RETURNED,
                    "total": 0,
                }
            )
        )
        pagination_cols = {
            "page_number": floor(try_divide("page_from", "page_size")),
            "total_pages": ceil(try_divide("total", "page_size")),
        }
        return materialize(pages.withColumns(pagination_cols))

    @cached_property
    def hits(self) -> DataFrame:
        """The articles on each page, with ``hit_rank``, ``score``, ``display_date`` and the totals."""
        last_rank = least(col("page_from").cast("long") + col("page_size"), "total")
        pages = self.totals.withColumn("last_rank", last_rank).filter(
            col("page_from") < col("last_rank")
        )
        candidates = skew_join(
            self._matches.filter("in_sources"), pages, ["request_id"]
        )
        ranked = self._rank(candidates, pages.agg(F.max("last_rank")).first()[0] or 0)
        page_hits = ranked.filter(
            col("hit_rank").between(col("page_from") + 1, col("last_rank"))
        ).select(
            "request_id",
            self._index.id_column,
            col("hit_rank").cast("long"),
            "score",
            "total",
            "total_pages",
        )
        articles = with_stored_fields(
            materialize(page_hits), self._index, self._index.documents.columns
        )
        return articles.withColumn("display_date", display_date("published_at"))

    @cached_property
    def facets(self) -> DataFrame:
        """The outlet facet of each request."""
        return multi_select_source_facet(self._counts, self._requests)

    def _rank(self, candidates: DataFrame, max_rank: int) -> DataFrame:
        """Rank enough candidates to cover the requested pages. Only deep pagination requests need a full sort."""
        sort_by_date = col("sort_by") == "published_at"
        order_by = [
            when(sort_by_date, col("published_at")).desc_nulls_last(),
            when(~sort_by_date, quantize_score("score")).desc(),
            self._index.id_column,
        ]
        is_deep = col("last_rank") > TRIMMED_RANKS
        ranked = top_k(
            candidates.filter(~is_deep),
            ["request_id"],
            order_by,
            min(max_rank, TRIMMED_RANKS),
            "hit_rank",
        )
        if max_rank <= TRIMMED_RANKS:
            return ranked
        return ranked.unionByName(
            number_rows(
                candidates.filter(is_deep), order_by, ["request_id"], "hit_rank", 1
            )
        )
