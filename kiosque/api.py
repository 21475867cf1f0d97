"""Single-request article search API for notebooks and applications."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row

from kiosque.functions.analysis import ALL_TEXT, WORD_FIELDS, ArticleAnalysis
from kiosque.functions.french import light_stem
from kiosque.operators import facets
from kiosque.operators.matching import match_phrase, match_stored_phrase, single_request
from kiosque.operators.pages import SearchPages
from kiosque.operators.search import HITS_RETURNED, as_datasets, score_hits
from kiosque.operators.similarity import MAX_KEYWORDS, MIN_DOC_FREQ, more_like_this
from kiosque.operators.stored_index import StoredIndex
from kiosque.operators.text_index import ScanIndex, StemmedIndex, TextIndex
from kiosque.operators.typos import TypoSearch
from kiosque.operators.vectors import vectorize
from kiosque.schemas import SIMILAR_REQUEST, TEXT_FIELDS
from kiosque.sources.stores import Collection


class Dataset:
    """All hits for one request. ``len`` counts them; iterating fetches them in order, one partition at a time."""

    def __init__(
        self,
        hits: DataFrame,
        index: TextIndex,
        date_field: str | None,
        stored_fields: Sequence[str],
    ):
        self._hits = hits
        self._index = index
        self._date_field = date_field
        self._stored_fields = stored_fields

    @cached_property
    def rows(self) -> DataFrame:
        """The hits with ``score``, ``seq_no`` and the stored fields."""
        return as_datasets(
            self._hits, self._index, self._date_field, self._stored_fields
        ).drop("request_id")

    def count_vectors(self) -> tuple[DataFrame, DataFrame]:
        """Return sparse word-count vectors for the hits, and the vocabulary mapping words to indices."""
        return vectorize(
            self._index.documents.join(self._hits, "article_id", "left_semi")
        )

    def __len__(self) -> int:
        return self._hits.count()

    def __iter__(self) -> Iterator[Row]:
        return self.rows.orderBy("seq_no").toLocalIterator()


class ArticleSearch:
    """Search interface for a stored collection, or for any DataFrame of articles with the same columns.

    Title, description and content are analysed as French, ``all_text`` as plain words and the keyword
    fields as exact values. With ``light_stems``, French words also match across accents and derived forms.

    Each request reads the current state of a collection. If the collection has an index, all searches use it, with
    the analysis settings it was built with. Otherwise the articles are scanned, unless ``index_path`` is given.
    """

    def __init__(
        self,
        articles: DataFrame | Collection,
        stop_words: Iterable[str] = (),
        index_path: str | None = None,
        light_stems: bool = False,
    ):
        self._source = articles
        self._index_path = index_path
        self._follows_index = isinstance(articles, Collection) and articles.has_index()
        self._analysis = (
            articles.analysis()
            if self._follows_index
            else ArticleAnalysis(list(stop_words), light_stems)
        )
        self._fields = self._analysis.fields()

    def build_index(self, path: str) -> ArticleSearch:
        """Index a snapshot of the articles and return an ``ArticleSearch`` over that snapshot and its index.

        For an index that stays in sync with a collection, see ``Collection.build_index``.
        """
        articles = self._articles
        StoredIndex(path, articles, fields=list(self._fields.values())).build()
        return ArticleSearch(
            articles, self._analysis.stop_words, path, self._analysis.light_stems
        )

    def dataset(
        self,
        query: str,
        match_fields: Sequence[str] | Mapping[str, float] = (ALL_TEXT.name,),
        date_field: str | None = None,
        stored_fields: Sequence[str] = (),
    ) -> Dataset:
        """Return articles containing a query term in any of ``match_fields``, which may map names to boosts.

        Results are sorted by relevance, or newest first by ``date_field`` if it is given.
        """
        index = self._index(match_fields)
        boosts = match_fields if isinstance(match_fields, Mapping) else None
        return Dataset(
            score_hits(index, self._request(query), boosts),
            index,
            date_field,
            stored_fields,
        )

    def similar(
        self,
        like_ids: Sequence[str] = (),
        like_text: str | None = None,
        *,
        unlike_ids: Sequence[str] = (),
        unlike_text: str | None = None,
        exclude_ids: Sequence[str] = (),
        min_term_freq: int = 1,
        max_query_terms: int = MAX_KEYWORDS,
        min_doc_freq: int = MIN_DOC_FREQ,
        min_word_length: int = 0,
        max_word_length: int = 0,
        skip_words: Sequence[str] = (),
        match_fields: Sequence[str] = (ALL_TEXT.name,),
        date_field: str | None = None,
        stored_fields: Sequence[str] = (),
    ) -> Dataset:
        """Return articles similar to the example articles or text. See ``more_like_this`` for the settings."""
        index = self._index(match_fields)
        request = single_request(
            self._articles.sparkSession,
            SIMILAR_REQUEST,
            like_ids=list(like_ids),
            like_text=like_text,
            unlike_ids=list(unlike_ids),
            unlike_text=unlike_text,
            exclude_ids=list(exclude_ids),
            min_term_freq=min_term_freq,
            max_query_terms=max_query_terms,
            min_doc_freq=min_doc_freq,
            min_word_length=min_word_length,
            max_word_length=max_word_length,
            skip_words=list(skip_words),
        )
        return Dataset(more_like_this(index, request), index, date_field, stored_fields)

    def page(
        self,
        query: str | None = None,
        sources: Sequence[str] = (),
        date_min: dt.datetime | None = None,
        date_max: dt.datetime | None = None,
        sort_by: str = "relevance",
        page_from: int = 0,
        page_size: int = HITS_RETURNED,
    ) -> SearchPages:
        """Return one results page, sorted by ``relevance`` or ``published_at``. Omit the query to browse articles."""
        filters = {"sources": list(sources), "date_min": date_min, "date_max": date_max}
        request = self._request(
            query, sort_by=sort_by, page_from=page_from, page_size=page_size, **filters
        )
        return SearchPages(self._index(TEXT_FIELDS), request)

    def facets(
        self,
        query: str | None = None,
        sources: Sequence[str] = (),
        date_min: dt.datetime | None = None,
        date_max: dt.datetime | None = None,
    ) -> DataFrame:
        """Return facet counts by outlet and by week for matches in outlet name, title or description."""
        request = self._request(
            query, sources=list(sources), date_min=date_min, date_max=date_max
        )
        matches = facets.find_flagged_matches(
            self._index(facets.FACETED_FIELDS), request
        )
        return facets.source_and_week_facets(matches, request).drop("request_id")

    def phrase(self, query: str) -> DataFrame:
        """Return the article fields that contain the query as a phrase."""
        index = self._index([field.name for field in WORD_FIELDS])
        request = self._request(query)
        if isinstance(index, StoredIndex):
            return match_stored_phrase(index, request).drop("request_id")
        return match_phrase(index.documents, ["article_id"], request, TEXT_FIELDS).drop(
            "request_id"
        )

    def despite_typos(self, query: str) -> TypoSearch:
        """Search for articles with an exact or fuzzy match for every query word."""
        return TypoSearch(self._index([ALL_TEXT.name]), self._request(query))

    @property
    def _articles(self) -> DataFrame:
        return (
            self._source.articles()
            if isinstance(self._source, Collection)
            else self._source
        )

    def _request(self, query: str | None, **settings: object) -> DataFrame:
        return single_request(self._articles.sparkSession, query_text=query, **settings)

    def _index(self, field_names: Iterable[str]) -> TextIndex:
        unknown_fields = sorted(set(field_names) - set(self._fields))
        if unknown_fields:
            raise ValueError(
                f"cannot search {unknown_fields}; the fields are {sorted(self._fields)}"
            )
        fields = [self._fields[name] for name in field_names]
        if self._follows_index:
            index = self._source.index(list(field_names))
        elif self._index_path:
            index = StoredIndex(self._index_path, self._articles, fields=fields)
        else:
            index = ScanIndex(self._articles, fields=fields)
        stem_fields = set(field_names) & set(TEXT_FIELDS)
        return (
            StemmedIndex(index, light_stem, stem_fields)
            if self._analysis.light_stems and stem_fields
            else index
        )
