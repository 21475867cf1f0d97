"""Postings, term statistics and the index implementations used for search.

``ScanIndex`` suits a one-off batch of queries: it scans the documents and keeps only the query
terms. ``MaterializedIndex`` suits a job that runs several searches. ``StoredIndex``, in its own
module, is persistent and supports incremental updates.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from kiosque.functions.analysis import ALL_TEXT, Field, Stemmer
from kiosque.functions.columns import evaluate_once
from kiosque.functions.scoring import idf, term_score
from kiosque.functions.text import count_terms, locate_terms
from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize

TERM_KEY = ["field_name", "term"]

# Up to this many query terms are also pushed down as a filter before the join.
MAX_PUSHED_TERMS = 1000


def field_terms(
    documents: DataFrame, keep_columns: Sequence[str], fields: Sequence[Field]
) -> DataFrame:
    """Return one row per document and field, with ``keep_columns``, ``field_name`` and the ``terms`` array."""
    field_structs = (
        struct(f.label(), f.document_terms().alias("terms")) for f in fields
    )
    return documents.select(*keep_columns, inline(array(*field_structs)))


def postings(
    documents: DataFrame,
    keep_columns: Sequence[str],
    fields: Sequence[Field],
    positions: bool = False,
) -> DataFrame:
    """Return one row per document, field and term, with ``tf`` and ``field_length``. Requires no shuffle.

    ``is_first`` flags one posting per non-empty field of a document, so that fields can be counted
    without a distinct count.
    """
    return _build_postings(
        documents, keep_columns, fields, locate_terms if positions else count_terms
    )


def field_statistics(postings_df: DataFrame) -> DataFrame:
    """Compute the number of non-empty documents and their mean term count for each field."""
    return (
        postings_df.filter("is_first")
        .groupBy("field_name")
        .agg(count("*").alias("n_documents"), avg("field_length").alias("mean_length"))
    )


def term_totals(postings_df: DataFrame) -> DataFrame:
    """Compute each term's ``df`` and ``total_tf``. Within a field, ``n_first`` sums to the document count."""
    return postings_df.groupBy(*TERM_KEY).agg(
        count("*").alias("df"),
        F.sum("tf").alias("total_tf"),
        count_if("is_first").alias("n_first"),
    )


def term_statistics(postings_df: DataFrame) -> DataFrame:
    """Compute each term's document frequency, total count and IDF in one pass over the postings."""
    totals = materialize(term_totals(postings_df))
    return with_idf(
        totals, totals.groupBy("field_name").agg(F.sum("n_first").alias("n_documents"))
    )


def with_idf(terms: DataFrame, field_stats: DataFrame) -> DataFrame:
    """Return each term's ``df``, ``total_tf`` and ``idf``, given the ``n_documents`` of each field."""
    joined = terms.join(field_stats, "field_name")
    return joined.select(
        *TERM_KEY, "df", "total_tf", idf("df", "n_documents").alias("idf")
    )


def collect_terms_for_pushdown(
    terms: DataFrame, *extra_columns: Column
) -> list[Row] | None:
    """Collect each ``term`` with ``extra_columns``, or return None if there are too many to push down as a filter."""
    rows = terms.select("term", *extra_columns).take(MAX_PUSHED_TERMS + 1)
    return sorted(rows) if len(rows) <= MAX_PUSHED_TERMS else None


class TermLookupResult(NamedTuple):
    """The postings and ``df`` of the requested terms, and the ``field_statistics`` of all documents."""

    postings: DataFrame
    frequencies: DataFrame
    fields: DataFrame

    @classmethod
    def counted(cls, postings_df: DataFrame, fields: DataFrame) -> TermLookupResult:
        return cls(
            postings_df,
            postings_df.groupBy(*TERM_KEY).agg(count("*").alias("df")),
            fields,
        )


class TextIndex(ABC):
    """Base class for a full-text index over selected fields of documents with a unique ``id_column``.

    ``terms`` arguments have ``field_name`` and ``term`` columns. ``keep_columns`` lists the document
    columns to return along with the id.
    """

    def __init__(
        self,
        documents: DataFrame,
        id_column: str = "article_id",
        fields: Sequence[Field] = (ALL_TEXT,),
    ):
        self.documents = documents
        self.id_column = id_column
        self.fields = list(fields)

    @property
    @abstractmethod
    def vocabulary(self) -> DataFrame:
        """The ``term_statistics`` of all documents."""

    @abstractmethod
    def look_up(
        self, terms: DataFrame, keep_columns: Sequence[str] = ()
    ) -> TermLookupResult:
        """Return the postings and statistics for ``terms``, which must be distinct."""

    def frequencies(self) -> DataFrame:
        """Return every term with its document frequency ``df``."""
        return self.vocabulary.select(*TERM_KEY, "df")

    def holders(self, terms: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Join each row of ``terms`` to the documents that contain its term."""
        matches = self.look_up(
            terms.select(*TERM_KEY).distinct(), keep_columns
        ).postings
        return skew_join(
            matches.select(self.id_column, *keep_columns, *TERM_KEY), terms, TERM_KEY
        )

    def term_scores(
        self, terms: DataFrame, keep_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the BM25 ``score`` of each of ``terms`` in each document that contains it."""
        lookup = self.look_up(terms.select(*TERM_KEY).distinct(), keep_columns)
        score = term_score(
            idf("df", "n_documents"), "tf", "field_length", "mean_length"
        )
        joined = skew_join(
            lookup.postings,
            lookup.frequencies.join(lookup.fields, "field_name"),
            TERM_KEY,
            frequency="df",
        )
        return joined.select(
            self.id_column, *keep_columns, *TERM_KEY, score.alias("score")
        )

    def document_terms(self, selected_docs: DataFrame) -> DataFrame:
        """Join each row of ``selected_docs``, by document id, to that document's terms and their ``tf``."""
        postings_df = postings(
            self.documents.join(selected_docs, self.id_column),
            selected_docs.columns,
            self.fields,
        )
        return postings_df.select(*selected_docs.columns, *TERM_KEY, "tf")

    def _with_columns(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        return (
            df.join(
                self.documents.select(self.id_column, *keep_columns), self.id_column
            )
            if keep_columns
            else df
        )


class ScanIndex(TextIndex):
    """An index that stores nothing and scans the documents once for each batch of terms."""

    @cached_property
    def vocabulary(self) -> DataFrame:
        return term_statistics(postings(self.documents, [], self.fields))

    def frequencies(self) -> DataFrame:
        return self._held_terms([]).groupBy(*TERM_KEY).agg(count("*").alias("df"))

    def holders(self, terms: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
        return skew_join(
            self._held_terms([self.id_column, *keep_columns]), terms, TERM_KEY
        )

    def look_up(
        self, terms: DataFrame, keep_columns: Sequence[str] = ()
    ) -> TermLookupResult:
        pushdown_terms = collect_terms_for_pushdown(terms)

        def count_query_terms(tokens: Column) -> Column:
            if pushdown_terms is not None:
                # Always keep a field's first term, so that every field has a posting that records its length.
                tokens = F.filter(
                    tokens,
                    lambda term, i: (i == 0)
                    | term.isin([row.term for row in pushdown_terms]),
                )
            return count_terms(tokens)

        candidates = _build_postings(
            self.documents,
            [self.id_column, *keep_columns],
            self.fields,
            count_query_terms,
        )
        flagged = skew_join(
            candidates, terms.withColumn("wanted", lit(True)), TERM_KEY, "left"
        )
        is_match = col("wanted").isNotNull()
        masked_columns = {
            name: when(is_match, col(name))
            for name in (self.id_column, *keep_columns, "term", "tf")
        }
        filtered = materialize(
            flagged.filter(is_match | col("is_first")).withColumns(masked_columns)
        )
        return TermLookupResult.counted(
            filtered.filter(is_match), field_statistics(filtered)
        )

    def _held_terms(self, keep_columns: Sequence[str]) -> DataFrame:
        term = explode(array_distinct("terms")).alias("term")
        return field_terms(self.documents, keep_columns, self.fields).select(
            *keep_columns, "field_name", term
        )


class MaterializedIndex(TextIndex):
    """An index that analyses the documents once and materializes their postings as an intermediate result."""

    @cached_property
    def vocabulary(self) -> DataFrame:
        return with_idf(self._totals, self._field_sizes)

    def look_up(
        self, terms: DataFrame, keep_columns: Sequence[str] = ()
    ) -> TermLookupResult:
        frequencies = materialize(
            self._totals.join(terms, TERM_KEY, "left_semi").select(*TERM_KEY, "df")
        )
        matches = skew_join(
            self._postings, frequencies, TERM_KEY, "left_semi", frequency="df"
        )
        return TermLookupResult(
            self._with_columns(matches, keep_columns), frequencies, self._field_sizes
        )

    def document_terms(self, selected_docs: DataFrame) -> DataFrame:
        return self._postings.join(selected_docs, self.id_column).select(
            *selected_docs.columns, *TERM_KEY, "tf"
        )

    @cached_property
    def _postings(self) -> DataFrame:
        return materialize(postings(self.documents, [self.id_column], self.fields))

    @cached_property
    def _totals(self) -> DataFrame:
        return materialize(term_totals(self._postings))

    @cached_property
    def _field_sizes(self) -> DataFrame:
        n_documents = F.sum("n_first")
        field_aggs = [
            n_documents.alias("n_documents"),
            (F.sum("total_tf") / n_documents).alias("mean_length"),
        ]
        return materialize(self._totals.groupBy("field_name").agg(*field_aggs))


class StemmedIndex(TextIndex):
    """A view over a word index that stems the terms of ``field_names``, or of all fields by default.

    The ``stemmer`` runs once per distinct word rather than per occurrence, so an expensive one is acceptable.
    """

    def __init__(
        self, words: TextIndex, stemmer: Stemmer, field_names: Collection[str] = ()
    ):
        field_names = list(field_names) or [field.name for field in words.fields]
        fields = [
            field.stemmed(stemmer) if field.name in field_names else field
            for field in words.fields
        ]
        super().__init__(words.documents, words.id_column, fields)
        self._words = words
        vocab = (
            words.frequencies()
            .groupBy("term")
            .agg(collect_list(struct("field_name", "df")).alias("uses"))
        )
        stemmed = vocab.select("*", evaluate_once(stem=stemmer(col("term")))).select(
            "term", "stem", inline("uses")
        )
        stem = when(col("field_name").isin(field_names), col("stem")).otherwise(
            col("term")
        )
        self._stems = materialize(stemmed.withColumn("stem", stem))

    @cached_property
    def vocabulary(self) -> DataFrame:
        word_postings = postings(self.documents, [self.id_column], self._words.fields)
        return term_statistics(self._by_stem(word_postings, self._stems))

    def look_up(
        self, terms: DataFrame, keep_columns: Sequence[str] = ()
    ) -> TermLookupResult:
        forms = materialize(
            self._stems.join(
                terms.withColumnRenamed("term", "stem"), ["field_name", "stem"]
            )
        )
        lookup = self._words.look_up(forms.select(*TERM_KEY), keep_columns)
        return TermLookupResult.counted(
            materialize(self._by_stem(lookup.postings, forms, keep_columns)),
            lookup.fields,
        )

    def _by_stem(
        self, postings_df: DataFrame, stems: DataFrame, keep_columns: Sequence[str] = ()
    ) -> DataFrame:
        return (
            skew_join(postings_df, stems, TERM_KEY, frequency="df")
            .groupBy(
                self.id_column,
                *keep_columns,
                "field_name",
                col("stem").alias("term"),
                "field_length",
            )
            .agg(F.sum("tf").alias("tf"), F.max("is_first").alias("is_first"))
        )


def _build_postings(
    documents: DataFrame,
    keep_columns: Sequence[str],
    fields: Sequence[Field],
    count_fn: Callable[[Column], Column],
) -> DataFrame:
    term_counts = field_terms(documents, keep_columns, fields).select(
        *keep_columns,
        "field_name",
        evaluate_once(field_length=size("terms"), entries=count_fn(col("terms"))),
    )
    entries = term_counts.select(
        *keep_columns,
        "field_name",
        "field_length",
        posexplode("entries").alias("no", "entry"),
    )
    return entries.select(
        *keep_columns,
        "field_name",
        "entry.*",
        "field_length",
        (col("no") == 0).alias("is_first"),
    )
