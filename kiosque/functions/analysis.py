"""Analyzers that convert text to search terms, and field definitions that map columns to analyzers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    lit,
    substring_index,
    transform,
)

from kiosque.functions.french import strip_inflection
from kiosque.functions.text import concat_fields, words
from kiosque.schemas import KEYWORD_FIELDS, TEXT_FIELDS

Analyzer = Callable[[Column], Column]
Stemmer = Callable[[Column], Column]


def word_analyzer(
    stop_words: Iterable[str] = (), min_length: int = 1, stemmer: Stemmer | None = None
) -> Analyzer:
    """Build an analyzer that tokenizes, drops stop words and words under ``min_length``, then optionally stems."""
    stop_list = sorted(set(stop_words))

    def analyze(text: Column) -> Column:
        terms = words(text, min_length)
        if stop_list:
            terms = F.filter(terms, lambda word: ~word.isin(stop_list))
        return transform(terms, stemmer) if stemmer else terms

    return analyze


def french_analyzer(stop_words: Iterable[str]) -> Analyzer:
    """Build a French analyzer. Tokens split at apostrophes, so ``stop_words`` should include elided articles."""
    return word_analyzer(stop_words, stemmer=strip_inflection)


def whole_value(text: Column) -> Column:
    """Analyze a keyword field by emitting the unchanged value as a single term."""
    return array_compact(array(text))


@dataclass(frozen=True)
class Field:
    """A searchable field backed by one column or several concatenated columns.

    With ``split_by``, each value of that column is indexed as a separate field with its own statistics.
    """

    name: str
    analyzer: Analyzer = words
    columns: tuple[str, ...] | None = None
    split_by: str | None = None

    def label(self) -> Column:
        """Return the ``field_name`` under which a row's terms are indexed."""
        name = lit(self.name)
        return (concat_ws("/", name, self.split_by) if self.split_by else name).alias(
            "field_name"
        )

    def document_terms(self) -> Column:
        """Return the field's terms for a document row, preserving order and duplicates."""
        return self.analyzer(
            col(self.name) if self.columns is None else concat_fields(*self.columns)
        )

    def query_terms(self, query_text: Column) -> Column:
        """Return the distinct query terms produced by this field's analyzer."""
        return array_distinct(self.analyzer(query_text))

    def stemmed(self, stemmer: Stemmer) -> Field:
        """Return a copy of this field that applies ``stemmer`` to every term."""
        return replace(
            self, analyzer=lambda text: transform(self.analyzer(text), stemmer)
        )


# Catch-all text field for an article, with no stemming or stop word removal.
ALL_TEXT = Field("all_text", columns=TEXT_FIELDS)

# Plain tokens of each text column, used for phrase matching.
WORD_FIELDS = tuple(Field(f"{name}.words", columns=(name,)) for name in TEXT_FIELDS)


def french_fields(
    column_names: Iterable[str], stop_words: Iterable[str]
) -> list[Field]:
    """Build a field with the French analyzer for each column."""
    analyzer = french_analyzer(stop_words)
    return [Field(name, analyzer) for name in column_names]


def field_source_column() -> Column:
    """Extract the source column name from the ``field_name`` of one of the ``WORD_FIELDS``."""
    return substring_index("field_name", ".", 1).alias("field_name")


@dataclass(frozen=True)
class ArticleAnalysis:
    """The searchable article fields (all by default) and the analysis settings for title, description and content.

    These three fields have ``stop_words`` and plural and feminine suffixes removed. With ``light_stems``, the
    suffixes are kept and full light stemming is applied at search time instead.
    """

    stop_words: Sequence[str] = ()
    light_stems: bool = False
    field_names: Sequence[str] = ()

    def fields(self) -> dict[str, Field]:
        text_analyzer = (
            word_analyzer(self.stop_words)
            if self.light_stems
            else french_analyzer(self.stop_words)
        )
        all_fields = [
            ALL_TEXT,
            *WORD_FIELDS,
            *(Field(name, text_analyzer) for name in TEXT_FIELDS),
            *(Field(name, whole_value) for name in KEYWORD_FIELDS),
        ]
        return {
            field.name: field
            for field in all_fields
            if not self.field_names or field.name in self.field_names
        }
