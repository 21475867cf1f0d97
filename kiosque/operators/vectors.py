"""Count vectorization: sparse word counts over a fitted vocabulary, for use as model features."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lit,
    sort_array,
    struct,
)

from kiosque.functions.columns import evaluate_once
from kiosque.functions.text import count_terms, concat_fields, words
from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import number_rows
from kiosque.schemas import TEXT_FIELDS
from kiosque.sources.scratch import materialize

# Single-character tokens are excluded from count vectors and co-occurrences.
MIN_TOKEN_LENGTH = 2


class CountMatrix(NamedTuple):
    """``vocabulary`` has ``word``, ``df`` and ``word_index``; ``counts`` has the ``tf`` per document and word."""

    vocabulary: DataFrame
    counts: DataFrame


def word_counts(
    documents: DataFrame, keep_columns: Sequence[str], terms: Column
) -> DataFrame:
    """Return one row per document and ``word`` in the ``terms`` array, with its count ``tf``. Requires no shuffle."""
    term_counts = documents.select(
        *keep_columns, evaluate_once(entries=count_terms(terms))
    )
    return term_counts.select(*keep_columns, inline("entries").alias("word", "tf"))


def build_count_matrix(
    documents: DataFrame, id_column: str, terms: Column
) -> CountMatrix:
    """Fit a vocabulary, indexed from 0 in code-point order, and count its words in each document.

    The vocabulary stays distributed as a DataFrame, so it has no size limit.
    """
    counts = materialize(word_counts(documents, [id_column], terms))
    frequencies = materialize(counts.groupBy("word").agg(count("*").alias("df")))
    vocabulary = materialize(number_rows(frequencies, ["word"], name="word_index"))
    indexed = skew_join(counts, vocabulary, ["word"], frequency="df")
    return CountMatrix(
        vocabulary,
        indexed.select(id_column, "word", "word_index", col("tf").cast("long")),
    )


def vectorize(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a sparse vector (size, ascending word indices, counts) per article, and the fitted vocabulary."""
    texts = materialize(
        articles.select("article_id", concat_fields(*TEXT_FIELDS).alias("text"))
    )
    matrix = build_count_matrix(texts, "article_id", words("text", MIN_TOKEN_LENGTH))
    cell = struct(
        col("word_index").cast("int").alias("index"),
        col("tf").cast("int").alias("count"),
    )
    sparse_rows = matrix.counts.groupBy("article_id").agg(
        sort_array(collect_list(cell)).alias("cells")
    )
    vectors = texts.join(sparse_rows, "article_id", "left").select(
        "article_id",
        lit(matrix.vocabulary.count()).cast("int").alias("vocabulary_size"),
        coalesce("cells.index", array()).alias("word_indices"),
        coalesce("cells.count", array()).alias("word_counts"),
    )
    return vectors, matrix.vocabulary
