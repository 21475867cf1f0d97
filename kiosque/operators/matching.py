"""Unranked matching of words and phrases.

``requests`` always have a unique ``request_id`` and a ``query_text``. A query without terms matches
nothing. ``keep_cols`` names the document columns to return. Index searches return them in addition to
the document ID; elsewhere they must uniquely identify a document.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_join,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    inline,
    lit,
    nullif,
    posexplode,
    size,
    split,
    struct,
    transform,
)
from pyspark.sql.types import StructType

from kiosque.functions.analysis import ALL_TEXT, Field, field_source_column
from kiosque.functions.columns import ColumnOrName, evaluate_once
from kiosque.functions.text import concat_fields, words
from kiosque.functions.times import utc_literal
from kiosque.operators.joins import skew_join
from kiosque.operators.stored_index import StoredIndex
from kiosque.operators.text_index import TERM_KEY, TextIndex, field_terms
from kiosque.schemas import SEARCH_REQUEST


def single_request(
    spark: SparkSession, schema: StructType = SEARCH_REQUEST, **settings: object
) -> DataFrame:
    """Create a single-row request DataFrame. Columns of ``schema`` missing from ``settings`` are null."""
    values = {"request_id": 0, **settings}
    unknown = sorted(set(values) - set(schema.names))
    if unknown:
        raise ValueError(f"unknown request settings: {unknown}")

    def to_literal(value: object) -> Column:
        return utc_literal(value) if isinstance(value, dt.datetime) else lit(value)

    columns = (
        to_literal(values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    )
    return spark.range(1, numPartitions=1).select(*columns)


def query_terms(requests: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per request, field and distinct term, with the field's query term count in ``n_terms``."""
    analysed = (
        struct(field.label(), field.query_terms(col("query_text")).alias("terms"))
        for field in fields
    )
    return requests.select("request_id", inline(array(*analysed))).select(
        "request_id",
        "field_name",
        size("terms").alias("n_terms"),
        explode("terms").alias("term"),
    )


def filter_by_any_term(
    documents: DataFrame, query: str, field: Field = ALL_TEXT
) -> DataFrame:
    """Keep the documents that contain any term of ``query``, without a shuffle."""
    has_term = arrays_overlap(field.document_terms(), field.query_terms(lit(query)))
    return (
        documents.select("*", evaluate_once(_holds=has_term))
        .filter("_holds")
        .drop("_holds")
    )


def match_any_term(
    index: TextIndex, requests: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per request and document that share a term in any field."""
    term_matches = index.holders(query_terms(requests, index.fields), keep_cols)
    return term_matches.select("request_id", index.id_column, *keep_cols).distinct()


def match_all_terms(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return one row per request, document and ``field_name`` containing all query terms. Duplicates count once."""
    return (
        index.holders(query_terms(requests, index.fields))
        .groupBy("request_id", index.id_column, "field_name", "n_terms")
        .agg(size(collect_set("term")).alias("n_found"))
        .filter(col("n_found") == col("n_terms"))
        .drop("n_found", "n_terms")
    )


def match_empty_queries(
    index: TextIndex, requests: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Return every document for each request with a null or empty query, without reading any text.

    Only count the result or take its top rows, so that the cross product is never shuffled or materialized.
    """
    empty_requests = requests.filter(~has_query()).select(
        "request_id", lit(True).alias("_all")
    )
    documents = index.documents.select(
        index.id_column, *keep_cols, lit(True).alias("_all")
    )
    return skew_join(documents, empty_requests, ["_all"]).drop("_all")


def has_query() -> Column:
    return coalesce("query_text", lit("")) != ""


def contains_all_words(columns: Sequence[str], query: str) -> Column:
    """Check whether the combined text ``columns`` contain every word of ``query``."""
    query_words = words(lit(query))
    return (size(query_words) > 0) & (
        size(array_except(query_words, words(concat_fields(*columns)))) == 0
    )


def contains_phrase(columns: Sequence[str], query: str) -> Column:
    """Check whether any of the text ``columns`` contains the words of ``query`` consecutively."""

    def pad_phrase(text: ColumnOrName) -> Column:
        return concat(lit(" "), normalize_phrase(text), lit(" "))

    return coalesce(
        concat_ws("|", *map(pad_phrase, columns)).contains(pad_phrase(lit(query))),
        lit(False),
    )


def count_hits(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Count the ``hits`` per request, returning 0 for requests with none."""
    counts = hits.groupBy("request_id").agg(count("*").alias("n_hits"))
    return (
        requests.select("request_id")
        .join(counts, "request_id", "left")
        .fillna({"n_hits": 0})
    )


def normalize_phrase(text: ColumnOrName) -> Column:
    """Return the words of ``text`` joined by single spaces, or null if it has none."""
    return nullif(array_join(words(text), " "), lit(""))


def find_phrases(
    documents: DataFrame,
    keep_cols: Sequence[str],
    columns: Sequence[str],
    phrases: DataFrame,
) -> DataFrame:
    """Find every occurrence of each ``phrase`` (see ``normalize_phrase``) within any of the text ``columns``.

    Returns ``keep_cols``, ``field_name``, the word ``position``, ``n_words`` and ``phrase``.
    Each token is first joined to the phrases' distinct (first word, length) pairs to generate candidate
    n-grams, so the cost does not depend on how many phrases start with the same word.
    """
    phrases = phrases.select("phrase").dropna()
    phrase_words = split("phrase", " ")
    first_words = phrases.select(
        phrase_words[0].alias("word"), size(phrase_words).alias("n_words")
    ).distinct()
    max_words = phrases.agg(F.max(size(phrase_words))).first()[0] or 0

    tokenized = field_terms(documents, keep_cols, [Field(column) for column in columns])
    tokens = tokenized.select("*", posexplode("terms").alias("position", "word"))
    with_lookahead = tokens.withColumn(
        "terms", F.slice("terms", col("position") + 1, max_words)
    )
    candidates = (
        skew_join(with_lookahead, first_words, ["word"])
        .filter(size("terms") >= col("n_words"))
        .withColumn("phrase", array_join(F.slice("terms", 1, col("n_words")), " "))
        .select(*keep_cols, "field_name", "position", "n_words", "phrase")
    )
    return skew_join(candidates, phrases.distinct(), ["phrase"], "left_semi")


def match_phrase(
    documents: DataFrame,
    keep_cols: Sequence[str],
    requests: DataFrame,
    columns: Sequence[str],
) -> DataFrame:
    """Return the occurrence count and first position of each query phrase, per document and text column."""
    phrases = requests.select(
        "request_id", normalize_phrase("query_text").alias("phrase")
    )
    matches = (
        find_phrases(documents, keep_cols, columns, phrases)
        .groupBy("phrase", *keep_cols, "field_name")
        .agg(
            count("*").cast("int").alias("n_occurrences"),
            F.min("position").alias("first_position"),
        )
    )
    return skew_join(matches, phrases, ["phrase"]).select(
        "request_id", *keep_cols, "field_name", "n_occurrences", "first_position"
    )


def match_stored_phrase(index: StoredIndex, requests: DataFrame) -> DataFrame:
    """Return the same matches as ``match_phrase``, using a stored positional index of ``WORD_FIELDS``."""
    query_words = words("query_text")
    field_names = lit([field.name for field in index.fields])
    terms = requests.select(
        "request_id",
        size(query_words).alias("n_words"),
        posexplode(query_words).alias("word_no", "term"),
    ).withColumn("field_name", explode(field_names))
    postings = skew_join(
        index.look_up(terms.select(*TERM_KEY).distinct()).postings, terms, TERM_KEY
    )

    # Subtract each word's offset in the phrase to get candidate start positions, then intersect them.
    key_cols = ["request_id", index.id_column, "field_name"]
    starts = collect_list(
        transform("positions", lambda position: position - col("word_no"))
    )
    candidates = (
        postings.groupBy(*key_cols, "n_words")
        .agg(starts.alias("possible"))
        .filter("size(possible) = n_words")
    )
    matches = candidates.withColumn(
        "starts", aggregate("possible", col("possible")[0], array_intersect)
    )
    return matches.filter(size("starts") > 0).select(
        "request_id",
        index.id_column,
        field_source_column(),
        size("starts").alias("n_occurrences"),
        array_min("starts").alias("first_position"),
    )
