"""Plans that build postings, terms and vocabularies for full-text search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kiosque.functions.analysis import WORD_FIELDS, field_source_column, french_fields
from kiosque.functions.french import light_stem
from kiosque.jobs.text_collections import (
    CollectionSpec,
    TextCollection,
    read_json_lines,
)
from kiosque.operators.similarity import document_keywords
from kiosque.operators.stored_index import StoredIndex
from kiosque.operators.text_index import ScanIndex, postings
from kiosque.schemas import TEXT_FIELDS
from kiosque.sources.paths import StoragePath
from kiosque.sources.published import PublishedFolder
from kiosque.sources.scratch import output_folder
from kiosque.sources.warehouse import (
    read_stop_words,
    read_table,
    read_text_table,
    write_table,
)


def build_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an inverted index of each text field for word and phrase searches, and return its postings."""
    articles = read_table(spark, data_dir, "indexed_articles")
    stored_postings = (
        StoredIndex(output_folder(spark, output), articles, fields=WORD_FIELDS)
        .build()
        .all_postings()
    )
    word = col("term").alias("word")
    return stored_postings.select(
        "article_id", field_source_column(), word, "tf", "positions", "field_length"
    )


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency, total term frequency and IDF of each word in the catch-all text field."""
    vocabulary = ScanIndex(
        read_text_table(spark, data_dir, "indexed_articles")
    ).vocabulary
    return vocabulary.select(col("term").alias("word"), "df", "total_tf", "idf")


def french_terms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the French terms of each text field, removing stop words and stemming plural and feminine forms."""
    fields = french_fields(TEXT_FIELDS, read_stop_words(spark, data_dir))
    terms = postings(
        read_text_table(spark, data_dir, "indexed_articles"), ["article_id"], fields
    )
    return write_table(
        terms.select("article_id", "field_name", "term", "tf"),
        f"{output_folder(spark, output)}/terms",
    )


def french_light_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's French light stem and frequencies, excluding stop words."""
    vocabulary = term_statistics(spark, data_dir).filter(
        ~col("word").isin(read_stop_words(spark, data_dir))
    )
    return vocabulary.select(
        "word", light_stem(col("word")).alias("stem"), "df", "total_tf"
    )


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's top 12 keywords by TF-IDF, as used in similarity search."""
    keywords = document_keywords(
        ScanIndex(read_text_table(spark, data_dir, "indexed_articles"))
    )
    return keywords.select(
        "article_id",
        col("term").alias("word"),
        col("rank").alias("word_rank"),
        "weight",
    )


def index_text_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the multilingual documents as JSON Lines, index the export by language and return term statistics."""
    output = output_folder(spark, output)
    documents = read_table(spark, data_dir, "documents")
    export = PublishedFolder(StoragePath(spark, output) / "lines", documents.schema)
    export.replace(documents)
    collection = TextCollection(spark, output)
    collection.store(
        read_json_lines(spark, str(export.path), export.schema, "doc_id"),
        _documents_spec(spark, data_dir),
    )
    return collection.term_statistics()


def search_text_collection(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Index the multilingual documents and return the top ten hits per language for each benchmark passage."""
    collection = TextCollection(spark, output_folder(spark, output))
    collection.store(
        read_table(spark, data_dir, "documents"), _documents_spec(spark, data_dir)
    )
    passages = (
        read_table(spark, data_dir, "benchmark")
        .select("item_id", "text")
        .toDF("request_id", "query_text")
    )
    return collection.search(passages).withColumnRenamed("request_id", "item_id")


def _documents_spec(spark: SparkSession, data_dir: str) -> CollectionSpec:
    return CollectionSpec(
        "doc_id",
        ["text"],
        language_field="lang",
        stop_words=read_stop_words(spark, data_dir),
    )
