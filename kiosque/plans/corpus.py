"""Plans that build the text corpus, corpus statistics and modelling datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, explode_outer

from kiosque.functions.analysis import ALL_TEXT
from kiosque.functions.identity import concat_key_parts
from kiosque.functions.text import words
from kiosque.functions.times import truncate_to_day, truncate_to_week
from kiosque.jobs.exports import export_texts
from kiosque.operators import corpus, sketches
from kiosque.operators.matching import filter_by_any_term
from kiosque.operators.text_index import field_terms
from kiosque.operators.vectors import MIN_TOKEN_LENGTH, build_count_matrix, vectorize
from kiosque.sources.scratch import materialize, output_folder
from kiosque.sources.warehouse import (
    read_stop_words,
    read_table,
    read_text_table,
    write_table,
)


def build_text_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one text per record in the daily files, with a sequence number ordered by publish time."""
    sequenced = corpus.with_publish_sequence(_texts(spark, data_dir))
    columns = ["record_id", "seq_no", "published_at", "source_name", "full_text"]
    return write_table(
        sequenced.select(*columns), f"{output_folder(spark, output)}/corpus"
    )


def clean_article_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily record's text, omitting the content field when it duplicates the description."""
    return corpus.cleaned_texts(read_table(spark, data_dir, "landed_articles"))


def articles_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus texts by publish date."""
    return corpus.count_articles(
        _texts(spark, data_dir), truncate_to_day("published_at").alias("publish_date")
    )


def articles_per_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus texts by outlet."""
    return corpus.count_articles(_texts(spark, data_dir), "source_name")


def text_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of corpus text lengths with ten equal-width bins."""
    return corpus.length_histogram(_texts(spark, data_dir))


def term_count_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus vocabulary and the sparse document-term count matrix."""
    output = output_folder(spark, output)
    texts = corpus.corpus_texts(read_text_table(spark, data_dir, "landed_articles"))
    matrix = build_count_matrix(
        texts, "record_id", words("full_text", MIN_TOKEN_LENGTH)
    )
    write_table(matrix.vocabulary, f"{output}/vocabulary")
    return write_table(matrix.counts, f"{output}/counts")


def dataset_count_vectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: str = "machine robot",
) -> DataFrame:
    """Write sparse word-count vectors and the vocabulary for articles matching any query term."""
    output = output_folder(spark, output)
    vectors, vocabulary = vectorize(
        filter_by_any_term(read_text_table(spark, data_dir, "indexed_articles"), query)
    )
    write_table(vocabulary, f"{output}/vocabulary")
    return write_table(vectors, f"{output}/vectors")


def dataset_text_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    query: str = "vaccin hôpital école",
) -> DataFrame:
    """Export the stored text of articles matching any query term, for downstream NLP tools."""
    matches = filter_by_any_term(
        read_text_table(spark, data_dir, "indexed_articles"), query
    )
    return export_texts(materialize(matches), f"{output_folder(spark, output)}/texts")


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 100 most frequent non-stop words, with a count error of at most 0.01% of total occurrences."""
    articles = read_text_table(spark, data_dir, "indexed_articles")
    occurrences = field_terms(articles, [], [ALL_TEXT]).select(
        "field_name", explode("terms").alias("word")
    )
    content_words = occurrences.filter(
        ~col("word").isin(read_stop_words(spark, data_dir))
    )
    top_words = sketches.approx_frequent_values(
        content_words, "field_name", "word", k=100, error=1e-4
    )
    return top_words.select("word", col("estimate").alias("estimated_count"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct article, URL and author counts per landing day and overall."""
    columns = {
        "approx_articles": concat_key_parts("title", "source.name"),
        "approx_urls": "url",
        "approx_authors": "author",
    }
    return sketches.distinct_counts(
        read_table(spark, data_dir, "landed_articles"), "landing_day", columns
    )


def approx_vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly and cumulative distinct word counts."""
    dated_articles = read_text_table(spark, data_dir, "indexed_articles").dropna(
        subset=["published_at"]
    )
    occurrences = dated_articles.select(
        truncate_to_week("published_at").alias("week_start"),
        explode_outer(ALL_TEXT.document_terms()).alias("word"),
    )
    growth = sketches.distinct_growth(occurrences, "week_start", "word")
    return growth.toDF("week_start", "approx_words", "approx_words_so_far")


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 text lengths for each outlet."""
    texts = _texts(spark, data_dir).dropna(subset=["source_name"])
    length = F.length("full_text").cast("long")
    summary = sketches.approx_quantiles(
        texts, "source_name", length, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return summary.withColumnRenamed("count", "n_texts")


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.corpus_texts(read_table(spark, data_dir, "landed_articles"))
