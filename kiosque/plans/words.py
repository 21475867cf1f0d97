"""Plans that build and query the word co-occurrence graph of the analysis corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from kiosque.functions.analysis import word_analyzer
from kiosque.functions.text import words
from kiosque.operators.cooccurrence import (
    Cooccurrence,
    seed_weights,
    top_seed_neighbours,
)
from kiosque.operators.corpus import corpus_texts
from kiosque.operators.graph import connected_components, with_group_size
from kiosque.operators.vectors import MIN_TOKEN_LENGTH
from kiosque.sources.scratch import output_folder
from kiosque.sources.warehouse import (
    read_stop_words,
    read_table,
    read_text_table,
    write_table,
)


def word_cooccurrence_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the word co-occurrence matrix.

    The ``pairs`` table holds each co-occurring pair's weight and its association strength in both directions.
    The ``words`` table holds each word's diagonal weight.
    """
    output = output_folder(spark, output)
    graph = Cooccurrence(_texts(spark, data_dir), words("full_text", MIN_TOKEN_LENGTH))
    write_table(graph.terms.withColumnRenamed("term", "word"), f"{output}/words")
    pairs = graph.matrix().withColumnsRenamed({"term_a": "word_a", "term_b": "word_b"})
    return write_table(pairs.drop("n_texts"), f"{output}/pairs")


def associated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 associated words for each query term in the saved searches."""
    requests = read_table(spark, data_dir, "search_requests")
    seeds = requests.select(
        explode(words("query_text", MIN_TOKEN_LENGTH)).alias("term")
    ).distinct()
    terms = words("full_text", MIN_TOKEN_LENGTH)
    return top_seed_neighbours(
        seed_weights(_texts(spark, data_dir), "record_id", terms, seeds)
    )


def word_association_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 20 strongest associations for each word, excluding stop words."""
    top_associations = _build_content_word_cooccurrence(spark, data_dir).strongest()
    edges = top_associations.select(
        col("term").alias("word"),
        "neighbour",
        col("rank").alias("word_rank"),
        "strength",
    )
    return write_table(edges, f"{output_folder(spark, output)}/edges")


def word_clusters(spark: SparkSession, data_dir: str, min_df: int = 5) -> DataFrame:
    """Cluster words with strong mutual associations, such as the parts of a name, using connected components."""
    edges = (
        _build_content_word_cooccurrence(spark, data_dir)
        .mutual_links(min_df)
        .toDF("src", "dst")
    )
    return with_group_size(
        connected_components(edges).toDF("word", "cluster_word"),
        "cluster_word",
        "cluster_size",
    )


def approx_word_associations(
    spark: SparkSession, data_dir: str, min_df: int = 5
) -> DataFrame:
    """Estimate the strong edges of the word graph without building the full co-occurrence matrix."""
    return (
        _build_content_word_cooccurrence(spark, data_dir)
        .estimate_strong(min_df)
        .toDF("word", "neighbour", "estimated_strength")
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus_texts(read_text_table(spark, data_dir, "landed_articles"))


def _build_content_word_cooccurrence(
    spark: SparkSession, data_dir: str
) -> Cooccurrence:
    analyzer = word_analyzer(read_stop_words(spark, data_dir), MIN_TOKEN_LENGTH)
    return Cooccurrence(_texts(spark, data_dir), analyzer(col("full_text")))
