"""Plans that train models on the articles. Each plan saves its model and predicts with the reloaded copy."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit

from kiosque.functions.analysis import Analyzer, word_analyzer
from kiosque.functions.text import concat_fields
from kiosque.functions.times import utc_literal
from kiosque.models import categories, tagger, topics
from kiosque.models.storage import save_and_reload
from kiosque.models.word_vectors import nearest_words, train_word_vectors
from kiosque.operators.corpus import corpus_texts
from kiosque.operators.directory import CATEGORIES
from kiosque.operators.feed import deduplicate_items
from kiosque.operators.tagging import nest_facts
from kiosque.operators.vectors import MIN_TOKEN_LENGTH
from kiosque.schemas import TEXT_FIELDS
from kiosque.sources.scratch import materialize, output_folder
from kiosque.sources.warehouse import (
    read_stop_words,
    read_table,
    read_text_table,
    write_table,
)

logger = logging.getLogger(__name__)


def learn_entity_tagger(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: dt.datetime = dt.datetime(2024, 3, 11),
) -> DataFrame:
    """Train an entity tagger on labelled documents published before ``train_before`` and tag the rest.

    Writes the held-out F1 score to the ``report`` table.
    """
    output = output_folder(spark, output)
    documents = read_table(spark, data_dir, "entity_docs")
    is_before_cutoff = col("published_at") < utc_literal(train_before)
    train_df, test_df = _train_test_split(
        documents, is_before_cutoff & col("facts").isNotNull()
    )
    mentions = materialize(_train_and_tag(train_df, test_df, "doc_id", "body", output))
    write_table(nest_facts(test_df, "doc_id", mentions), f"{output}/documents")
    _write_evaluation_report(tagger.evaluate_spans(mentions, test_df), output)
    return mentions


def learnt_article_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train an entity tagger on the labelled documents and return the mentions it predicts for each article.

    Also writes every article with its mentions nested in ``facts``.
    Spans are code point offsets into the title, description and content joined by newlines.
    """
    output = output_folder(spark, output)
    articles = read_table(spark, data_dir, "indexed_articles")
    texts = articles.select("article_id", concat_fields(*TEXT_FIELDS).alias("text"))
    mentions = _train_and_tag(
        read_table(spark, data_dir, "entity_docs"), texts, "article_id", "text", output
    )
    tagged = write_table(
        nest_facts(articles, "article_id", mentions), f"{output}/articles"
    )
    return tagged.select("article_id", inline("facts"))


def learn_article_category(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: dt.datetime = dt.datetime(2024, 4, 3),
) -> DataFrame:
    """Train a category classifier on labelled feed items seen before ``train_before`` and classify the rest.

    Writes the held-out accuracy to the ``report`` table.
    """
    output = output_folder(spark, output)
    feed = read_table(spark, data_dir, "feed_articles").select(
        "item_id", "seen_at", "category", *TEXT_FIELDS
    )
    items = materialize(deduplicate_items(feed))
    is_before_cutoff = col("seen_at") < utc_literal(train_before)
    train_df, test_df = _train_test_split(
        items, is_before_cutoff & col("category").isin(*CATEGORIES)
    )
    model = categories.train_classifier(train_df)
    if model is None:
        return items.limit(0).select(
            "item_id", col("category").alias("predicted_category")
        )
    classified = categories.classify(save_and_reload(model, f"{output}/model"), test_df)
    predictions = write_table(
        classified.select("item_id", "category", "predicted_category"),
        f"{output}/predictions",
    )
    _write_evaluation_report(categories.accuracy(predictions), output)
    return predictions.drop("category")


def learn_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a 20-topic model and assign each article its dominant topic.

    Writes each topic's top words to the ``topic_words`` table.
    """
    output = output_folder(spark, output)
    terms = _build_content_analyzer(spark, data_dir)(concat_fields(*TEXT_FIELDS))
    bags_of_words = topics.build_bags_of_words(
        read_text_table(spark, data_dir, "indexed_articles"), terms
    )
    model = topics.train_topic_model(bags_of_words)
    if model is None:
        return bags_of_words.select("article_id", lit(0).alias("topic"))
    model = save_and_reload(model, f"{output}/model")
    assignments = materialize(
        model.transform(bags_of_words).select("article_id", "words", "topic")
    )
    write_table(topics.top_topic_words(assignments), f"{output}/topic_words")
    return assignments.drop("words")


def learn_word_neighbours(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train word vectors on the corpus, write them, and return each word's 20 nearest neighbours."""
    texts = corpus_texts(read_text_table(spark, data_dir, "landed_articles"))
    vectors = train_word_vectors(
        texts, _build_content_analyzer(spark, data_dir)(col("full_text"))
    )
    return nearest_words(
        write_table(vectors, f"{output_folder(spark, output)}/vectors")
    )


def _build_content_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    return word_analyzer(read_stop_words(spark, data_dir), MIN_TOKEN_LENGTH)


def _train_test_split(
    df: DataFrame, is_training: Column
) -> tuple[DataFrame, DataFrame]:
    return df.filter(is_training), df.filter(~is_training.eqNullSafe(True))


def _train_and_tag(
    train_df: DataFrame,
    documents: DataFrame,
    id_column: str,
    text_column: str,
    output: str,
) -> DataFrame:
    model = tagger.train_tagger(train_df)
    if model is None:
        return documents.limit(0).select(
            id_column, inline(array().cast(f"array<struct<{tagger.MENTION_SCHEMA}>>"))
        )
    return tagger.tag_texts(
        save_and_reload(model, f"{output}/model"), documents, id_column, text_column
    )


def _write_evaluation_report(metrics: DataFrame, output: str) -> None:
    logger.info(
        "held-out quality: %s",
        write_table(metrics, f"{output}/report").first().asDict(),
    )
