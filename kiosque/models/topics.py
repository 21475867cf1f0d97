"""Topic modelling: cluster articles with spherical k-means over TF-IDF vectors."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    sort_array,
)

from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import top_k
from kiosque.operators.vectors import word_counts
from kiosque.sources.scratch import materialize

# Words are hashed into this many features, so the model's size does not grow with the vocabulary.
NUM_FEATURES = 1 << 15


def build_bags_of_words(
    articles: DataFrame, terms: Column, min_df: int = 5
) -> DataFrame:
    """Return each article's sorted ``words`` with a document frequency of at least ``min_df``, keeping duplicates."""
    counts = materialize(word_counts(articles, ["article_id"], terms))
    vocabulary = counts.groupBy("word").count().filter(col("count") >= min_df)
    bag = sort_array(flatten(collect_list(array_repeat("word", col("tf")))))
    frequent_terms = skew_join(
        counts, vocabulary, ["word"], "left_semi", frequency="count"
    )
    return materialize(frequent_terms.groupBy("article_id").agg(bag.alias("words")))


def train_topic_model(
    bags: DataFrame, n_topics: int = 20, iterations: int = 12, seed: int = 0
) -> PipelineModel | None:
    """Fit a model that assigns each bag of words its main ``topic``. Return None if the input is empty.

    Bags are deduplicated first so that a heavily duplicated story does not dominate the clusters.
    """
    distinct_bags = materialize(bags.select("words").distinct())
    if distinct_bags.isEmpty():
        return None
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_FEATURES
    )
    # Add an empty bag to keep every IDF weight positive; cosine distance is undefined for a zero vector.
    padded_bags = distinct_bags.union(bags.sparkSession.range(1).select(array()))
    idf_model = IDF(inputCol="counts", outputCol="features").fit(
        hashing_tf.transform(padded_bags)
    )
    kmeans = KMeans(
        k=n_topics,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=iterations,
        seed=seed,
        predictionCol="topic",
    )
    return PipelineModel(
        [
            hashing_tf,
            idf_model,
            kmeans.fit(idf_model.transform(hashing_tf.transform(distinct_bags))),
        ]
    )


def top_topic_words(assignments: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` words per ``topic``, favouring words common in its articles and rare in other topics."""
    topic_words = assignments.select(
        "topic", explode(array_distinct("words")).alias("word")
    )
    counts = topic_words.groupBy("topic", "word").agg(count("*").alias("n_articles"))
    # Each window partition has at most one row per topic.
    topic_share = col("n_articles") / F.sum("n_articles").over(
        Window.partitionBy("word")
    )
    weighted = counts.withColumn("weight", col("n_articles") * topic_share)
    return top_k(weighted, ["topic"], [desc("weight"), "word"], k, "word_rank")
