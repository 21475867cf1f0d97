"""Text classification model that predicts an article's headline category."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, col, collect_set, count, lit

from kiosque.functions.analysis import ALL_TEXT
from kiosque.operators.directory import CATEGORIES

# Words are hashed into this many features, so the model's size does not grow with the vocabulary.
NUM_FEATURES = 1 << 17


def train_classifier(labelled: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes classifier on articles with a known ``category``. Return None if there are none."""
    labelled = labelled.filter(col("category").isin(*CATEGORIES))
    categories = sorted(labelled.agg(collect_set("category")).first()[0])
    if not categories:
        return None
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(modelType="complement"),
        IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=categories
        ),
    ]
    label = array_position(lit(categories), col("category")) - 1
    return Pipeline(stages=stages).fit(
        labelled.select(ALL_TEXT.document_terms().alias("words"), label.alias("label"))
    )


def classify(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """Add a ``predicted_category`` column based only on each article's text."""
    predictions = model.transform(
        articles.withColumn("words", ALL_TEXT.document_terms())
    )
    return predictions.select(*articles.columns, "predicted_category")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of articles that have a known category and the accuracy on them."""
    is_correct = (col("category") == col("predicted_category")).cast("double")
    labelled = predictions.filter(col("category").isin(*CATEGORIES))
    return labelled.agg(
        count("*").alias("n_labelled"), avg(is_correct).alias("accuracy")
    )
