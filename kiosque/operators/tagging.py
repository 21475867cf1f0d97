"""Entity tagging with a gazetteer, a lookup table with ``phrase`` and ``fact`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    try_divide,
)

from kiosque.operators.entities import ENTITY_KEY, explode_mentions
from kiosque.operators.joins import skew_join
from kiosque.operators.matching import normalize_phrase, find_phrases


def tag_with_gazetteer(
    documents: DataFrame,
    id_column: str,
    columns: Sequence[str],
    gazetteer: DataFrame,
    nested: bool = False,
) -> DataFrame:
    """Count each gazetteer entry's mentions in each document; ``str_val`` is the normalized, lowercase phrase.

    A mention fully contained in a longer one is counted only if ``nested`` is true.
    """
    entries = (
        gazetteer.select("fact", normalize_phrase("phrase").alias("phrase"))
        .dropna()
        .distinct()
    )
    matches = find_phrases(documents, [id_column], columns, entries)
    if not nested:
        end = col("position") + col("n_words")
        window = Window.partitionBy(id_column, "field_name").orderBy(
            "position", desc("n_words")
        )
        max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
        matches = (
            matches.repartition(id_column)
            .withColumn("reach", max_end)
            .filter(coalesce("reach", lit(0)) < end)
        )
    return (
        skew_join(matches, entries, ["phrase"])
        .groupBy(id_column, "fact", col("phrase").alias("str_val"))
        .agg(count("*").alias("n_mentions"))
    )


def nest_facts(documents: DataFrame, id_column: str, facts: DataFrame) -> DataFrame:
    """Collect each document's fact rows into a ``facts`` array column, which is empty if it has none."""
    fact_struct = struct(*(name for name in facts.columns if name != id_column))
    nested = facts.groupBy(id_column).agg(
        sort_array(collect_list(fact_struct)).alias("facts")
    )
    return (
        documents.drop("facts")
        .join(nested, id_column, "left")
        .withColumn("facts", coalesce("facts", array()))
    )


def compute_precision_recall_f1(
    predicted: DataFrame, labels: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 of the distinct ``predicted`` rows against the distinct ``labels``."""
    rows = predicted.withColumn("is_tag", lit(False)).unionByName(
        labels.withColumn("is_tag", lit(True))
    )
    flags = rows.groupBy(*predicted.columns).agg(
        (~F.min("is_tag")).alias("predicted"), F.max("is_tag").alias("tagged")
    )
    counts = flags.groupBy(*group_by).agg(
        count_if("predicted").alias("n_predicted"),
        count_if("tagged").alias("n_tagged"),
        count_if(col("predicted") & col("tagged")).alias("n_both"),
    )
    return counts.withColumns(
        {
            "precision_rate": try_divide("n_both", "n_predicted"),
            "recall_rate": try_divide("n_both", "n_tagged"),
            "f1": try_divide(2 * col("n_both"), col("n_predicted") + col("n_tagged")),
        }
    )


def evaluate_gazetteer(documents: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Evaluate the gazetteer matches in ``body`` against the documents' tags, per entity type."""
    tagged_documents = documents.dropna(subset=["facts"])
    predicted = tag_with_gazetteer(
        tagged_documents, "doc_id", ["body"], gazetteer, nested=True
    )
    labels = explode_mentions(tagged_documents, "doc_id").select(
        "doc_id", "fact", normalize_phrase("str_val").alias("str_val")
    )
    return compute_precision_recall_f1(
        predicted.select("doc_id", *ENTITY_KEY), labels.dropna(), ["fact"]
    )
