"""Build training shards from raw documents: quality filtering, deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the warehouse with ``labels`` and ``benchmark``.
Every stage preserves the input columns, except that the last adds ``shard`` and ``slot``, overwriting existing
columns with those names. Texts are not truncated, and an empty input produces an empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kiosque.llm.decontamination import drop_contaminated
from kiosque.llm.mixing import mix_sources
from kiosque.llm.quality_classifier import filter_by_quality_score
from kiosque.llm.queries import N_SHARDS, rotating_weights, fit_warehouse_quality_model
from kiosque.llm.sharding import assign_shards
from kiosque.llm.simhash import drop_near_duplicates
from kiosque.sources.scratch import materialized, release
from kiosque.sources.warehouse import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the warehouse's labels.

    Predictions depend only on the text, so duplicate rows get the same result, as do null and empty texts.
    If no document is labelled, all rows are kept.
    """
    return filter_by_quality_score(docs, fit_warehouse_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash of four-word shingles, Hamming distance up to 4).

    The row with the lowest ``doc_id`` (nulls last) is kept exactly once, even if it is duplicated. Texts with no
    words form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that overlap the warehouse's benchmark.

    Each row is checked on its own text, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the source weights, preserving the total word count.

    Null is treated as a separate source, duplicate rows count individually, and texts with no words are dropped.
    """
    return mix_sources(docs, rotating_weights).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, distributing rows evenly across shards.

    Rows with a null or duplicate id also get their own slot.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the warehouse's ``documents``, materializing each stage's output to shared storage."""
    source_docs = docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialized(stage)(spark, docs, sf_dir)
        if previous_docs is not source_docs:
            release(previous_docs)
    return docs
