"""Queries that run each operator on a full warehouse table, with signature ``(spark, data_dir) -> DataFrame``.

Results are intended for auditing: one narrow row per document, with counts and hashes in place of the text.
"""

from __future__ import annotations

from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from kiosque.llm.decontamination import flag_contaminated
from kiosque.llm.html_extraction import extract_main_text
from kiosque.llm.language_id import fit_language_model, identify_language
from kiosque.llm.mixing import mix_sources, word_count
from kiosque.llm.quality_classifier import (
    QualityModel,
    fit_quality_model,
    score_quality,
)
from kiosque.llm.quality_rules import judge_quality
from kiosque.llm.sharding import assign_shards
from kiosque.llm.simhash import near_copy_groups
from kiosque.llm.substring_dedup import remove_repeated_passages
from kiosque.llm.suffix_dedup import remove_repeated_bytes
from kiosque.operators.sizing import repartition_if_small
from kiosque.sources.warehouse import read_table

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 24


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of each document. A third of the ids are held out from training for evaluation."""
    documents = read_corpus(spark, data_dir)
    scored = score_quality(documents, fit_warehouse_quality_model(documents, data_dir))
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(3, 1).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words are sampled from each document for a weighted source mix the size of the corpus."""
    word_counts = read_corpus(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    return (
        mix_sources(word_counts, rotating_weights, size=col("size"))
        .report()
        .drop("source")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated 200-byte substrings."""
    deduplicated = remove_repeated_bytes(
        read_corpus(spark, data_dir).select("doc_id", "text"), 200
    )
    n_removed = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return deduplicated.select(
        "doc_id",
        (length("kept_bytes") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing 50-word passages that occur in an earlier document."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir).select("doc_id", "text"), 50
    )
    normalized_text = trim(regexp_replace("kept_text", r"\s{2,}|[\x09-\x0D]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(
        read_corpus(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_copy_groups(
        read_corpus(spark, data_dir).select("doc_id", "text"), 4, radius=4
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark, with the number of matched items and the extent of the overlap."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules for its language and source."""
    evaluated = judge_quality(
        read_corpus(spark, data_dir).select("doc_id", "text", "lang", "source")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )


def ring_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, stored size and checksum.

    The ``law`` column records the balancing strategy: equal row counts. Assignment depends on shard loads as
    well as the key, so ``grown_shard``, the assignment after adding one shard, cannot be derived from the key
    alone and is null.
    """
    content = coalesce("text", lit("")).cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(records, N_SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document. A quarter of the ids are held out from training for evaluation."""
    documents = read_corpus(spark, data_dir).select("doc_id", "text", "lang")
    predictions = identify_language(
        documents, fit_language_model(documents.filter(~_is_held_out(4, 2)))
    )
    return predictions.select(
        "doc_id", _is_held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected"
    )


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a text table. A small single-file table is repartitioned so that it uses all cores instead of one."""
    table = read_table(spark, data_dir, table_name)
    return repartition_if_small(table) if len(table.inputFiles()) == 1 else table


def fit_warehouse_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model on the warehouse's ``labels`` table, excluding the held-out fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_model(documents, labels.filter(~_is_held_out(3, 1)))


def rotating_weights(sources: list[str | None]) -> list[int]:
    """Assign ``SOURCE_WEIGHTS`` to the sorted sources in round-robin order."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns a row to ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
