"""Plans that ingest landed files into the search collection and export articles."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from kiosque.functions.analysis import ALL_TEXT, WORD_FIELDS
from kiosque.functions.times import epoch_millis
from kiosque.jobs.exports import HostedIndex, export_tasks
from kiosque.jobs.ingest import (
    IngestResult,
    crawl_and_ingest,
    ingest,
    read_records,
    backfill_missing_days,
    validate_and_route_lines,
)
from kiosque.operators.audits import compare_keys
from kiosque.operators.curation import CURATED_COLUMNS, curate, load_lines, load_records
from kiosque.operators.matching import match_stored_phrase
from kiosque.operators.search import score_hits, with_stored_fields
from kiosque.operators.stories import link_stories
from kiosque.plans._archives import open_collection, restore_landing
from kiosque.schemas import FOLDER_COLUMNS, RECORD_COLUMNS
from kiosque.sources.landing import LandingZone
from kiosque.sources.scratch import output_folder
from kiosque.sources.stores import Collection, Quarantine
from kiosque.sources.tables import Table, replace_table
from kiosque.sources.warehouse import read_table, read_text_table


def read_landed_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: dt.date | None = None,
    hour: int | None = None,
) -> DataFrame:
    """Read records from the landed files, optionally filtered by day or hour. Malformed lines are quarantined."""
    output = output_folder(spark, output)
    lines = restore_landing(spark, data_dir, output).read_lines(
        None if day is None else [day], hour
    )
    records = read_records(lines, Quarantine(spark, f"{output}/quarantine"))
    source_columns = [
        col("source.id").alias("source_id"),
        col("source.name").alias("source_name"),
    ]
    return records.select(
        *FOLDER_COLUMNS, *source_columns, *RECORD_COLUMNS.values()
    ).drop("source")


def strict_schema_check(
    spark: SparkSession, data_dir: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Validate landed lines against the collection schema and return the rejected lines with their reasons."""
    rejected = validate_and_route_lines(
        read_text_table(spark, data_dir, "landed_lines"),
        output_folder(spark, output),
        strict,
    )
    return rejected.select("line_id", *FOLDER_COLUMNS, "reason", "unknown_fields")


def load_articles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write curated articles, flattened and deduplicated to the latest landed record per title and outlet."""
    output = output_folder(spark, output)
    batch = load_records(read_table(spark, data_dir, "landed_articles"))
    Quarantine(spark, f"{output}/quarantine").upsert(batch.rejected)
    return replace_table(batch.articles.select(*CURATED_COLUMNS), f"{output}/articles")


def index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the landed records into the collection and return the outcome for each article."""
    output = output_folder(spark, output)
    result = _ingest_archive(
        spark, data_dir, output, open_collection(spark, data_dir, output)
    )
    return replace(
        result, before=read_table(spark, data_dir, "indexed_articles")
    ).outcomes()


def index_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None, force: bool = True
) -> DataFrame:
    """Rebuild the collection from the landed files with strict schema validation, overwriting existing data."""
    output = output_folder(spark, output)
    batch = load_lines(restore_landing(spark, data_dir, output).read_lines())
    result = ingest(
        batch,
        open_collection(spark, data_dir, output),
        Quarantine(spark, f"{output}/quarantine"),
        force,
    )
    return result.after.withColumn("published_ms", epoch_millis("published_at")).drop(
        "published_at"
    )


def crawl_to_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crawl, land, load and upsert the whole feed. Rerun with the same ``output`` to resume an interrupted job."""
    output = output_folder(spark, output)
    result = crawl_and_ingest(
        read_table(spark, data_dir, "feed_articles"),
        read_table(spark, data_dir, "source_directory"),
        LandingZone(spark, f"{output}/landing"),
        open_collection(spark, data_dir, output),
        Quarantine(spark, f"{output}/quarantine"),
    )
    result_since_export = replace(
        result, before=read_table(spark, data_dir, "indexed_articles")
    )
    return result_since_export.outcomes().select(
        "article_id", "published_at", "outcome"
    )


def repair_missing_days(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill and ingest the missing days, and report which of their articles were superseded by a later day.

    The ``gaps`` table lists the missing days, including those still empty after the backfill.
    """
    output = output_folder(spark, output)
    collection = open_collection(spark, data_dir, output)
    archived = _ingest_archive(spark, data_dir, output, collection).loaded
    gaps, result = backfill_missing_days(
        read_table(spark, data_dir, "landed_articles"),
        read_table(spark, data_dir, "feed_articles"),
        read_table(spark, data_dir, "source_directory"),
        LandingZone(spark, f"{output}/landing"),
        collection,
        Quarantine(spark, f"{output}/quarantine"),
    )
    replace_table(gaps, f"{output}/gaps")
    existing_ids = (
        read_table(spark, data_dir, "indexed_articles")
        .select("article_id")
        .union(archived.select("article_id"))
    )
    landing_day = substring_index("origin", "/", 1).cast("date").alias("landing_day")
    backfilled = replace(result, before=existing_ids.distinct()).arrivals()
    return backfilled.select(
        "article_id", landing_day, "published_at", "url", "outcome"
    )


def ingest_then_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the landed records into an indexed collection and run the saved searches against its postings.

    Each hit has a score and a ``has_phrase`` flag, which is true if any field contains the query as an exact phrase.
    """
    output = output_folder(spark, output)
    collection = open_collection(
        spark, data_dir, output, indexed=[ALL_TEXT, *WORD_FIELDS]
    )
    _ingest_archive(spark, data_dir, output, collection)

    requests = read_table(spark, data_dir, "search_requests")
    index = collection.index([ALL_TEXT.name])
    join_keys = ["request_id", "article_id"]
    phrase_hits = match_stored_phrase(
        collection.index([field.name for field in WORD_FIELDS]), requests
    )
    hits = score_hits(index, requests).join(
        phrase_hits.groupBy(*join_keys).agg(lit(True).alias("has_phrase")),
        join_keys,
        "left",
    )
    enriched_hits = with_stored_fields(
        hits.fillna({"has_phrase": False}), index, ["source_name"]
    )
    return enriched_hits.select(*join_keys, "source_name", "score", "has_phrase")


def refresh_term_statistics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the landed records and return the words whose stored document frequency changed since the export."""
    output = output_folder(spark, output)
    collection = open_collection(spark, data_dir, output, indexed=[ALL_TEXT])

    def read_frequencies(alias: str) -> DataFrame:
        return (
            collection.index()
            .frequencies()
            .select(col("term").alias("word"), col("df").alias(alias))
        )

    baseline = Table(
        spark, f"{output}/exported_frequencies", "word string, df_before bigint"
    )
    if not baseline.exists():
        baseline.replace(read_frequencies("df_before"))
    _ingest_archive(spark, data_dir, output, collection)
    joined = (
        baseline.read().join(read_frequencies("df_after"), "word", "full").fillna(0)
    )
    return joined.filter(col("df_before") != col("df_after"))


def hosted_index_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the curated articles as keyed JSON records for a hosted search index."""
    index = HostedIndex(spark, output_folder(spark, output))
    index.publish(curate(read_table(spark, data_dir, "landed_articles")))
    column_mapping = {
        "objectID": "object_id",
        "urlToImage": "url_to_image",
        "publishedAt": "published_ms",
    }
    return index.records.read().withColumnsRenamed(column_mapping)


def export_annotation_tasks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: dt.date | None = None,
    hour: int | None = None,
) -> DataFrame:
    """Export landed records as tasks for a text annotation tool, optionally filtered by day and hour."""
    records = read_table(spark, data_dir, "landed_articles")
    output = output_folder(spark, output)
    tasks = export_tasks(
        records, f"{data_dir}/landed_articles.parquet", f"{output}/tasks", day, hour
    )
    flattened = tasks.select(*FOLDER_COLUMNS, "data.*")
    return flattened.toDF(
        *FOLDER_COLUMNS, "task_text", "source_name", "published_at", "url_to_image"
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each outlet's article count when deduplicated by title and by URL."""
    return compare_keys(read_table(spark, data_dir, "landed_articles"))


def story_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the landed records into stories, linking them across URL and title changes."""
    return link_stories(read_table(spark, data_dir, "landed_articles"))


def _ingest_archive(
    spark: SparkSession, data_dir: str, output: str, collection: Collection
) -> IngestResult:
    batch = load_records(read_table(spark, data_dir, "landed_articles"))
    return ingest(batch, collection, Quarantine(spark, f"{output}/quarantine"))
