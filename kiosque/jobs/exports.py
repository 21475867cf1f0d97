"""Exports for downstream tools: a hosted search index, text annotation and NLP."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    desc_nulls_last,
    floor,
    from_json,
    inline,
    lit,
    sort_array,
    struct,
    to_json,
)

from kiosque.functions.json_lines import LOSSLESS_JSON_OPTIONS
from kiosque.functions.text import NULL_PLACEHOLDER, concat_fields
from kiosque.functions.times import epoch_millis
from kiosque.operators.ranking import number_rows
from kiosque.operators.search import stored_field
from kiosque.operators.typos import SEARCHED_FIELDS
from kiosque.schemas import FOLDER_COLUMNS, TEXT_FIELDS
from kiosque.sources.landing import LandingZone
from kiosque.sources.paths import StoragePath
from kiosque.sources.published import PublishedFolder

# Search, ranking and faceting settings for the hosted index.
HOSTED_SETTINGS = {
    "searchableAttributes": list(SEARCHED_FIELDS),
    "ranking": [
        "desc(publishedAt)",
        "typo",
        "geo",
        "words",
        "filters",
        "proximity",
        "attribute",
        "exact",
        "custom",
    ],
    "indexLanguages": ["fr"],
    "attributesForFaceting": ["source_name"],
}

TASKS_PER_FILE = 1000


class HostedIndex:
    """Export for a typo-tolerant search service: JSON Lines ``records`` keyed by ``objectID``, plus ``settings``."""

    def __init__(self, spark: SparkSession, path: str):
        record_schema = (
            "objectID string, source_id string, source_name string, author string, title string, "
            "description string, content string, url string, urlToImage string, publishedAt bigint"
        )
        settings_schema = ", ".join(f"{name} array<string>" for name in HOSTED_SETTINGS)
        self.records = PublishedFolder(
            StoragePath(spark, path) / "records", record_schema
        )
        self.settings = PublishedFolder(
            StoragePath(spark, path) / "settings", settings_schema
        )

    def publish(self, articles: DataFrame) -> None:
        """Upsert curated ``articles`` by id and publish a full snapshot."""
        renamed = articles.withColumnsRenamed(
            {"article_id": "objectID", "url_to_image": "urlToImage"}
        )
        records = renamed.withColumn(
            "publishedAt", epoch_millis("published_at")
        ).select(*self.records.schema.names)
        self.records.replace(
            records.unionByName(
                self.records.read().join(records, "objectID", "left_anti")
            )
        )
        settings_cols = (
            lit(value).alias(name) for name, value in HOSTED_SETTINGS.items()
        )
        self.settings.replace(
            articles.sparkSession.range(1, numPartitions=1).select(*settings_cols)
        )


def export_tasks(
    records: DataFrame,
    landing_path: str,
    output_path: str,
    day: dt.date | None = None,
    hour: int | None = None,
    order: str = "record_id",
    tasks_per_file: int = TASKS_PER_FILE,
) -> DataFrame:
    """Write one annotation task per record, optionally filtered by day and hour, and return the written tasks.

    Files are partitioned by day and hour, each holding one JSON array of at most ``tasks_per_file`` tasks.
    ``output_path`` must be outside ``landing_path``, or the files would be mistaken for crawl output.
    """
    spark = records.sparkSession
    target = LandingZone(spark, output_path)
    if StoragePath(spark, landing_path).contains(target.path):
        raise ValueError(
            f"annotation tasks must not be written inside the landing folder {landing_path}"
        )
    if day is not None:
        records = records.filter(col("landing_day") == day)
    if hour is not None:
        records = records.filter(col("landing_hour") == hour)

    task_data = struct(
        concat_fields(*TEXT_FIELDS, null_as=NULL_PLACEHOLDER).alias("text"),
        col("source.name").alias("source"),
        col("published_at").alias("publishedAt"),
        col("url_to_image").alias("urlToImage"),
    )
    tasks = records.select(
        *FOLDER_COLUMNS, order, struct(task_data.alias("data")).alias("task")
    )
    files = (
        number_rows(tasks, [order], FOLDER_COLUMNS)
        .groupBy(
            *FOLDER_COLUMNS, floor(col("seq_no") / tasks_per_file).alias("file_no")
        )
        .agg(sort_array(collect_list(struct("seq_no", "task")))["task"].alias("tasks"))
    )
    target.write_lines(
        files.withColumn("raw_line", to_json("tasks", LOSSLESS_JSON_OPTIONS)),
        ["file_no"],
        lines_per_file=1,
    )

    written = target.read_lines(None if day is None else [day], hour)
    return written.select(
        *FOLDER_COLUMNS, inline(from_json("raw_line", files.schema["tasks"].dataType))
    )


def export_texts(articles: DataFrame, output_path: str) -> DataFrame:
    """Write the articles' stored ``all_text`` field as JSON Lines, newest first, and return the written rows."""
    texts = articles.select("article_id", "published_at", stored_field("all_text"))
    texts.orderBy(desc_nulls_last("published_at"), "article_id").write.options(
        **LOSSLESS_JSON_OPTIONS
    ).json(output_path)
    return (
        articles.sparkSession.read.schema(texts.schema)
        .options(**LOSSLESS_JSON_OPTIONS)
        .json(output_path)
    )
