"""Streaming plans that process all available warehouse data and then stop.

When rerun with the same ``output``, a plan resumes from its checkpoint and processes only new data.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from kiosque.functions.json_lines import LOSSLESS_JSON_OPTIONS
from kiosque.operators.audits import folder_summary
from kiosque.plans._archives import open_collection
from kiosque.schemas import FOLDER_COLUMNS
from kiosque.sources.landing import LandingZone
from kiosque.sources.scratch import output_folder
from kiosque.sources.stores import Quarantine
from kiosque.sources.warehouse import read_stop_words, read_table, stream_table
from kiosque.streaming import views
from kiosque.streaming.ingest import (
    SchemaValidator,
    PublishWindowFilter,
    crawl_hourly,
    upsert_record_stream,
)
from kiosque.streaming.runner import StreamConfig


def stream_index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write newly archived records as JSON Lines, then upsert them from those files into the collection."""
    output, config = _open(spark, output)
    archive = stream_table(spark, data_dir, "landed_articles")
    landing_path = f"{output}/landed"
    writer = archive.writeStream.format("json").options(
        checkpointLocation=f"{landing_path}_checkpoint", **LOSSLESS_JSON_OPTIONS
    )
    writer.trigger(availableNow=True).start(landing_path).awaitTermination()

    records = (
        spark.readStream.schema(archive.schema)
        .options(**LOSSLESS_JSON_OPTIONS)
        .json(landing_path)
    )
    collection = open_collection(spark, data_dir, output)
    upsert_record_stream(
        records, collection, Quarantine(spark, f"{output}/quarantine"), config
    ).awaitTermination()
    return collection.articles()


def stream_hourly_crawl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the feed to hourly landing partitions, handling late and duplicate items, and summarize each partition."""
    output, config = _open(spark, output)
    landing = LandingZone(spark, f"{output}/landing")
    directory = read_table(spark, data_dir, "source_directory")
    crawl_hourly(
        stream_table(spark, data_dir, "feed_articles"), directory, landing, config
    ).awaitTermination()
    return folder_summary(landing.read_lines())


def stream_schema_gate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate incoming lines against the strict schema, route them by outcome, and count outcomes per partition."""
    output, config = _open(spark, output)
    validator = SchemaValidator(stream_table(spark, data_dir, "landed_lines"), output)
    validator.start(config).awaitTermination()
    return validator.counts.read()


def stream_stray_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Route records published outside their landing partition's time window to a side table and return them."""
    output, config = _open(spark, output)
    window_filter = PublishWindowFilter(
        stream_table(spark, data_dir, "landed_articles"), output
    )
    window_filter.start(config).awaitTermination()
    return window_filter.strays.read().select(
        "record_id", *FOLDER_COLUMNS, "published_at", "reason"
    )


def stream_daily_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally count feed items per publish date and language."""
    output, config = _open(spark, output)
    view = views.DailyCounts(spark, f"{output}/view")
    return _refresh_view(view, stream_table(spark, data_dir, "feed_articles"), config)


def stream_weekly_facets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain weekly counts per source as articles are added and republished."""
    output, config = _open(spark, output)
    view = views.WeeklyCounts(spark, f"{output}/view")
    return _refresh_view(view, stream_table(spark, data_dir, "landed_articles"), config)


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit one alert per saved search and matching incoming article."""
    output, config = _open(spark, output)
    view = views.SearchAlerts(
        spark, f"{output}/view", read_table(spark, data_dir, "search_requests")
    )
    return _refresh_view(view, stream_table(spark, data_dir, "feed_articles"), config)


def stream_source_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a directory of sources and their domains from the landed records."""
    output, config = _open(spark, output)
    view = views.OutletDomains(spark, f"{output}/view")
    return _refresh_view(view, stream_table(spark, data_dir, "landed_articles"), config)


def stream_associated_words(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    watched: Iterable[str] = ("machine", "vaccin", "vorzanes"),
) -> DataFrame:
    """Maintain the top 20 associated words for each word in ``watched`` as the corpus grows."""
    output, config = _open(spark, output)
    view = views.WatchedWordAssociations(
        spark, f"{output}/view", watched, read_stop_words(spark, data_dir)
    )
    return _refresh_view(view, stream_table(spark, data_dir, "landed_articles"), config)


def _open(spark: SparkSession, output: str | None) -> tuple[str, StreamConfig]:
    output = output_folder(spark, output)
    return output, StreamConfig(f"{output}/checkpoint")


def _refresh_view(
    view: views.IncrementalView, stream: DataFrame, config: StreamConfig
) -> DataFrame:
    view.follow(stream, config).awaitTermination()
    return view.read()
