"""Streaming jobs that land, validate and index articles as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from kiosque.jobs.crawl import to_landing_records, newest_first
from kiosque.operators import validation
from kiosque.operators.audits import flag_out_of_window_records
from kiosque.operators.curation import LoadResult, load_lines, load_records
from kiosque.operators.feed import CRAWL_LANGUAGE, filter_listed_domains, select_items
from kiosque.schemas import FOLDER_COLUMNS
from kiosque.sources.landing import LandingZone, with_origin
from kiosque.sources.scratch import materialize
from kiosque.sources.stores import Collection, Quarantine
from kiosque.sources.tables import Table, TotalsTable
from kiosque.streaming.deliveries import DeduplicationStore
from kiosque.streaming.runner import StreamConfig


def crawl_hourly(
    feed: DataFrame, outlets: DataFrame, landing: LandingZone, config: StreamConfig
) -> StreamingQuery:
    """Write each crawlable item exactly once to the landing partition for its publish hour, even if it is late."""
    dedup_store = DeduplicationStore(landing.spark, str(landing.path / "_deliveries"))

    def write_batch(items: DataFrame, batch_id: str) -> None:
        with dedup_store.taking_in(
            filter_listed_domains(items, outlets), batch_id
        ) as new_items:
            landing.append_records(new_items, newest_first(), batch_id)

    return config.start(
        to_landing_records(select_items(feed, CRAWL_LANGUAGE), window_hours=1),
        write_batch,
    )


def upsert_landing_stream(
    landing: LandingZone,
    collection: Collection,
    quarantine: Quarantine,
    config: StreamConfig,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Upsert new landing files into the collection. Backfilled records never overwrite newer ones."""

    def upsert_batch(lines: DataFrame, batch_id: str) -> None:
        _ingest_batch(load_lines(with_origin(lines)), collection, quarantine, batch_id)

    return config.start(landing.stream_lines(files_per_batch), upsert_batch)


def upsert_record_stream(
    records: DataFrame,
    collection: Collection,
    quarantine: Quarantine,
    config: StreamConfig,
) -> StreamingQuery:
    """Upsert a stream of archived records, ordering versions by partition and ``record_id`` rather than arrival."""
    return config.start(
        records,
        lambda df, batch_id: _ingest_batch(
            load_records(df), collection, quarantine, batch_id
        ),
    )


def _ingest_batch(
    result: LoadResult, collection: Collection, quarantine: Quarantine, batch_id: str
) -> None:
    quarantine.upsert(result.rejected, batch_id)
    collection.merge(materialize(result.articles.drop("source_id")), batch_id)


class SchemaValidator:
    """Routes a stream of lines to ``accepted`` or ``rejected``, and tracks ``counts`` per partition and outcome."""

    def __init__(self, lines: DataFrame, output: str):
        spark = lines.sparkSession
        self._checked = validation.validate_lines(lines)
        self.accepted = Table(
            spark,
            f"{output}/accepted",
            validation.accepted_records(self._checked).schema,
        )
        self.rejected = Table(
            spark, f"{output}/rejected", validation.rejected_lines(self._checked).schema
        )
        counts_schema = (
            "landing_day date, landing_hour int, outcome string, n_lines bigint"
        )
        self.counts = TotalsTable(spark, f"{output}/counts", counts_schema, "n_lines")

    def start(self, config: StreamConfig) -> StreamingQuery:
        return config.start(self._checked, self._route)

    def _route(self, batch_df: DataFrame, batch_id: str) -> None:
        batch_df = materialize(batch_df)
        self.accepted.append(validation.accepted_records(batch_df), batch_id)
        self.rejected.append(validation.rejected_lines(batch_df), batch_id)
        self.counts.add(
            batch_df.groupBy(*FOLDER_COLUMNS, "outcome").agg(
                count("*").alias("n_lines")
            ),
            batch_id,
        )
        self.accepted.compact_if_fragmented()
        self.rejected.compact_if_fragmented()


class PublishWindowFilter:
    """Routes streaming records to ``in_window``, or to ``strays`` if published outside their partition's window."""

    def __init__(self, records: DataFrame, output: str):
        self._flagged = flag_out_of_window_records(records)
        self.in_window = Table(
            records.sparkSession,
            f"{output}/in_window",
            self._flagged.drop("reason").schema,
        )
        self.strays = Table(
            records.sparkSession, f"{output}/strays", self._flagged.schema
        )

    def start(self, config: StreamConfig) -> StreamingQuery:
        return config.start(self._flagged, self._route)

    def _route(self, batch_df: DataFrame, batch_id: str) -> None:
        is_out_of_window = col("reason").isNotNull()
        self.in_window.append(
            batch_df.filter(~is_out_of_window).drop("reason"), batch_id
        )
        self.strays.append(batch_df.filter(is_out_of_window), batch_id)
        self.in_window.compact_if_fragmented()
        self.strays.compact_if_fragmented()
