"""Ingest articles from the landing zone into the search collection."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, lit, sequence, when

from kiosque.errors import raise_on_invalid_rows
from kiosque.jobs.crawl import WRITTEN, crawl_windows
from kiosque.operators import validation
from kiosque.operators.curation import LoadResult, load_lines, build_quarantine_entries
from kiosque.sources.landing import LandingZone
from kiosque.sources.scratch import materialize
from kiosque.sources.stores import Collection, Quarantine
from kiosque.sources.tables import replace_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IngestResult:
    """The ``loaded`` articles, the ``written`` subset, and collection snapshots ``before`` and ``after`` an ingest."""

    n_written: int
    loaded: DataFrame
    written: DataFrame
    before: DataFrame
    after: DataFrame

    def outcomes(self) -> DataFrame:
        """Return the resulting collection with each article labeled inserted, replaced or kept."""
        return self._marked(self.after, unwritten="kept")

    def arrivals(self) -> DataFrame:
        """Return the loaded articles, each labeled inserted, replaced or superseded (by a later-landed version)."""
        return self._marked(self.loaded, unwritten="superseded")

    def _marked(self, articles: DataFrame, unwritten: str) -> DataFrame:
        written_ids = self.written.select("article_id", lit(True).alias("written"))
        existing_ids = self.before.select("article_id", lit(True).alias("existed"))
        outcome = (
            when(col("written").isNull(), unwritten)
            .when(col("existed"), "replaced")
            .otherwise("inserted")
        )
        changes = written_ids.join(existing_ids, "article_id", "left")
        return articles.join(changes, "article_id", "left").select(
            *articles.columns, outcome.alias("outcome")
        )


def ingest(
    load_result: LoadResult,
    collection: Collection,
    quarantine: Quarantine,
    force: bool = False,
    strict: bool = False,
) -> IngestResult:
    """Upsert the loaded articles by key, creating the collection if it does not exist.

    An article never overwrites a version from a later partition, so days can be ingested in any order. With
    ``force`` the whole collection is overwritten. With ``strict`` any rejected input fails the run before
    the collection is modified. The job is idempotent and safe to interrupt.
    """
    quarantine.upsert(load_result.rejected)
    if strict:
        raise_on_invalid_rows(
            load_result.rejected.drop("raw_line"), "records break the schema"
        )
    before = collection.articles()
    written = articles = materialize(load_result.articles.drop("source_id"))
    if force or not collection.exists():
        collection.replace(articles)
    else:
        written = collection.merge(articles)
    result = IngestResult(
        written.count(), articles, written, before, collection.articles()
    )
    logger.info("wrote %d articles to %s", result.n_written, collection.path)
    return result


def crawl_and_ingest(
    feed: DataFrame,
    directory: DataFrame,
    landing: LandingZone,
    collection: Collection,
    quarantine: Quarantine,
) -> IngestResult:
    """Crawl every day of the feed, then load the landed files and upsert them.

    If the previous run was interrupted after its crawl, resume at the ingest step. Otherwise crawl again.
    """
    runs_dir = landing.path / "_runs"
    run_dir = runs_dir / str(runs_dir.count("*/ingested"))
    if not (run_dir / "crawled").exists():
        crawl_windows(feed, directory, landing)
        (run_dir / "crawled").touch()
    result = ingest(load_lines(landing.read_lines()), collection, quarantine)
    (run_dir / "ingested").touch()
    return result


def backfill_missing_days(
    landed: DataFrame,
    feed: DataFrame,
    directory: DataFrame,
    landing: LandingZone,
    collection: Collection,
    quarantine: Quarantine,
) -> tuple[DataFrame, IngestResult]:
    """Crawl and ingest the days missing between the first and last ``landing_day`` of ``landed``.

    Returns the crawl report, which includes days that are still empty, and the ingest result.
    """
    landed_days = landed.select("landing_day").distinct()
    date_range = landed_days.agg(
        sequence(F.min("landing_day"), F.max("landing_day")).alias("days")
    )
    missing_days = date_range.select(explode("days").alias("landing_day")).subtract(
        landed_days
    )
    windows = materialize(
        missing_days.select(
            col("landing_day").cast("timestamp_ntz").alias("window_start")
        )
    )
    crawl_report = crawl_windows(feed, directory, landing, windows)
    backfilled_days = (
        crawl_report.filter(col("status") == WRITTEN)
        .agg(collect_list("landing_day"))
        .first()[0]
    )
    return crawl_report, ingest(
        load_lines(landing.read_lines(backfilled_days, hour=0)), collection, quarantine
    )


def read_records(lines: DataFrame, quarantine: Quarantine) -> DataFrame:
    """Parse landed lines permissively: every JSON object becomes a record, and all other lines are quarantined."""
    validated = materialize(validation.validate_lines(lines))
    quarantine.upsert(
        build_quarantine_entries(validated).filter(
            col("reason") == validation.MALFORMED
        )
    )
    return validation.parseable_records(validated)


def validate_and_route_lines(
    lines: DataFrame, output_path: str, strict: bool = False
) -> DataFrame:
    """Write lines unchanged to ``accepted`` or ``rejected`` under ``output_path``, and return the rejected lines.

    With ``strict`` the run fails after writing if any line was rejected.
    """
    validated = materialize(validation.validate_lines(lines).drop("record"))
    replace_table(
        validated.filter(col("outcome") == validation.ACCEPTED).select(*lines.columns),
        f"{output_path}/accepted",
    )
    rejected = replace_table(
        validation.rejected_lines(validated), f"{output_path}/rejected"
    )
    if strict:
        raise_on_invalid_rows(rejected.drop("raw_line"), "lines break the schema")
    return rejected
