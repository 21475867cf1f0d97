"""Crawl feed articles from listed domains into the landing zone, partitioned by time window."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, hour, lit, sequence, when

from kiosque.errors import MAX_ERROR_EXAMPLES, raise_on_invalid_rows
from kiosque.functions.times import (
    HOURS_PER_DAY,
    truncate_to_day,
    parse_utc,
    utc_literal,
    last_completed_window,
    truncate_to_window,
)
from kiosque.operators import audits
from kiosque.operators.directory import compare_directories, build_headline_directory
from kiosque.operators.feed import FeedFilter, deduplicate_items, filter_listed_domains
from kiosque.operators.joins import skew_join
from kiosque.schemas import FOLDER_COLUMNS, RECORD_COLUMNS
from kiosque.sources.landing import LandingZone
from kiosque.sources.scratch import materialize
from kiosque.sources.stores import OutletDirectory

logger = logging.getLogger(__name__)

# A daily run crawls the previous calendar day in this time zone.
SCHEDULE_ZONE = "Europe/Berlin"

WRITTEN = "written"


def newest_first() -> list[Column]:
    """Return the sort order of items within a landing partition."""
    return [desc("published_at"), desc("item_id")]


def to_landing_records(items: DataFrame, window_hours: int) -> DataFrame:
    """Convert selected feed items to landing records, with partition columns for their publication window."""
    window_start = truncate_to_window("published", window_hours)
    partition_cols = [
        truncate_to_day(window_start).alias("landing_day"),
        hour(window_start).alias("landing_hour"),
    ]
    return items.select(
        "item_id", "site_domain", *partition_cols, *RECORD_COLUMNS.values()
    )


def scheduled_runs(triggers: DataFrame, window_hours: int = HOURS_PER_DAY) -> DataFrame:
    """Return the ``window_start`` to crawl for each trigger with a parseable ``fired_at``."""
    window_start = _scheduled_window(parse_utc("fired_at"), window_hours)
    return triggers.select("trigger_id", window_start.alias("window_start")).dropna()


def crawl_windows(
    feed: DataFrame,
    directory: DataFrame | None,
    landing: LandingZone,
    windows: DataFrame | None = None,
    window_hours: int = HOURS_PER_DAY,
    strict: bool = False,
    filters: FeedFilter = FeedFilter(),
) -> DataFrame:
    """Crawl each ``window_start`` in ``windows``, or the whole feed, in one pass and return a per-window report.

    Items must pass ``filters`` and, unless ``directory`` is None, come from one of its domains.
    Windows that are empty or span too much time are skipped without blocking the others; with
    ``strict`` the run then fails at the end. Only the partitions of crawled windows are overwritten,
    so the run is idempotent.
    """
    partition_cols = list(FOLDER_COLUMNS)
    items = to_landing_records(filters.select(feed), window_hours)
    if directory is not None:
        items = filter_listed_domains(items, directory)
    if windows is not None:
        requested = (
            windows.select(truncate_to_day("window_start"), hour("window_start"))
            .toDF(*partition_cols)
            .distinct()
        )
        items = skew_join(
            items.filter(_publish_date_filter(requested)),
            requested,
            partition_cols,
            "left_semi",
        )
    items = materialize(deduplicate_items(items))

    report = audits.check_windows(items, window_hours).select(
        *partition_cols, "n_records", "status"
    )
    if windows is not None:
        report = requested.join(report, partition_cols, "left").fillna(
            {"n_records": 0, "status": audits.EMPTY}
        )
    report = materialize(report.replace(audits.OK, WRITTEN, "status"))

    is_valid = col("status") == WRITTEN
    landing.write_records(
        skew_join(items, report.filter(is_valid), partition_cols, "left_semi"),
        newest_first(),
    )
    if strict:
        raise_on_invalid_rows(report.filter(~is_valid), "crawl windows failed")
    for failure in (
        report.filter(~is_valid).orderBy(*partition_cols).take(MAX_ERROR_EXAMPLES)
    ):
        logger.warning(
            "nothing landed for %s hour %02d: %s",
            failure.landing_day,
            failure.landing_hour,
            failure.status,
        )
    return report


def crawl(
    feed: DataFrame,
    directory: OutletDirectory | None,
    landing: LandingZone,
    trigger_time: dt.datetime,
    window_hours: int = HOURS_PER_DAY,
    refresh_sources: bool = False,
    strict: bool = True,
    filters: FeedFilter = FeedFilter(),
) -> DataFrame:
    """Run the scheduled crawl for the last window that ended before ``trigger_time``."""
    if directory and refresh_sources:
        refresh_directory(feed, directory)
    window_start = _scheduled_window(utc_literal(trigger_time), window_hours)
    window = feed.sparkSession.range(1).select(window_start.alias("window_start"))
    outlets = directory.required().read() if directory else None
    return crawl_windows(feed, outlets, landing, window, window_hours, strict, filters)


def backfill(
    feed: DataFrame,
    directory: DataFrame | None,
    landing: LandingZone,
    start_date: dt.date,
    end_date: dt.date,
    filters: FeedFilter = FeedFilter(),
) -> DataFrame:
    """Crawl every day from ``start_date`` to ``end_date`` inclusive, and summarize each day's partition."""
    if end_date < start_date:
        raise ValueError(
            f"the last day, {end_date}, lies before the first, {start_date}"
        )
    days = feed.sparkSession.range(1).select(
        explode(sequence(lit(start_date), lit(end_date))).alias("day")
    )
    windows = days.select(col("day").cast("timestamp_ntz").alias("window_start"))
    report = crawl_windows(feed, directory, landing, windows, filters=filters)

    lines = landing.read_lines(
        (
            start_date + dt.timedelta(days=n)
            for n in range((end_date - start_date).days + 1)
        ),
        hour=0,
    )
    summary = audits.folder_summary(lines).drop("landing_hour")
    return (
        report.join(summary, "landing_day", "left")
        .select(*summary.columns, "status")
        .fillna({"n_articles": 0})
    )


def refresh_directory(feed: DataFrame, directory: OutletDirectory) -> None:
    """Overwrite the directory with the outlets from the feed's top headlines."""
    directory.replace(build_headline_directory(feed))


def merge_directory(feed: DataFrame, directory: OutletDirectory) -> DataFrame:
    """Upsert the outlets from the top headlines and return the full directory with each row's outcome."""
    diff = compare_directories(directory.read(), build_headline_directory(feed))
    changes = materialize(diff.filter(col("outcome") != "kept"))
    directory.upsert(changes.select("source_name", "site_domain"))
    merged = directory.read().join(changes.drop("site_domain"), "source_name", "left")
    old_domain = when(col("outcome").isNull(), col("site_domain")).otherwise(
        col("old_domain")
    )
    return merged.withColumn("old_domain", old_domain).fillna({"outcome": "kept"})


def _publish_date_filter(partitions: DataFrame) -> Column:
    """Build a ``published_at`` range filter covering the partitions. Uses the raw string for Parquet pushdown."""
    day = col("landing_day").cast("string")
    min_day, max_day = partitions.agg(F.min(day), F.max(day)).first()
    return (
        col("published_at").between(min_day, f"{max_day}T23:59:59Z")
        if min_day
        else lit(False)
    )


def _scheduled_window(trigger_time: Column, window_hours: int) -> Column:
    # Sub-daily windows use UTC, like publish times: an hour that just ended in SCHEDULE_ZONE has not ended in UTC.
    return last_completed_window(
        trigger_time,
        window_hours,
        SCHEDULE_ZONE if window_hours == HOURS_PER_DAY else "UTC",
    )
