"""Plans that crawl the provider's feed and maintain the outlet directory."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, lit

from kiosque.jobs.crawl import (
    backfill,
    crawl_windows,
    merge_directory,
    refresh_directory,
    scheduled_runs,
)
from kiosque.operators import audits, directory, feed
from kiosque.schemas import FOLDER_COLUMNS, RAW_ARTICLE
from kiosque.sources.landing import LandingZone
from kiosque.sources.paths import safe_name
from kiosque.sources.scratch import output_folder
from kiosque.sources.stores import OutletDirectory
from kiosque.sources.tables import replace_table
from kiosque.sources.warehouse import read_table

SAVED_CRAWLS = {
    "topic": feed.FeedFilter(keywords="machine ville"),
    "headline": feed.FeedFilter(keywords="projet", title_only=True),
    "outlets": feed.FeedFilter(
        "en",
        source_ids=("fanal-orvelle", "quorlaine-matin"),
        exclude_domains=("societe.fanal-orvelle.example",),
    ),
}


def daily_crawl(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Crawl the day before each scheduler trigger and return the landed records.

    Failed days are logged and listed in the ``report`` table.
    """
    output = output_folder(spark, output)
    landing = LandingZone(spark, f"{output}/landing")
    report = crawl_windows(
        read_table(spark, data_dir, "feed_articles"),
        read_table(spark, data_dir, "source_directory"),
        landing,
        scheduled_runs(read_table(spark, data_dir, "crawl_triggers")),
    )
    replace_table(report, f"{output}/report")
    return _read_landed_records(landing)


def filtered_crawl(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    crawls: Mapping[str, feed.FeedFilter] = SAVED_CRAWLS,
    listed_only: Collection[str] = ("topic",),
) -> DataFrame:
    """Run each named crawl with its own filters and landing folder, and return the union of the landed records.

    Crawls named in ``listed_only`` are also restricted to domains in the outlet directory.
    """
    output = output_folder(spark, output)
    items = read_table(spark, data_dir, "feed_articles")
    outlets = read_table(spark, data_dir, "source_directory")
    landed_dfs = []
    for name, filters in crawls.items():
        landing = LandingZone(spark, f"{output}/{safe_name(name)}")
        crawl_windows(
            items, outlets if name in listed_only else None, landing, filters=filters
        )
        landed_dfs.append(
            _read_landed_records(landing)
            .select(lit(name).alias("crawl_name"), "*")
            .drop("landing_hour")
        )
    return reduce(DataFrame.union, landed_dfs)


def backfill_days(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start_date: dt.date = dt.date(2024, 3, 23),
    end_date: dt.date = dt.date(2024, 4, 3),
) -> DataFrame:
    """Backfill an inclusive date range and return a per-day summary of the landed records."""
    landing = LandingZone(spark, f"{output_folder(spark, output)}/landing")
    items = read_table(spark, data_dir, "feed_articles")
    outlets = read_table(spark, data_dir, "source_directory")
    return backfill(items, outlets, landing, start_date, end_date)


def refresh_source_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the outlet directory with the outlets in the French top headlines."""
    outlet_directory = OutletDirectory(
        spark, f"{output_folder(spark, output)}/directory"
    )
    refresh_directory(read_table(spark, data_dir, "feed_articles"), outlet_directory)
    return outlet_directory.read()


def merge_source_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert outlets from the top headlines into the directory, retaining those that no longer appear."""
    outlet_directory = OutletDirectory(
        spark, f"{output_folder(spark, output)}/directory"
    )
    if not outlet_directory.exists():
        outlet_directory.replace(read_table(spark, data_dir, "source_directory"))
    return merge_directory(
        read_table(spark, data_dir, "feed_articles"), outlet_directory
    )


def unlisted_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find domains missing from the outlet directory, whose French articles the crawl therefore skips."""
    items = read_table(spark, data_dir, "feed_articles")
    outlets = read_table(spark, data_dir, "source_directory")
    return directory.find_unlisted_domains(items, outlets)


def feed_source_filter(
    spark: SparkSession,
    data_dir: str,
    source_ids: Collection[str] = ("fanal-orvelle", "brumecho", "quorlaine-matin"),
    exclude_domains: Collection[str] = (
        "sport.fanal-orvelle.example",
        "quorlaine.example",
    ),
    start: dt.datetime = dt.datetime(2024, 3, 26),
    end: dt.datetime = dt.datetime(2024, 4, 6),
) -> DataFrame:
    """Return deduplicated items from ``source_ids`` published in ``[start, end)``, omitting excluded domains."""
    items = feed.select_items(
        read_table(spark, data_dir, "feed_articles"),
        start=start,
        end=end,
        source_ids=source_ids,
        exclude_domains=exclude_domains,
    )
    source_id = col("source.id").alias("source_id")
    published_at = col("published").alias("published_at")
    return feed.deduplicate_items(
        items.select("item_id", source_id, "site_domain", "title", published_at)
    )


def keyset_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each day's French items in batches of 100, newest first, flagging whether they fit the API quota."""
    return feed.keyset_batches(
        feed.select_items(
            read_table(spark, data_dir, "feed_articles"), feed.CRAWL_LANGUAGE
        )
    )


def batch_window_check(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Check that each landing folder has dated records whose time span does not exceed its crawl window."""
    return audits.check_windows(
        read_table(spark, data_dir, "landed_articles"), strict=strict
    )


def crawl_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile scheduled runs with landed files to find the days that need a backfill."""
    runs = scheduled_runs(read_table(spark, data_dir, "crawl_triggers"))
    return audits.audit_runs(runs, read_table(spark, data_dir, "landed_articles"))


def _read_landed_records(landing: LandingZone) -> DataFrame:
    """Parse the landed JSON lines. Validation is skipped because the crawl itself wrote them."""
    records = landing.read_lines().select(
        *FOLDER_COLUMNS, inline(array(from_json("raw_line", RAW_ARTICLE)))
    )
    source_name = col("source.name").alias("source_name")
    published_at = col("publishedAt").alias("published_at")
    return records.select(*FOLDER_COLUMNS, source_name, "title", "url", published_at)
