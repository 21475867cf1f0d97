"""Data quality checks for crawl data in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    json_tuple,
    lit,
    sequence,
    when,
)

from kiosque.errors import raise_on_invalid_rows
from kiosque.functions.text import NULL_PLACEHOLDER
from kiosque.functions.times import (
    add_hours,
    truncate_to_day,
    folder_window_hours,
    parse_utc,
    seconds_between,
)
from kiosque.schemas import FOLDER_COLUMNS

OK = "ok"
EMPTY = "empty"
TOO_WIDE = "too_wide"


def check_windows(
    records: DataFrame, window_hours: int | None = None, strict: bool = False
) -> DataFrame:
    """Report whether each landing folder has dated records and whether their time span exceeds its window.

    The window length is ``window_hours``, or is derived from the landing hour by default. With ``strict``,
    raise ``DataCheckError`` if any folder fails the check.
    """
    published_at = parse_utc("published_at")
    hours = (
        folder_window_hours("landing_hour")
        if window_hours is None
        else lit(window_hours)
    )
    span = seconds_between("first_published", "last_published").cast("long")
    report = (
        records.groupBy(*FOLDER_COLUMNS)
        .agg(
            count("*").alias("n_records"),
            count_if(published_at.isNull()).alias("n_undated"),
            F.min(published_at).alias("first_published"),
            F.max(published_at).alias("last_published"),
        )
        .withColumn("span_seconds", span)
        .withColumn(
            "status",
            when(span.isNull(), EMPTY)
            .when(span > hours * 3600, TOO_WIDE)
            .otherwise(OK),
        )
    )
    if strict:
        raise_on_invalid_rows(
            report.filter(col("status") != OK), "landed folders fail the window check"
        )
    return report


def folder_summary(lines: DataFrame) -> DataFrame:
    """Aggregate raw lines into each landing folder's article count and earliest and latest publish times."""
    published_at = parse_utc("published_at")
    publish_times = lines.select(
        *FOLDER_COLUMNS, json_tuple("raw_line", "publishedAt").alias("published_at")
    )
    return publish_times.groupBy(*FOLDER_COLUMNS).agg(
        count("*").alias("n_articles"),
        F.min(published_at).alias("first_published"),
        F.max(published_at).alias("last_published"),
    )


def flag_out_of_window_records(records: DataFrame) -> DataFrame:
    """Parse ``published_at`` and set a ``reason`` on records that are undated or outside their folder's window."""
    published_at = parse_utc("published_at")
    start = add_hours("landing_day", col("landing_hour"))
    end = add_hours(start, folder_window_hours("landing_hour"))
    reason = (
        when(published_at.isNull(), "undated")
        .when(published_at < start, "before")
        .when(published_at >= end, "after")
    )
    return records.withColumns({"published_at": published_at, "reason": reason})


def audit_runs(runs: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile scheduled ``runs`` (``trigger_id``, ``window_start``) with landed records by day.

    Days between the first and last landing with no runs or records are reported as ``not_run``.
    """
    scheduled = runs.groupBy(truncate_to_day("window_start").alias("run_day")).agg(
        count_distinct("trigger_id").alias("n_triggers")
    )
    landed = records.groupBy(col("landing_day").alias("run_day")).agg(
        count_distinct("landing_hour").alias("n_files"), count("*").alias("n_records")
    )
    date_spine = records.select(
        explode(sequence(F.min("landing_day"), F.max("landing_day"))).alias("run_day")
    )
    days = scheduled.unionByName(landed, allowMissingColumns=True).unionByName(
        date_spine, allowMissingColumns=True
    )
    counts = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("n_triggers", "n_files", "n_records")
    )
    status = (
        when(col("n_records") > 0, "landed")
        .when(col("n_triggers") > 0, "failed")
        .otherwise("not_run")
    )
    return days.groupBy("run_day").agg(*counts).withColumn("status", status)


def compare_keys(records: DataFrame) -> DataFrame:
    """Compare title and URL as deduplication keys for each outlet.

    Counts records, distinct titles, distinct URLs, titles with multiple URLs and URLs with multiple titles.
    """
    versions = records.groupBy(
        col("source.name").alias("source_name"),
        coalesce("title", lit(NULL_PLACEHOLDER)).alias("title"),
        "url",
    ).count()
    titles = versions.groupBy("source_name", "title").agg(
        F.sum("count").alias("records"), count("url").alias("urls_of_title")
    )
    urls = (
        versions.dropna(subset=["url"])
        .groupBy("source_name", "url")
        .agg(count("*").alias("titles_of_url"))
    )
    return (
        titles.unionByName(urls, allowMissingColumns=True)
        .groupBy("source_name")
        .agg(
            F.sum("records").alias("n_records"),
            count("title").alias("n_titles"),
            count("url").alias("n_urls"),
            count_if(col("urls_of_title") > 1).alias("n_moved"),
            count_if(col("titles_of_url") > 1).alias("n_retitled"),
        )
    )
