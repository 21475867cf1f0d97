"""Filtering and pagination of the news provider's feed items."""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, floor

from kiosque.functions.identity import site_domain
from kiosque.functions.times import truncate_to_day, parse_utc, format_utc
from kiosque.operators.joins import skew_join
from kiosque.operators.matching import contains_all_words, contains_phrase
from kiosque.operators.ranking import number_rows
from kiosque.schemas import TEXT_FIELDS

CRAWL_LANGUAGE = "fr"

# The provider's page size and the maximum number of API calls per run.
PAGE_SIZE = 100
CALL_QUOTA = 40


@dataclass(frozen=True)
class FeedFilter:
    """Filter criteria for a crawl. An item must pass every filter that is not None.

    All ``keywords`` must occur across title, description and content, and ``phrase`` must match consecutive
    words in one of them. With ``title_only``, both are matched against the title only. ``end`` is exclusive.
    """

    language: str | None = CRAWL_LANGUAGE
    start: dt.datetime | None = None
    end: dt.datetime | None = None
    source_ids: Collection[str] | None = None
    domains: Collection[str] | None = None
    exclude_domains: Collection[str] | None = None
    keywords: str | None = None
    phrase: str | None = None
    title_only: bool = False

    def select(self, feed: DataFrame) -> DataFrame:
        """Return the items that pass all filters, with the same schema as ``select_items``."""
        items = select_items(
            feed,
            self.language,
            self.start,
            self.end,
            self.source_ids,
            self.exclude_domains or (),
        )
        search_cols = ["title"] if self.title_only else TEXT_FIELDS
        if self.domains is not None:
            items = items.filter(col("site_domain").isin(list(self.domains)))
        if self.keywords is not None:
            items = items.filter(contains_all_words(search_cols, self.keywords))
        if self.phrase is not None:
            items = items.filter(contains_phrase(search_cols, self.phrase))
        return items


def select_items(
    feed: DataFrame,
    language: str | None = None,
    start: dt.datetime | None = None,
    end: dt.datetime | None = None,
    source_ids: Collection[str] | None = None,
    exclude_domains: Collection[str] = (),
) -> DataFrame:
    """Return the feed items that have a valid publish time and pass the given filters; ``end`` is exclusive.

    Adds the ``published`` timestamp and ``site_domain``. Duplicates are kept; see ``deduplicate_items``.
    """
    domain = col("site_domain")
    items = feed.withColumns(
        {"published": parse_utc("published_at"), "site_domain": site_domain("url")}
    )
    predicate = col("published").isNotNull()
    if language is not None:
        predicate &= col("lang") == language
    # The provider's timestamps sort lexicographically, so compare strings to get Parquet predicate pushdown.
    if start is not None:
        predicate &= col("published_at") >= format_utc(start)
    if end is not None:
        predicate &= col("published_at") < format_utc(end)
    if source_ids is not None:
        predicate &= col("source.id").isin(list(source_ids))
    if exclude_domains:
        predicate &= domain.isNull() | ~domain.isin(list(exclude_domains))
    return items.filter(predicate)


def deduplicate_items(items: DataFrame) -> DataFrame:
    """Deduplicate by ``item_id``. Redeliveries are exact duplicates, so any copy can be kept."""
    return items.dropDuplicates(["item_id"])


def filter_listed_domains(items: DataFrame, directory: DataFrame) -> DataFrame:
    """Keep the selected items whose domain is in the outlet directory."""
    return skew_join(
        items, directory.select("site_domain"), ["site_domain"], "left_semi"
    )


def keyset_batches(
    items: DataFrame, page_size: int = PAGE_SIZE, quota: int = CALL_QUOTA
) -> DataFrame:
    """Paginate each day's selected items, newest first.

    The sort key is (time, id) rather than time alone, so items with the same timestamp are not lost
    at a page boundary. Pages beyond the call quota are flagged, not dropped.
    """
    dated = items.select(
        "item_id", "published", truncate_to_day("published").alias("publish_date")
    ).distinct()
    numbered = number_rows(
        dated, [desc("published"), desc("item_id")], ["publish_date"]
    )
    batch_no = floor(col("seq_no") / page_size) + 1
    return numbered.select(
        "item_id",
        "publish_date",
        batch_no.alias("batch_no"),
        (col("seq_no") % page_size + 1).cast("int").alias("batch_pos"),
        (batch_no <= quota).alias("within_quota"),
    )
