"""Build and audit the directory of outlet names and domains used as the crawl allowlist."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, lit, struct, when

from kiosque.functions.identity import site_domain
from kiosque.operators.feed import CRAWL_LANGUAGE
from kiosque.operators.joins import skew_join

# The provider's headline categories. If an outlet's domain differs between them, the later category takes precedence.
CATEGORIES = (
    "business",
    "entertainment",
    "general",
    "health",
    "science",
    "sports",
    "technology",
)


def get_latest_domains(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each outlet's latest non-null domain, along with the ``order_by`` columns."""
    outlets = records.select(
        col("source.name").alias("source_name"),
        site_domain("url").alias("site_domain"),
        *order_by,
    )
    return (
        outlets.dropna(subset=["source_name", "site_domain"])
        .groupBy("source_name")
        .agg(F.max(struct(*order_by, "site_domain")).alias("last"))
        .select("source_name", "last.*")
    )


def build_headline_directory(
    feed: DataFrame, language: str = CRAWL_LANGUAGE, country: str = "fr"
) -> DataFrame:
    """Build a directory of outlets and their domains from a country's top headlines."""
    headlines = feed.filter(
        (col("lang") == language)
        & (col("country") == country)
        & col("category").isin(*CATEGORIES)
    ).withColumn("category_no", array_position(lit(list(CATEGORIES)), col("category")))
    return get_latest_domains(headlines, ["category_no", "item_id"]).select(
        "source_name", "site_domain"
    )


def compare_directories(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the outlets in ``new`` with their ``old_domain`` and an ``outcome`` of added, changed or kept."""
    outcome = (
        when(col("old_domain").isNull(), "added")
        .when(col("old_domain") != col("site_domain"), "changed")
        .otherwise("kept")
    )
    old_domains = old.select("source_name", col("site_domain").alias("old_domain"))
    return new.join(old_domains, "source_name", "left").withColumn("outcome", outcome)


def find_unlisted_domains(
    feed: DataFrame, directory: DataFrame, language: str = CRAWL_LANGUAGE
) -> DataFrame:
    """Find feed domains missing from the crawl directory and flag those where a listed outlet publishes."""
    items = feed.filter(col("lang") == language).select(
        "item_id",
        site_domain("url").alias("site_domain"),
        col("source.name").alias("source_name"),
    )
    unmatched_items = skew_join(
        items.dropna(subset=["site_domain"]),
        directory.select("site_domain"),
        ["site_domain"],
        "left_anti",
    )
    outlet_counts = (
        unmatched_items.distinct().groupBy("site_domain", "source_name").count()
    )
    listed_outlets = directory.select("source_name", lit(True).alias("listed"))
    return (
        skew_join(outlet_counts, listed_outlets, ["source_name"], "left")
        .groupBy("site_domain")
        .agg(
            F.sum("count").alias("n_articles"),
            count("source_name").alias("n_sources"),
            (count("listed") > 0).alias("known_source"),
        )
    )
