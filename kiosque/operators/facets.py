"""Facet counts of articles by keyword value and by week.

Search page ``requests`` filter by outlet with ``sources`` and by publish time with ``date_min``
and ``date_max``. Each facet applies the other facet's filter but never its own, so that selecting
a value does not hide the alternatives.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from kiosque.functions.analysis import ArticleAnalysis, Field
from kiosque.functions.columns import (
    null_safe_array_contains,
    matches_optional_filter,
    within_bounds,
)
from kiosque.functions.times import truncate_to_week
from kiosque.operators.joins import skew_join
from kiosque.operators.matching import match_empty_queries, has_query, match_any_term
from kiosque.operators.ranking import top_k
from kiosque.operators.text_index import TextIndex
from kiosque.sources.scratch import materialize

FACET_SIZE = 10

# Columns required on each match for filtering and facet counts.
FACETED_COLUMNS = ("source_name", "published_at")
FACETED_FIELDS = ("source_name", "title", "description")


def faceted_fields(stop_words: Iterable[str]) -> list[Field]:
    """Return the faceted search fields: outlet name as a keyword, title and description as French text."""
    return list(
        ArticleAnalysis(list(stop_words), field_names=FACETED_FIELDS).fields().values()
    )


def keyword_facets(
    articles: DataFrame, columns: Sequence[str], size: int = FACET_SIZE
) -> DataFrame:
    """Return each column's most frequent values, with ``n_other`` counting articles with any other value."""
    values = articles.unpivot([], list(columns), "facet", "facet_value").dropna()
    counts = values.groupBy("facet", "facet_value").agg(count("*").alias("n_articles"))
    top_values = top_k(
        counts, ["facet"], [desc("n_articles"), "facet_value"], size, "value_rank"
    )
    facet_totals = values.groupBy("facet").agg(count("*").alias("n_filled"))
    n_other = col("n_filled") - F.sum("n_articles").over(Window.partitionBy("facet"))
    return (
        top_values.join(broadcast(facet_totals), "facet")
        .withColumn("n_other", n_other)
        .drop("n_filled")
    )


def weekly_histogram(articles: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count dated articles per group and week, zero-filling gaps between each group's first and last week."""
    dated = articles.dropna(subset=["published_at"])
    by_week = dated.groupBy(
        *group_cols, truncate_to_week("published_at").alias("week_start")
    )
    return _fill_missing_weeks(by_week.agg(count("*").alias("n_articles")), group_cols)


def find_flagged_matches(index: TextIndex, requests: DataFrame) -> DataFrame:
    """Return each request's matching articles with filter flags. A request without a query matches all articles."""
    matches = match_any_term(index, requests.filter(has_query()), FACETED_COLUMNS)
    return add_filter_flags(
        matches.unionByName(match_empty_queries(index, requests, FACETED_COLUMNS)),
        requests,
    )


def add_filter_flags(matches: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``in_sources`` and ``in_dates`` flags indicating whether each match passes its request's filters."""
    filters = requests.select("request_id", "sources", "date_min", "date_max")
    return skew_join(matches, filters, ["request_id"]).select(
        *matches.columns,
        matches_optional_filter("source_name", "sources").alias("in_sources"),
        within_bounds("published_at", "date_min", "date_max").alias("in_dates"),
    )


def source_counts(matches: DataFrame) -> DataFrame:
    """Count the flagged matches within each request's date range, by outlet."""
    by_outlet = matches.filter("in_dates").groupBy(
        "request_id", "source_name", "in_sources"
    )
    return by_outlet.agg(count("*").alias("n_articles"))


def multi_select_source_facet(
    counts: DataFrame, requests: DataFrame, size: int = FACET_SIZE
) -> DataFrame:
    """Build the multi-select outlet facet from ``source_counts``: the top outlets plus all selected ones."""
    key_cols = ["request_id", "source_name"]
    outlet_counts = counts.select(*key_cols, "n_articles", lit(False).alias("chosen"))
    outlets = materialize(
        outlet_counts.union(
            requests.select("request_id", explode("sources"), lit(0), lit(True))
        )
        .dropna()
        .groupBy(*key_cols)
        .agg(F.sum("n_articles").alias("n_articles"), F.max("chosen").alias("selected"))
    )
    return (
        _top_sources(outlets, size)
        .filter(~col("selected"))
        .unionByName(outlets.filter("selected"))
    )


def source_and_week_facets(
    matches: DataFrame, requests: DataFrame, size: int = FACET_SIZE
) -> DataFrame:
    """Return the ``source_name`` and ``publishing_frequency`` facets of flagged matches in one DataFrame."""
    week = truncate_to_week("published_at").alias("week_start")
    counts = materialize(
        matches.groupBy(
            "request_id", "source_name", week, "in_sources", "in_dates"
        ).count()
    )

    def sum_counts(flag_col: str, facet_col: str) -> DataFrame:
        filtered = counts.filter(flag_col).dropna(subset=[facet_col])
        return filtered.groupBy("request_id", facet_col).agg(
            F.sum("count").alias("n_articles")
        )

    sources = _top_sources(sum_counts("in_dates", "source_name"), size)
    weeks = _fill_missing_weeks(sum_counts("in_sources", "week_start"), ["request_id"])
    facet_values = sources.unionByName(weeks, allowMissingColumns=True)

    is_week = col("week_start").isNotNull()
    overlap_start = greatest(col("week_start").cast("timestamp_ntz"), "date_min")
    week_selected = (
        coalesce("date_min", "date_max").isNotNull()
        & (truncate_to_week(overlap_start) == col("week_start"))
        & within_bounds(overlap_start, "date_min", "date_max")
    )
    filters = requests.select("request_id", "sources", "date_min", "date_max")
    return skew_join(facet_values, filters, ["request_id"]).select(
        "request_id",
        when(is_week, "publishing_frequency").otherwise("source_name").alias("facet"),
        coalesce(col("week_start").cast("string"), "source_name").alias("facet_value"),
        "n_articles",
        when(is_week, week_selected)
        .otherwise(null_safe_array_contains("source_name", "sources"))
        .alias("selected"),
    )


def _top_sources(counts: DataFrame, size: int) -> DataFrame:
    return top_k(
        counts, ["request_id"], [desc("n_articles"), "source_name"], size
    ).drop("rank")


def _fill_missing_weeks(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Fill gaps between weekly counts with zeros. Each window partition holds only one row per week."""
    next_week = lead("week_start").over(
        Window.partitionBy(*group_cols).orderBy("week_start")
    )
    gaps = counts.withColumn("gap", coalesce(datediff(next_week, "week_start"), lit(7)))
    return gaps.withColumn(
        "days", explode(sequence(lit(0), col("gap") - 7, lit(7)))
    ).select(
        *group_cols,
        date_add("week_start", "days").alias("week_start"),
        when(col("days") == 0, col("n_articles")).otherwise(0).alias("n_articles"),
    )
