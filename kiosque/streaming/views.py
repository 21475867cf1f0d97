"""Incrementally maintained streaming views. Their final contents do not depend on the order of the input."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_max,
    col,
    concat,
    count,
    date_from_unix_date,
    explode,
    length,
    lit,
    size,
    split,
    struct,
    transform,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from kiosque.functions.analysis import ALL_TEXT, word_analyzer
from kiosque.functions.columns import evaluate_once, matches_optional_filter
from kiosque.functions.times import truncate_to_day, parse_utc, truncate_to_week
from kiosque.operators.cooccurrence import seed_weights, top_seed_neighbours
from kiosque.operators.corpus import corpus_texts
from kiosque.operators.curation import ARCHIVE_ORDER, article_key
from kiosque.operators.directory import get_latest_domains
from kiosque.operators.feed import select_items
from kiosque.operators.sizing import repartition_if_small
from kiosque.operators.validation import is_invalid_date
from kiosque.operators.vectors import MIN_TOKEN_LENGTH
from kiosque.sources.scratch import materialize
from kiosque.sources.tables import KeyedTable, Table, TotalsTable
from kiosque.streaming.deliveries import DeduplicationStore
from kiosque.streaming.runner import StreamConfig
from kiosque.tasks.article_moves import (
    MOVE_SCHEMA,
    STATE_SCHEMA,
    last_records,
    move_article,
)

_ARRIVAL_SCHEMA = "landing_day date, landing_hour int, record_id bigint"


class IncrementalView(ABC):
    """Base class for views that are updated one micro-batch at a time."""

    def follow(self, stream_df: DataFrame, config: StreamConfig) -> StreamingQuery:
        """Start a streaming query that updates the view from ``stream_df``."""
        return config.start(self.prepare(stream_df), self.update)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply any stateful streaming transformations.

        State only advances when rows are consumed, so ``update`` must consume them even for a replayed batch.
        """
        return stream_df

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        """Apply a prepared micro-batch. Idempotent per ``batch_id``, even after a partial write."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the view as of the last completed batch."""


class DailyCounts(IncrementalView):
    """Deduplicated feed item counts by publish date and language. Late items count towards their publish date."""

    def __init__(self, spark: SparkSession, path: str):
        self._ledger = DeduplicationStore(spark, f"{path}/deliveries")
        schema = "publish_date date, lang string, n_articles bigint"
        self._counts = TotalsTable(spark, f"{path}/counts", schema, "n_articles")

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        items_df = select_items(batch_df).select(
            "item_id",
            "published_at",
            truncate_to_day("published").alias("publish_date"),
            "lang",
        )
        with self._ledger.taking_in(items_df, batch_id) as new_items_df:
            self._counts.add(
                new_items_df.groupBy("publish_date", "lang").agg(
                    count("*").alias("n_articles")
                ),
                batch_id,
            )

    def read(self) -> DataFrame:
        return self._counts.read()


class WeeklyCounts(IncrementalView):
    """Article counts by outlet and week. A republished article moves to the week of its latest record.

    Streaming state tracks each article's (week, outlet) cell, so a batch only touches the articles it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = "source_name string, week_start date, n_articles bigint"
        self._counts = TotalsTable(spark, f"{path}/counts", schema, "n_articles")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        week = unix_date(truncate_to_week(parse_utc("published_at")))
        records_df = stream_df.where(~is_invalid_date(col("published_at"))).select(
            article_key().alias("article_id"),
            unix_date("landing_day").alias("landing_day"),
            "landing_hour",
            "record_id",
            concat(week.cast("string"), lit(" "), "source.name").alias("cell"),
        )
        by_article = records_df.mapInPandas(last_records, records_df.schema).groupBy(
            "article_id"
        )
        return by_article.applyInPandasWithState(
            move_article, MOVE_SCHEMA, STATE_SCHEMA, "update", "NoTimeout"
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        deltas_df = materialize(
            batch_df.dropna().groupBy("cell").agg(F.sum("change").alias("n_articles"))
        )
        week, outlet = (split("cell", " ", 2)[i] for i in range(2))
        key_cols = [
            outlet.alias("source_name"),
            date_from_unix_date(week.cast("int")).alias("week_start"),
        ]
        self._counts.add(deltas_df.select(*key_cols, "n_articles"), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()


class SearchAlerts(IncrementalView):
    """Alerts for feed items that match all query terms and the outlet filter of a saved search.

    Streaming state deduplicates the alerts, so each (search, article) pair is emitted once.
    """

    def __init__(self, spark: SparkSession, path: str, requests_df: DataFrame):
        self._requests = requests_df
        self._alerts = Table(spark, path, "request_id bigint, article_id string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        query_terms = ALL_TEXT.query_terms(col("query_text"))
        # Use the longest query term as the join key, since it is likely to be the most selective.
        longest_term = array_max(
            transform(
                query_terms, lambda term: struct(length(term), term.alias("word"))
            )
        )["word"]
        searches_df = self._requests.select(
            "request_id",
            "sources",
            query_terms.alias("wanted"),
            longest_term.alias("word"),
        )
        items_df = stream_df.select(
            article_key().alias("article_id"),
            col("source.name").alias("source_name"),
            evaluate_once(held=array_distinct(ALL_TEXT.document_terms())),
        )
        candidates_df = items_df.withColumn("word", explode("held")).join(
            searches_df, "word"
        )
        is_match = (
            size(array_except("wanted", "held")) == 0
        ) & matches_optional_filter("source_name", "sources")
        return (
            candidates_df.where(is_match)
            .select("request_id", "article_id")
            .dropDuplicates()
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        self._alerts.append(materialize(batch_df), batch_id)
        self._alerts.compact_if_fragmented()

    def read(self) -> DataFrame:
        return self._alerts.read()


class OutletDomains(IncrementalView):
    """The latest domain for each outlet by landing order, which may differ from stream arrival order."""

    def __init__(self, spark: SparkSession, path: str):
        self._outlets = KeyedTable(
            spark,
            path,
            f"source_name string, site_domain string, {_ARRIVAL_SCHEMA}",
            ["source_name"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_latest_domains(stream_df, ARCHIVE_ORDER)

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        self._outlets.upsert(materialize(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._outlets.read().select(
            "source_name", "site_domain", col("landing_day").alias("last_day")
        )


class WatchedWordAssociations(IncrementalView):
    """The top co-occurring terms for each watched word in a growing corpus."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        watched_words: Iterable[str],
        stop_words: Iterable[str] = (),
    ):
        self._seeds = spark.range(1).select(
            explode(lit(sorted(set(watched_words)))).alias("term")
        )
        self._analyzer = word_analyzer(stop_words, MIN_TOKEN_LENGTH)
        self._weights = TotalsTable(
            spark, path, "term string, neighbour string, weight bigint", "weight"
        )

    def update(self, batch_df: DataFrame, batch_id: str) -> None:
        terms = self._analyzer(col("full_text"))
        self._weights.add(
            seed_weights(
                corpus_texts(repartition_if_small(batch_df)),
                "record_id",
                terms,
                self._seeds,
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return top_seed_neighbours(self._weights.read())
