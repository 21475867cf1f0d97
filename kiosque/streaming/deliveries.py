"""Deduplication of feed items across micro-batches, no matter how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from kiosque.operators.feed import deduplicate_items
from kiosque.sources.scratch import materialize
from kiosque.sources.tables import Table

# Maximum number of distinct publish days to push down as a filter when reading processed IDs.
_MAX_PUSHED_DAYS = 1000


class DeduplicationStore:
    """Tracks the IDs of items that a stream has already processed.

    A watermark would miss late duplicates, and without one the streaming state would grow unbounded.
    IDs are stored in a table instead. Duplicates share the original's publish day, so each batch only
    needs to read the IDs for the days it contains.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._taken = Table(spark, path, "item_id bigint, day string")

    @contextmanager
    def taking_in(self, items: DataFrame, batch_id: str) -> Iterator[DataFrame]:
        """Yield unseen ``items``, deduplicated, and record their IDs if the block succeeds.

        Every item must have a publish date.
        """
        new_items = materialize(deduplicate_items(items))
        day = substring("published_at", 1, 10).alias("day")
        if self._taken.exists():
            processed_ids = self._taken.read()
            days = [
                row.day
                for row in new_items.select(day).distinct().take(_MAX_PUSHED_DAYS + 1)
            ]
            if len(days) <= _MAX_PUSHED_DAYS:
                processed_ids = processed_ids.filter(col("day").isin(days))
            new_items = materialize(
                new_items.join(processed_ids, "item_id", "left_anti")
            )
        yield new_items
        self._taken.append(
            new_items.select("item_id", day).sortWithinPartitions("day"), batch_id
        )
        self._taken.compact_if_fragmented()
