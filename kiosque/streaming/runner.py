"""Micro-batch execution of streaming queries with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kiosque.sources.scratch import scratch_scope

# Spark local property holding the running query's ID. The ID is checkpointed, so it is stable across restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available input and stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch_id)`` with each micro-batch's new or updated rows.

        After a failure, Spark replays the last micro-batch with the same ``batch_id``. Table writes are
        idempotent per batch ID, which gives end-to-end exactly-once semantics.
        """

        def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                _QUERY_ID_PROPERTY
            )
            with scratch_scope():
                handler(batch_df, f"{query_id}-{epoch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode("update").option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()
