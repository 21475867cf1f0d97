"""Executor-side functions for ``WeeklyCounts``: track the (week, outlet) cell each article is counted in."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = "landing_day int, landing_hour int, record_id bigint, cell string"
MOVE_SCHEMA = "cell string, change int"

_ARRIVAL_COLUMNS = ["landing_day", "landing_hour", "record_id"]


def last_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep the latest record per article in each batch, so heavily duplicated articles do not skew the shuffle."""
    for batch in batches:
        yield batch.sort_values(_ARRIVAL_COLUMNS).drop_duplicates(
            "article_id", keep="last"
        )


def move_article(
    article: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """On a newer record, update the state and emit +1 for the new cell and -1 for the previous one (null if none)."""
    latest = max(
        record
        for batch in batches
        for record in zip(
            *(batch[name].tolist() for name in [*_ARRIVAL_COLUMNS, "cell"])
        )
    )
    previous = state.getOption
    if previous is None or tuple(previous[:-1]) < latest[:-1]:
        state.update(latest)
        yield pd.DataFrame(
            {"cell": [latest[-1], previous and previous[-1]], "change": [1, -1]}
        )
