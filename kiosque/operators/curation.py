"""Flatten, key and deduplicate landed records into curated articles."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    format_string,
    least,
    lit,
    sequence,
    sha2,
    substring_index,
)

from kiosque.errors import SchemaError
from kiosque.functions.identity import surrogate_key
from kiosque.functions.times import parse_utc
from kiosque.operators import validation
from kiosque.operators.ranking import keep_last_per_key
from kiosque.schemas import FOLDER_COLUMNS, RECORD_COLUMNS, TEXT_FIELDS
from kiosque.sources.landing import record_to_json
from kiosque.sources.scratch import materialize

# Columns that sort an archive table's records in ingestion order.
ARCHIVE_ORDER = (*FOLDER_COLUMNS, "record_id")

CURATED_COLUMNS = (
    "article_id",
    "source_id",
    "source_name",
    "author",
    *TEXT_FIELDS,
    "url",
    "url_to_image",
    "published_at",
)

_COPIES_PER_STEP = 100_000


class LoadResult(NamedTuple):
    """The output of a load: curated ``articles`` with their ``origin``, and the ``rejected`` input rows."""

    articles: DataFrame
    rejected: DataFrame


def article_key() -> Column:
    """Build the surrogate key from title and outlet. The URL changes too often to identify an article reliably."""
    return surrogate_key("title", "source.name")


def archive_origin(id_column: str) -> Column:
    """Build the lineage identifier of an archive table row, analogous to a landed line's ``origin``."""
    return format_string(
        "%s/%02d/%019d", col("landing_day").cast("string"), "landing_hour", id_column
    )


def curate(records: DataFrame, order_by: Sequence[str] = ARCHIVE_ORDER) -> DataFrame:
    """Drop records with invalid dates, flatten and key the rest, and keep the latest per article by ``order_by``."""
    flattened = records.filter(
        ~validation.is_invalid_date(col("published_at"))
    ).withColumns(
        {
            "article_id": article_key(),
            "source_id": col("source.id"),
            "source_name": col("source.name"),
            "published_at": parse_utc("published_at"),
        }
    )
    return keep_last_per_key(flattened.drop("source"), ["article_id"], order_by)


def load_records(records: DataFrame) -> LoadResult:
    """Load the parsed records of an archive table, rejecting those with an invalid date."""
    undeclared = sorted(
        set(records.columns) - {*ARCHIVE_ORDER, *RECORD_COLUMNS.values()}
    )
    if undeclared:
        raise SchemaError(f"landed records have undeclared columns: {undeclared}")
    records = records.withColumn("origin", archive_origin("record_id"))
    rejected = records.filter(validation.is_invalid_date(col("published_at"))).select(
        *FOLDER_COLUMNS,
        "origin",
        record_to_json().alias("raw_line"),
        lit(validation.BAD_DATE).alias("reason"),
        array().cast("array<string>").alias("unknown_fields"),
    )
    return LoadResult(curate(records).select(*CURATED_COLUMNS, "origin"), rejected)


def load_lines(lines: DataFrame) -> LoadResult:
    """Load raw lines from landed files with strict schema validation."""
    validated = materialize(validation.validate_lines(lines))
    articles = curate(validation.accepted_records(validated), ["origin"])
    # Files are always loaded in full, so later loads need only the file name to determine precedence.
    source_file = substring_index("origin", "/", 3).alias("origin")
    return LoadResult(
        articles.select(*CURATED_COLUMNS, source_file),
        build_quarantine_entries(validated),
    )


def build_quarantine_entries(validated: DataFrame) -> DataFrame:
    """Return the rejected lines, each with an ``origin`` that is independent of its folder's file layout.

    The ``origin`` combines the folder, the line's hash and its sequence number among duplicate lines.
    """
    columns = [*FOLDER_COLUMNS, "raw_line", "reason", "unknown_fields"]
    counts = validation.rejected_lines(validated).groupBy(*columns).count()
    # Generate sequence numbers in chunks to keep the arrays small, even for a line with a billion duplicates.
    chunk_start = explode(sequence(lit(1), "count", lit(_COPIES_PER_STEP)))
    seq_no = explode(
        sequence("first", least(col("first") + _COPIES_PER_STEP - 1, "count"))
    )
    day = col("landing_day").cast("string")
    origin = format_string(
        "%s/%02d/%s/%d", day, "landing_hour", sha2("raw_line", 256), "number"
    )
    return (
        counts.withColumn("first", chunk_start)
        .withColumn("number", seq_no)
        .select(*columns, origin.alias("origin"))
    )
