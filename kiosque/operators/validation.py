"""Strict schema validation for lines and records in the landing zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    lit,
    size,
    sort_array,
    trim,
    when,
)

from kiosque.functions.columns import evaluate_once
from kiosque.functions.json_lines import (
    get_member_text,
    parse_object_members,
    parse_object,
)
from kiosque.functions.times import parse_utc
from kiosque.schemas import RAW_ARTICLE, RECORD_COLUMNS

ACCEPTED = "accepted"
BLANK = "blank"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
BAD_SOURCE = "bad_source"
BAD_DATE = "bad_date"


def is_invalid_date(text: Column) -> Column:
    """Check whether a publish time is present but not a valid UTC timestamp. Nulls are allowed."""
    return text.isNotNull() & parse_utc(text).isNull()


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a ``record`` and validate it against the schema.

    ``outcome`` is the first matching status, in order: blank, malformed (not exactly one JSON object),
    unknown_field, bad_source (neither an object nor null), bad_date, accepted. ``unknown_fields``
    lists the undeclared keys in code-point order.
    """
    line = col("raw_line")
    members = col("members")
    record = col("record")
    parsed = lines.select(
        "*",
        evaluate_once(
            members=parse_object_members(line), record=parse_object(line, RAW_ARTICLE)
        ),
    )
    keys = coalesce(members["key"], array())
    unknown_fields = sort_array(array_except(keys, lit(RAW_ARTICLE.fieldNames())))
    outcome = (
        when(trim(line) == "", BLANK)
        .when(members.isNull(), MALFORMED)
        .when(size(unknown_fields) > 0, UNKNOWN_FIELD)
        .when(
            record["source"].isNull() & get_member_text(members, "source").isNotNull(),
            BAD_SOURCE,
        )
        .when(is_invalid_date(record["publishedAt"]), BAD_DATE)
        .otherwise(ACCEPTED)
    )
    return parsed.withColumns(
        {"outcome": outcome, "unknown_fields": unknown_fields}
    ).drop("members")


def accepted_records(validated_lines: DataFrame) -> DataFrame:
    """Return the records that pass strict schema validation."""
    return _extract_records(validated_lines.filter(col("outcome") == ACCEPTED))


def parseable_records(validated_lines: DataFrame) -> DataFrame:
    """Return the records of all lines that parse as JSON objects, ignoring unknown keys."""
    return _extract_records(
        validated_lines.filter(~col("outcome").isin(BLANK, MALFORMED))
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines that are neither accepted nor blank, with their rejection ``reason``."""
    rejected = validated_lines.filter(~col("outcome").isin(ACCEPTED, BLANK))
    return rejected.withColumnRenamed("outcome", "reason").drop("record")


def _extract_records(validated_lines: DataFrame) -> DataFrame:
    fields = {column: col("record")[key] for key, column in RECORD_COLUMNS.items()}
    return validated_lines.withColumns(fields).drop(
        "raw_line", "record", "outcome", "unknown_fields"
    )
