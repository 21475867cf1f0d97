"""Strict parsing of JSON Lines records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from kiosque.functions.columns import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Preserve null fields and microsecond precision so that files round-trip unchanged.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def parse_object_members(line: Column) -> Column:
    """Parse a line into ``array<struct<key, value>>``, or null if it is not exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped in
    an array that ends with a sentinel containing the line's hash. Any extra content either causes a
    syntax error or shifts the sentinel out of position.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped_json = concat(lit("["), line, lit(',{"seal":"'), sentinel, lit('"}]'))

    def extract_members(elements: Column) -> Column:
        is_single_object = (array_size(elements) == 2) & (
            get(elements, 1)["seal"] == sentinel
        )
        return when(is_single_object, map_entries(get(elements, 0)))

    return let(
        from_json(wrapped_json, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        extract_members,
    )


def get_member_text(members: Column, key: str) -> Column:
    """Return the string value of ``key`` from ``parse_object_members`` output, using its last occurrence."""
    return try_element_at(
        F.filter(members, lambda member: member["key"] == key), lit(-1)
    )["value"]


def parse_object(line: Column, schema: StructType) -> Column:
    """Parse a JSON object using ``schema``. Non-string values in string fields become compact JSON text."""
    return from_json(line, schema, _STRICT_JSON_OPTIONS)
