"""Text concatenation, tokenization and term frequencies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    concat_ws,
    get,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from kiosque.functions.columns import ColumnOrName, as_column, let

# String representation of null in article keys and annotation tasks.
NULL_PLACEHOLDER = "None"

WORD_CHARACTER = r"[\p{L}\p{N}_]"


def concat_fields(
    *fields: ColumnOrName, separator: str = "\n", null_as: str = ""
) -> Column:
    """Concatenate fields into one string, replacing nulls with ``null_as`` where ``concat_ws`` would skip them."""
    parts = (
        coalesce(as_column(field).cast("string"), lit(null_as)) for field in fields
    )
    return concat_ws(separator, *parts)


def words(text: ColumnOrName, min_length: int = 1) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and underscores, in order. Null yields no tokens."""
    # The dotted capital I is the only letter whose lowercase form has a combining mark, which would split the token.
    lowercased = lower(replace(coalesce(text, lit("")), lit("İ"), lit("i")))
    return regexp_extract_all(lowercased, lit(f"{WORD_CHARACTER}{{{min_length},}}"), 0)


def count_terms(terms: Column) -> Column:
    """Return per-row term frequencies as ``array<struct<term, tf>>``, in code-point order."""

    def count_sorted_terms(sorted_terms: Column) -> Column:
        return _runs(
            sorted_terms,
            lambda start, size: struct(
                sorted_terms[start].alias("term"), size.alias("tf")
            ),
        )

    return let(sort_array(terms), count_sorted_terms)


def locate_terms(terms: Column) -> Column:
    """Return term frequencies like ``count_terms``, plus each term's zero-based ``positions`` in ascending order."""

    def build_postings(pairs: Column) -> Column:
        def build_posting(start: Column, size: Column) -> Column:
            positions = F.slice(pairs, start + 1, size)["position"]
            return struct(
                pairs[start]["term"].alias("term"),
                size.alias("tf"),
                positions.alias("positions"),
            )

        return let(
            pairs["term"], lambda sorted_terms: _runs(sorted_terms, build_posting)
        )

    term_positions = transform(
        terms, lambda term, index: struct(term.alias("term"), index.alias("position"))
    )
    return let(sort_array(term_positions), build_postings)


def _runs(sorted_values: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, size)`` to each run of equal values in a sorted array."""
    boundaries = transform(
        sorted_values,
        lambda value, i: when(~value.eqNullSafe(get(sorted_values, i - 1)), i),
    )

    def map_runs(starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: func(
                start, coalesce(get(starts, i + 1), F.size(sorted_values)) - start
            ),
        )

    return let(array_compact(boundaries), map_runs)
