"""Small helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DataType, StructType

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression referenced inside an array lambda is otherwise re-evaluated for every element.
    """
    return transform(array(value), body)[0]


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters do not recompute them.

    Catalyst inlines an expression into every filter it pushes down, but a generator acts as a
    barrier to predicate pushdown.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def null_safe_array_contains(value: ColumnOrName, array_col: ColumnOrName) -> Column:
    """Check whether ``array_col`` contains ``value``, returning false instead of null if either is null."""
    return coalesce(array_contains(array_col, as_column(value)), lit(False))


def matches_optional_filter(
    value: ColumnOrName, allowed_values: ColumnOrName
) -> Column:
    """Check whether ``value`` is in ``allowed_values``. A null or empty array matches everything."""
    return (
        coalesce(array_size(allowed_values), lit(0)) == 0
    ) | null_safe_array_contains(value, allowed_values)


def within_bounds(
    value: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName
) -> Column:
    """Check ``value`` against inclusive bounds. Null bounds are ignored; a null value fails any non-null bound."""
    value = as_column(value)
    lower = as_column(lower)
    upper = as_column(upper)
    in_range = (lower.isNull() | (value >= lower)) & (upper.isNull() | (value <= upper))
    return coalesce(in_range, lit(False))


def row_hash(df: DataFrame, seed: int = 0) -> Column:
    """Hash each row, excluding maps and variants, which Spark cannot hash."""
    return xxhash64(
        lit(seed),
        *_hashable_parts(struct(*map(_quote_identifier, df.columns)), df.schema),
    )


def _hashable_parts(value: Column, data_type: DataType) -> list[Column]:
    if (
        "map<" not in data_type.simpleString()
        and "variant" not in data_type.simpleString()
    ):
        return [value]
    fields = data_type.fields if isinstance(data_type, StructType) else []
    return [
        part
        for field in fields
        for part in _hashable_parts(value[field.name], field.dataType)
    ]


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
