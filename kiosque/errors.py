"""Exceptions raised when data fails validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

MAX_ERROR_EXAMPLES = 20


class SchemaError(ValueError):
    """The columns do not match the table's declared schema."""


class StaleIndexError(RuntimeError):
    """An interrupted job left an index out of sync with its collection."""


class DataCheckError(RuntimeError):
    """Invalid rows were found in strict mode."""

    def __init__(self, description: str, count: int, examples: list[Row]):
        self.count = count
        self.examples = examples
        formatted_examples = "".join(f"\n  {example.asDict()}" for example in examples)
        super().__init__(f"{count} {description}:{formatted_examples}")


def raise_on_invalid_rows(invalid_df: DataFrame, description: str) -> None:
    """Raise ``DataCheckError`` with the row count and example rows if ``invalid_df`` is not empty."""
    examples = invalid_df.take(MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(description, invalid_df.count(), examples)
