"""DataFrame helpers for passing input rows through operators, regardless of their ids and column names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64


def pack_columns(documents: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct to avoid name collisions, and add ``extra_cols``."""
    return documents.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_cols.items()),
    )


def unpack_columns(
    packed: DataFrame, *result_names: str, **computed_cols: Column
) -> DataFrame:
    """Unpack the ``row`` struct and append result columns, which replace packed columns of the same name."""
    result_cols = {name: col(name) for name in result_names} | computed_cols
    passthrough_names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    columns = {name: col("row")[name] for name in passthrough_names} | result_cols
    return packed.select(*(column.alias(name) for name, column in columns.items()))


def document_key() -> Column:
    """Build a join key that tolerates null or duplicate ``doc_id``. Rows that share a key have the same text."""
    # A nullable digest keeps the key's type the same when read back, so joins avoid a cast and a second shuffle.
    digest = when(col("text").isNotNull(), xxhash64("text"))
    return struct(col("doc_id").alias("doc_id"), digest.alias("digest"))


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Select each document's ``key`` and its ``text`` as UTF-8 bytes."""
    return documents.select(
        document_key().alias("key"), col("text").cast("binary").alias("text")
    )


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Pack ``documents`` and left join them with ``results`` on ``key``.

    Materialize ``results`` first, so Spark knows whether they are small enough to broadcast and can
    otherwise split partitions skewed by heavily duplicated rows.
    """
    return pack_columns(documents, key=document_key()).join(results, "key", "left")


def key_field_ddl(df: DataFrame) -> str:
    """Return the DDL field definition of the ``key`` column."""
    return f"key {df.schema['key'].dataType.simpleString()}"
