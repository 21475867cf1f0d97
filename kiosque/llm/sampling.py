"""Deterministic, size-limited sampling of labelled texts for models trained in a single process."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from kiosque.operators.joins import skew_join


def balanced_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by ``doc_id`` hash, balanced across ``label`` as far as class sizes allow.

    Rows with a null label are excluded.
    """
    label_counts = df.groupBy("label").agg(count("*").alias("peers"))
    hash_fraction = pmod(xxhash64(lit(seed), "doc_id"), lit(1 << 52)) / (1 << 52)
    # Approximate each row's rank within its label, so rows far beyond the limit are filtered out during the scan.
    ranked = skew_join(df, label_counts, ["label"], frequency="peers").withColumn(
        "rank", hash_fraction * col("peers")
    )
    sample = (
        ranked.filter(col("rank") < 2 * max_rows)
        .orderBy("rank", *df.columns)
        .limit(max_rows)
    )
    return sample.select(*df.columns)


def collect_training_texts(
    sample: DataFrame, max_rows: int, max_chars: int
) -> pa.Table:
    """Collect ``text`` and ``label`` for up to ``max_rows`` rows, in an order that depends only on their content.

    Texts longer than ``max_chars`` are reduced to an excerpt of that length, at an offset derived from their hash.
    """
    text = make_valid_utf8(coalesce("text", lit("")))
    offset = pmod(F.hash(text), greatest(length(text) - max_chars + 1, lit(1)))
    excerpts = sample.select(
        substring(text, offset + 1, max_chars).alias("text"), "label"
    )
    return excerpts.orderBy(xxhash64("text"), "label").limit(max_rows).toArrow()
