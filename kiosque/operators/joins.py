"""Joins that handle data skew by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from kiosque.functions.columns import row_hash
from kiosque.operators.sizing import fits_broadcast
from kiosque.sources.scratch import materialize

# A key with more rows than this is split across several tasks.
ROWS_PER_SHARD = 200_000
MAX_SPLIT_KEYS = 1_000_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    frequency: str | None = None,
) -> DataFrame:
    """Join a large ``left`` table with skewed keys to a ``right`` table with few rows per key.

    ``right`` is broadcast if it is small enough. Otherwise each hot key of ``left`` is salted into
    shards, and the key's ``right`` rows are replicated to every shard. Hot keys are found by counting,
    unless ``frequency`` names a column of ``right`` that already holds each key's row count in ``left``.
    ``how`` must be an inner, left, left semi or left anti join.
    """
    on = list(on)
    if fits_broadcast(right):
        return left.join(broadcast(right), on, how)
    # Size estimates for derived DataFrames are conservative; materialize to get the actual size.
    right = materialize(right)
    if fits_broadcast(right):
        return left.join(broadcast(right), on, how)

    key_hash = xxhash64(*on).alias("_key")
    left_cols = left.columns
    if frequency:
        hot_keys = (
            right.filter(col(frequency) > ROWS_PER_SHARD)
            .groupBy(key_hash)
            .agg(F.max(frequency).alias("count"))
        )
    else:
        # Add a unique row ID so that even exact duplicates are spread across shards.
        left = materialize(left.withColumn("_number", monotonically_increasing_id()))
        hot_keys = left.groupBy(key_hash).count().filter(col("count") > ROWS_PER_SHARD)
    shard_counts = materialize(
        hot_keys.select("_key", ceil(col("count") / ROWS_PER_SHARD).alias("_shards"))
    )
    # Broadcast only the hash and shard count of the hottest keys. Other keys still join, in one shard each.
    top_hot_keys = broadcast(
        shard_counts.orderBy(desc("_shards"), "_key").limit(MAX_SPLIT_KEYS)
    )

    def with_shard_count(df: DataFrame) -> DataFrame:
        return (
            df.select("*", key_hash)
            .join(top_hot_keys, "_key", "left")
            .fillna({"_shards": 1})
        )

    salt = pmod(row_hash(left), "_shards")
    all_salts = explode(sequence(lit(0).cast("long"), col("_shards") - 1))
    salted_left = with_shard_count(left).select(*left_cols, salt.alias("_shard"))
    replicated_right = with_shard_count(right).select(
        *right.columns, all_salts.alias("_shard")
    )
    return salted_left.join(replicated_right, [*on, "_shard"], how).drop("_shard")
