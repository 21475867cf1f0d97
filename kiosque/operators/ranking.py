"""Ranking and row numbering that avoid shuffling an entire group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from kiosque.functions.columns import ColumnOrName
from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize

# Up to this rank, Spark limits each group before the shuffle (spark.sql.optimizer.windowGroupLimitThreshold).
TRIMMED_RANKS = 1000

# The low bits of monotonically_increasing_id hold the row index within a partition.
_ROW_COUNTER_MASK = (1 << 33) - 1


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group sorted by ``order_by``, with a 1-based rank in ``rank_col``.

    Each task emits at most ``k`` rows per group, so a huge group costs no more than a small one.
    """
    if k > TRIMMED_RANKS:
        ranked = number_rows(df, order_by, group_cols, rank_col, start=1)
        return ranked.filter(col(rank_col) <= k).withColumn(
            rank_col, col(rank_col).cast("int")
        )
    if not group_cols:
        df = df.orderBy(*order_by).limit(k)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def keep_last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``key_cols``, keeping the row that sorts last by the ``order_by`` columns."""
    return top_k(df, key_cols, [desc(column) for column in order_by], 1, "_rank").drop(
        "_rank"
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    group_cols: Sequence[str] = (),
    name: str = "seq_no",
    start: int = 0,
) -> DataFrame:
    """Assign consecutive row numbers per group, or globally. ``order_by`` must define a total order.

    Rows are range-partitioned, sorted and counted within each partition. Only the counts, one per
    partition and group, go through a window to compute each partition's starting offset.
    """
    row_index = monotonically_increasing_id().bitwiseAND(_ROW_COUNTER_MASK)
    ordered = df.orderBy(*group_cols, *order_by).withColumns(
        {"_range": spark_partition_id(), "_row": row_index}
    )
    # Range boundaries are sampled, so materialize to ensure both uses below see the same partitioning.
    ordered = materialize(ordered).withColumn("_piece", struct(*group_cols, "_range"))

    partition_stats = ordered.groupBy("_piece").agg(
        count("*").alias("_size"), F.min("_row").alias("_first")
    )
    cumulative_window = Window.partitionBy(
        *(f"_piece.{column}" for column in group_cols)
    ).orderBy("_piece._range")
    offset = (
        F.sum("_size").over(cumulative_window) - col("_size") - col("_first") + start
    )
    offsets = partition_stats.select("_piece", "_size", offset.alias("_offset"))
    with_offsets = skew_join(ordered, offsets, ["_piece"], frequency="_size")
    return with_offsets.select(*df.columns, (col("_row") + col("_offset")).alias(name))
