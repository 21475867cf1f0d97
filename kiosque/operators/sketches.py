"""Approximate aggregations using mergeable sketches, for tables where exact counting would shuffle too much."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from kiosque.functions.columns import ColumnOrName, as_column
from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import top_k
from kiosque.sources.scratch import materialize

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
HLL_PRECISION = 14

# The error of a frequent-items sketch that tracks m values is at most this factor times total / m.
_FREQUENT_ITEMS_ERROR = 3.5

# Frequent-items sketches are large, so per-task sketches are first merged into this many intermediate ones.
_MERGE_BRANCHES = 256


def approx_frequent_values(
    df: DataFrame, group: str, value: str, k: int, error: float
) -> DataFrame:
    """Return the ``k`` most frequent values per non-null group, each ``estimate`` within ``error`` * group size.

    A sketch reports only values whose frequency exceeds its error bound. Groups too uniformly
    distributed for that fall back to exact counts, so no group's result is incomplete.
    """
    df = df.select(group, value).dropna()
    capacity = max(k, math.ceil(_FREQUENT_ITEMS_ERROR / error))
    sketch = call_function("approx_top_k_accumulate", col(value), lit(capacity))
    merged = call_function("approx_top_k_combine", col("sketch"), lit(capacity))
    sketches = materialize(
        df.withColumn("_branch", spark_partition_id() % _MERGE_BRANCHES)
        .groupBy(group, "_branch")
        .agg(sketch.alias("sketch"), count("*").alias("count"))
        .groupBy(group)
        .agg(
            call_function("approx_top_k_estimate", merged, lit(k)).alias("leading"),
            F.sum("count").alias("total"),
        )
    )

    top_k_total = aggregate(
        "leading", lit(0).cast("long"), lambda acc, entry: acc + entry["count"]
    )
    is_complete = (size("leading") == k) | (
        (top_k_total == col("total")) & (col("total") <= capacity)
    )
    estimates = sketches.filter(is_complete).select(
        group, inline("leading").alias(value, "estimate")
    )
    incomplete = sketches.filter(~is_complete).select(group)
    if incomplete.isEmpty():
        return estimates
    counts = (
        skew_join(df, incomplete, [group], "left_semi")
        .groupBy(group, value)
        .agg(count("*").alias("estimate"))
    )
    return estimates.unionByName(
        top_k(counts, [group], [desc("estimate"), value], k).drop("rank")
    )


def distinct_counts(
    df: DataFrame, group: str, values: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Estimate distinct counts of non-null ``values`` per group, plus a grand total row whose group is null."""
    sketches = df.groupBy(group).agg(
        *(_distinct_sketch(value).alias(name) for name, value in values.items())
    )
    overall = sketches.agg(*(hll_union_agg(name).alias(name) for name in values))
    return sketches.unionByName(overall, allowMissingColumns=True).select(
        group, *(_estimate(col(name)).alias(name) for name in values)
    )


def distinct_growth(df: DataFrame, period: str, value: str) -> DataFrame:
    """Estimate distinct counts ``in_period`` and cumulatively (``so_far``). The window holds one sketch per period."""
    sketches = df.groupBy(period).agg(_distinct_sketch(value).alias("sketch"))
    cumulative_window = Window.orderBy(period).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        period,
        _estimate(col("sketch")).alias("in_period"),
        _estimate(hll_union_agg("sketch").over(cumulative_window)).alias("so_far"),
    )


def approx_quantiles(
    df: DataFrame,
    group: str,
    value: Column,
    probabilities: Mapping[str, float],
    error: float = 0.001,
) -> DataFrame:
    """Return each group's exact ``count`` and named quantiles, with a relative rank error of at most ``error``."""
    quantiles = percentile_approx(
        value, list(probabilities.values()), math.ceil(1 / error)
    )
    summary = df.groupBy(group).agg(
        count(value).alias("count"), quantiles.alias("found")
    )
    return summary.select(
        group,
        "count",
        *(col("found")[i].alias(name) for i, name in enumerate(probabilities)),
    )


def _distinct_sketch(value: ColumnOrName) -> Column:
    # The HLL sketch ignores empty strings, so hash the values first to make sure they are counted.
    return hll_sketch_agg(
        when(as_column(value).isNotNull(), xxhash64(value)), HLL_PRECISION
    )


def _estimate(sketch: Column) -> Column:
    return coalesce(hll_sketch_estimate(sketch), lit(0))
