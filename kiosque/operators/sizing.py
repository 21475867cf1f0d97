"""Broadcast and partitioning heuristics based on estimated DataFrame size."""

from __future__ import annotations

from pyspark.sql import DataFrame

MEGABYTE = 1024 * 1024

# Typical size of a Parquet row group, the smallest unit a scan can be split into.
_ROW_GROUP_BYTES = 128 * MEGABYTE

# Spark's size estimates ignore the rows added by explode, so assume the output grows by this factor.
_EXPANSION_FACTOR = 100


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = _estimate_size_bytes(df)
    return size * _EXPANSION_FACTOR <= limit or (
        size <= limit and "Generate " not in _get_optimized_plan(df).toString()
    )


def task_count(df: DataFrame, bytes_per_task: int = MEGABYTE) -> int:
    """Return the number of tasks for work that is far more expensive than the size of ``df`` suggests.

    Uses at least one task per core, scaling up to ``spark.sql.shuffle.partitions`` for large inputs.
    """
    spark = df.sparkSession
    n_tasks = min(
        _estimate_size_bytes(df) // bytes_per_task,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return max(n_tasks, spark.sparkContext.defaultParallelism)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has less than one row group per core. Larger scans are not shuffled."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if _estimate_size_bytes(df) < n_cores * _ROW_GROUP_BYTES
        else df
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate: the file size for a scan, or a conservative estimate after a join."""
    return int(str(_get_optimized_plan(df).stats().sizeInBytes()))


def _get_optimized_plan(df: DataFrame):
    return df._jdf.queryExecution().optimizedPlan()
