"""Assign documents to shards using consistent hashing with bounded loads.

Each shard has many virtual nodes on a hash ring. A document maps to the first node at or after the hash of
its id, and overflows clockwise while that node's shard is full. No shard exceeds its capacity, and few
documents are reassigned when the input or the number of shards changes.

The documents between two adjacent nodes form an *arc* and probe the same sequence of nodes. Spark therefore
only counts the rows per arc and ranks the documents by ring position; overflow is computed from the counts.

Copies of a document upsampled by source mixing hash to the same point. To keep them from being read
consecutively, each shard's slots are split into contiguous ranges (*lanes*) that are filled round-robin.
"""

from __future__ import annotations

import math
from collections import deque
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, spark_partition_id, xxhash64

from kiosque.functions.columns import row_hash
from kiosque.llm.arrays import sizes_to_bounds, mix64
from kiosque.llm.frames import pack_columns, unpack_columns
from kiosque.llm.texts import struct_column
from kiosque.operators.ranking import number_rows

VIRTUAL_NODES = 512
LANES = 8


class HashRing(NamedTuple):
    """The sorted ring positions (``points``) of all virtual nodes, and the shard that owns each node."""

    points: np.ndarray
    shards: np.ndarray


class _AssignmentRuns(NamedTuple):
    """Runs of consecutive ranks assigned to one shard, each run's offset in its shard, and final shard row counts."""

    first_ranks: np.ndarray
    shards: np.ndarray
    first_arrivals: np.ndarray
    shard_loads: np.ndarray


def build_ring(n_shards: int, virtual_nodes: int = VIRTUAL_NODES) -> HashRing:
    """Build the hash ring. Positions depend only on shard and replica index, so adding shards never moves a node."""
    shards, replicas = np.divmod(np.arange(n_shards * virtual_nodes), virtual_nodes)
    points = mix64(shards << 32 | replicas).view(np.int64)
    order = np.argsort(points)
    return HashRing(points[order], shards[order])


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add a zero-based ``shard`` and a ``slot``, the row's position within the shard, numbered without gaps.

    Without ``slack``, shard row counts differ by at most one. With it, a shard may exceed the mean by that
    fraction, and fewer rows overflow. Rows with a null or duplicate ``doc_id`` hash to the same point and
    overflow normally; up to ``LANES`` of them get widely spaced slots. Empty input produces empty output.
    The result does not depend on the order or partitioning of the rows.
    """
    if n_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "n_shards and virtual_nodes must be positive, and slack must not be negative"
        )
    ring = build_ring(n_shards, virtual_nodes)
    # The last sort key only breaks ties between identical rows, so they can be spread across range partitions.
    sort_keys = {
        "point": xxhash64("doc_id"),
        "digest": row_hash(documents),
        "origin": spark_partition_id(),
    }
    ranked = number_rows(
        pack_columns(documents, **sort_keys), list(sort_keys), name="rank"
    )

    arc_counts = _count_rows_per_arc(documents, ring)
    runs = _assign_with_overflow(
        ring, arc_counts, _shard_capacities(int(arc_counts.sum()), n_shards, slack)
    )

    @arrow_udf("shard int, slot long")
    def lookup_assignment(rank: pa.Array) -> pa.Array:
        ranks = rank.to_numpy()
        run_ids = np.searchsorted(runs.first_ranks, ranks, "right") - 1
        shards = runs.shards[run_ids]
        offsets = runs.first_arrivals[run_ids] + ranks - runs.first_ranks[run_ids]
        return struct_column(
            shard=shards.astype(np.int32),
            slot=_assign_slots(offsets, runs.shard_loads[shards]),
        )

    return unpack_columns(
        ranked.withColumn("place", lookup_assignment("rank")),
        shard=col("place.shard"),
        slot=col("place.slot"),
    )


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Each file holds consecutive slots in order."""
    ordered = sharded.orderBy("shard", "slot")
    ordered.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def _count_rows_per_arc(documents: DataFrame, ring: HashRing) -> np.ndarray:
    """Count the documents in the arc ending at each node, with a final entry for those past the last node."""

    @arrow_udf("long")
    def lookup_arc(points: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(ring.points, points.to_numpy()))

    counts = (
        documents.select(lookup_arc(xxhash64("doc_id")).alias("arc"))
        .groupBy("arc")
        .count()
        .toArrow()
    )
    arc_counts = np.zeros(len(ring.points) + 1, np.int64)
    arc_counts[counts["arc"].to_numpy()] = counts["count"].to_numpy()
    return arc_counts


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil(n_rows * (1 + slack) / n_shards)] * n_shards
    return [
        n_rows // n_shards + (shard < n_rows % n_shards) for shard in range(n_shards)
    ]


def _assign_with_overflow(
    ring: HashRing, arc_counts: np.ndarray, capacities: list[int]
) -> _AssignmentRuns:
    """Assign each arc's rows to shards, overflowing clockwise when a shard is at capacity.

    Every arc tries its own node first, so overflow from other arcs never displaces rows from their primary shard.
    """
    starts = sizes_to_bounds(arc_counts).tolist()
    shard_by_node = ring.shards.tolist()
    pending = deque(
        (arc, starts[arc], starts[arc + 1])
        for arc in np.flatnonzero(arc_counts).tolist()
    )
    shard_loads, runs = [0] * len(capacities), []
    while pending:
        node, start, end = pending.popleft()
        shard = shard_by_node[node % len(shard_by_node)]
        if n_assigned := min(end - start, capacities[shard] - shard_loads[shard]):
            runs.append((start, shard, shard_loads[shard]))
            shard_loads[shard] += n_assigned
        if start + n_assigned < end:
            pending.append((node + 1, start + n_assigned, end))
    return _AssignmentRuns(
        *np.array(sorted(runs), np.int64).reshape(-1, 3).T,
        np.array(shard_loads, np.int64),
    )


def _assign_slots(offsets: np.ndarray, shard_loads: np.ndarray) -> np.ndarray:
    """Map row offsets within a shard to slots, round-robin across lanes. The first lanes may hold one extra row."""
    lane_offsets, lanes = np.divmod(offsets, LANES)
    lane_sizes, remainders = np.divmod(shard_loads, LANES)
    return lanes * lane_sizes + np.minimum(lanes, remainders) + lane_offsets
