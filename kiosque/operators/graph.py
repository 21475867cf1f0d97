"""Graph algorithms over edge tables with the columns ``src`` and ``dst``."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from kiosque.operators.joins import ROWS_PER_SHARD, skew_join
from kiosque.sources.scratch import materialize, materialized, release
from kiosque.tasks.union_find import local_roots

DAMPING = 0.85
PAGERANK_ITERATIONS = 20

# PageRank materializes its scores at this interval to keep query plans short.
_ITERATIONS_PER_PLAN = 5


@materialized
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, the smallest node in that component.

    Each pass runs union-find within every partition, then continues on the much smaller graph that
    connects the roots assigned to a node in different partitions. Edges are partitioned by a randomly
    chosen endpoint, so even a long chain shrinks by a constant factor per pass, and rebalancing
    splits the edges of high-degree nodes.
    """
    node_type = edges.schema["src"].dataType.simpleString()
    levels = []
    for level in count():
        partition_key = greatest(
            xxhash64(lit(level), "src"), xxhash64(lit(level), "dst")
        )
        partitioned = edges.select("src", "dst", partition_key.alias("owner")).hint(
            "rebalance", "owner"
        )
        sorted_edges = partitioned.sortWithinPartitions("owner").drop("owner")
        forests = sorted_edges.mapInArrow(
            local_roots, f"node {node_type}, root {node_type}"
        )
        # A node has at most one root per chunk of a partition.
        roots = materialize(
            forests.groupBy("node").agg(sort_array(collect_set("root")).alias("roots"))
        )
        root = col("roots")[0]
        levels.append(roots.select("node", root.alias("component")))
        unmerged = roots.filter(size("roots") > 1)
        if unmerged.isEmpty():
            return reduce(_relabel, reversed(levels))
        edges = unmerged.select(
            root.alias("src"), explode(array_remove("roots", root)).alias("dst")
        ).distinct()


def label_components(rows: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of the node in ``node_col``. An isolated node is its own component."""
    return _relabel(
        connected_components(edges), rows.withColumn("component", col(node_col))
    )


def with_group_size(rows: DataFrame, group_col: str, size_col: str) -> DataFrame:
    """Add each group's row count as ``size_col``, without requiring a whole group to fit in one task."""
    rows = materialize(rows)
    sizes = rows.groupBy(group_col).agg(F.count("*").alias(size_col))
    return skew_join(rows, sizes, [group_col], frequency=size_col).select(
        *rows.columns, size_col
    )


@materialized
def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = PAGERANK_ITERATIONS
) -> DataFrame:
    """Compute the weighted PageRank ``score`` and ``n_neighbours`` of each ``node``.

    ``edges`` must have a ``weight`` and include both directions of every edge. Isolated nodes distribute
    their score over all nodes; they all have the same score, so it is tracked as a single scalar.
    """
    edges = materialize(edges)
    by_node = edges.groupBy(col("src").alias("node"))
    degrees = materialize(
        by_node.agg(F.count("*").alias("n_neighbours"), F.sum("weight").alias("total"))
    )
    n_nodes = max(nodes.count(), 1)
    n_isolated = n_nodes - degrees.count()

    # Shard the edges of a high-degree node and replicate its score to each shard.
    n_shards = ceil(col("n_neighbours") / ROWS_PER_SHARD)
    src_nodes = degrees.select(
        col("node").alias("src"), "total", n_shards.alias("src_shards")
    )
    dst_nodes = degrees.select(col("node").alias("dst"), n_shards.alias("shards"))
    sharded_edges = materialize(
        skew_join(skew_join(edges, src_nodes, ["src"]), dst_nodes, ["dst"]).select(
            col("src").alias("node"),
            pmod(xxhash64("dst"), "src_shards").alias("shard"),
            "dst",
            "shards",
            (col("weight") / col("total")).alias("share"),
        )
    )

    isolated_score = 1 / n_nodes
    scores = degrees.select(
        "node", n_shards.alias("shards"), lit(isolated_score).alias("score")
    )
    shard_ids = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    incoming_score = F.sum(col("score") * col("share"))
    checkpoints = []
    for iteration in range(1, iterations + 1):
        isolated_score = (1 - DAMPING + DAMPING * n_isolated * isolated_score) / n_nodes
        scores = (
            scores.select("node", "score", shard_ids)
            .join(sharded_edges, ["node", "shard"])
            .groupBy(col("dst").alias("node"), "shards")
            .agg((isolated_score + DAMPING * incoming_score).alias("score"))
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
            release(*checkpoints)
            checkpoints = [scores]
    connected_scores = scores.join(degrees, "node").select(
        "node", "score", "n_neighbours"
    )
    return nodes.join(connected_scores, "node", "left").fillna(
        {"score": isolated_score, "n_neighbours": 0}
    )


@materialized
def hops_from(memberships: DataFrame, start: str) -> DataFrame:
    """Run a breadth-first search from ``start``, treating nodes that share a group as adjacent.

    ``memberships`` has ``group`` and ``node``. Returns each reachable ``node`` with its ``hops`` and
    ``via``, its smallest predecessor on a shortest path. The traversal joins on groups, so no edge list
    is built. Memberships are materialized once, and each hop materializes only what it reaches.
    """
    memberships = materialize(with_group_size(memberships, "node", "degree"))
    start_node = (
        memberships.filter(col("node") == start).select("node", "degree").distinct()
    )
    levels = [materialize(start_node.withColumn("via", lit(None).cast("string")))]
    while not levels[-1].isEmpty():
        levels.append(_expand_frontier(memberships, levels[-2:]))
    with_hops = (
        level.select("node", lit(hops).alias("hops"), "via")
        for hops, level in enumerate(levels)
    )
    return reduce(DataFrame.union, with_hops)


@materialized
def _expand_frontier(memberships: DataFrame, last_two: list[DataFrame]) -> DataFrame:
    """Return the next BFS level. The graph is undirected, so only the last two levels can hold visited neighbours."""
    frontier = skew_join(
        memberships.drop("degree"),
        last_two[-1],
        ["node"],
        "left_semi",
        frequency="degree",
    )
    groups = materialize(frontier.groupBy("group").agg(F.min("node").alias("via")))
    neighbours = memberships.join(groups, "group").join(
        reduce(DataFrame.union, last_two), "node", "left_anti"
    )
    return neighbours.groupBy("node", "degree").agg(F.min("via").alias("via"))


def _relabel(labels: DataFrame, rows: DataFrame) -> DataFrame:
    """Remap each row's ``component`` using ``labels``, leaving unmatched components unchanged."""
    mapping = labels.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    joined = skew_join(rows, mapping, ["component"], "left")
    return joined.withColumn("component", coalesce("merged", "component")).select(
        *rows.columns
    )
