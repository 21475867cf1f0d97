"""Louvain community detection for weighted graphs (Blondel et al., 2008).

Nodes move to the neighbouring community with the highest modularity gain. Each community is then contracted
into a single node and the process repeats. Modularity discounts edges to high-degree nodes, so a hub does
not collapse the graph into one community as it would in plain label propagation.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when, xxhash64

from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize, materialized, release

# Convergence threshold: smaller modularity gains count as no improvement.
MIN_GAIN = 1e-4


@materialized
def find_communities(
    nodes: DataFrame, edges: DataFrame, min_gain: float = MIN_GAIN
) -> DataFrame:
    """Assign each ``node`` a ``community``, labelled by its minimum node id. Iterates until modularity converges.

    ``edges`` must have ``src``, ``dst`` and ``weight`` columns and list every edge in both directions.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    total_weight = edges.agg(F.sum("weight")).first()[0]
    membership = materialize(nodes.select("node", col("node").alias("community")))
    while (
        total_weight
        and (labels := _optimize_local_modularity(edges, total_weight, min_gain))
        is not None
    ):
        to_release = (labels, membership, edges)
        membership = materialized(_relabel_nodes)(membership, "community", labels)
        edges = _contract_graph(edges, labels)
        release(*to_release)
    canonical_labels = membership.groupBy(col("community").alias("label")).agg(
        F.min("node").alias("least")
    )
    return _relabel_nodes(
        membership, "community", canonical_labels.toDF("node", "community")
    )


def modularity(edges: DataFrame, communities: DataFrame) -> float:
    """Return the fraction of edge weight within communities minus the fraction expected by chance."""
    relabelled = _relabel_nodes(
        _relabel_nodes(edges, "src", communities), "dst", communities
    )
    internal_weight = when(col("src") == col("dst"), col("weight")).otherwise(0)
    totals = relabelled.groupBy("src").agg(
        F.sum(internal_weight).alias("inside"),
        F.sum("weight").cast("double").alias("volume"),
    )
    total = F.sum("volume")
    return (
        totals.agg(
            F.sum("inside") / total - F.sum(col("volume") ** 2) / total**2
        ).first()[0]
        or 0.0
    )


def _optimize_local_modularity(
    edges: DataFrame, total_weight: float, min_gain: float
) -> DataFrame | None:
    """Run the local moving phase and return each node's ``community``, or None if modularity did not improve."""
    links = _edges_with_degree(edges)
    singletons = (
        links.filter(col("src") == col("dst"))
        .select("src", "degree", "dst")
        .toDF("node", "degree", "community")
    )
    initial_labels = labels = _with_best_community(links, singletons, total_weight)
    quality = labels.agg(F.sum("quality")).first()[0]
    stalled_sweeps = 0
    for sweep in count():
        # Each sweep allows moves in only one direction of the community hash order, so neighbours never swap labels.
        can_move = (xxhash64("best") > xxhash64("community")) == lit(sweep % 2 == 0)
        moved = labels.withColumn(
            "community", when(can_move, col("best")).otherwise(col("community"))
        )
        candidate_labels = _with_best_community(links, moved, total_weight)
        gain = candidate_labels.agg(F.sum("quality")).first()[0] - quality
        if gain > min_gain:
            release(labels)
            labels = candidate_labels
            quality = quality + gain
            stalled_sweeps = 0
        else:
            release(candidate_labels)
            stalled_sweeps += 1
        if stalled_sweeps == 2:
            release(links)
            return None if labels is initial_labels else labels


@materialized
def _edges_with_degree(edges: DataFrame) -> DataFrame:
    """Add the source node's weighted ``degree`` to each edge.

    Each node gets a single zero-weight self-loop so that its current community remains a candidate.
    """
    degrees = edges.groupBy("src").agg(F.sum("weight").cast("double").alias("degree"))
    self_loops = degrees.select("src", col("src").alias("dst"), lit(0).alias("weight"))
    return skew_join(
        edges.filter(col("src") != col("dst")).unionByName(self_loops), degrees, ["src"]
    )


@materialized
def _with_best_community(
    links: DataFrame, labels: DataFrame, total_weight: float
) -> DataFrame:
    """Add each node's ``best`` community and current ``quality``, which sums to modularity plus a constant."""
    volumes = labels.groupBy("community").agg(
        F.sum("degree").alias("volume"), F.count("*").alias("size")
    )
    dst_labels = skew_join(
        labels.select(col("node").alias("dst"), "community"),
        volumes,
        ["community"],
        frequency="size",
    )
    neighbours = links.join(materialize(dst_labels), "dst")
    community_weights = neighbours.groupBy("src", "degree", "community", "volume").agg(
        F.sum("weight").alias("pull"), F.max(col("src") == col("dst")).alias("is_own")
    )
    degree = col("degree")
    is_current = col("is_own")
    gain = (
        col("pull")
        - degree
        * (col("volume") - when(is_current, degree).otherwise(0))
        / total_weight
    )
    return community_weights.groupBy(col("src").alias("node"), "degree").agg(
        F.max(when(is_current, col("community"))).alias("community"),
        max_by("community", struct(gain, is_current, xxhash64("community"))).alias(
            "best"
        ),
        F.max(when(is_current, gain / total_weight)).alias("quality"),
    )


@materialized
def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    relabelled = _relabel_nodes(_relabel_nodes(edges, "src", labels), "dst", labels)
    return relabelled.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _relabel_nodes(rows: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their community from ``labels``, leaving unmatched ids unchanged."""
    mapping = labels.select(
        col("node").alias(column), col("community").alias("renamed")
    )
    joined = skew_join(rows, mapping, [column], "left")
    return joined.withColumn(column, coalesce("renamed", column)).select(*rows.columns)
