import itertools
import random

import pytest
from pyspark.sql.functions import lit

from kiosque.operators.communities import find_communities, modularity
from kiosque.operators.cooccurrence import explode_symmetric_pairs
from kiosque.operators.graph import connected_components, hops_from
from tests.support import rows


def test_connected_components_handles_long_chains_and_hubs_across_partitions(
    spark, as_if_large
):
    shuffled = random.Random(0).sample(range(1000, 1300), 300)
    edges = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(shuffled),
        (9000, 9000),
    ]
    edges += [(2300, leaf) for leaf in range(2000, 2300)]
    components = connected_components(
        spark.createDataFrame(edges, "src long, dst long")
    )
    assert dict(rows(components)) == {
        node: node // 1000 * 1000 for edge in edges for node in edge
    }


def test_hops_from_finds_shortest_paths_and_breaks_ties_by_smallest_predecessor(spark):
    groups = ["ac", "ab", "cd", "bd", "def", "fg", "xy"]
    memberships = spark.createDataFrame(
        [(group, node) for group in groups for node in group], ["group", "node"]
    )
    expected = list(zip("abcdefg", [0, 1, 1, 2, 3, 3, 4], [None, *"aabddf"]))
    assert rows(hops_from(memberships, "a")) == expected
    assert rows(hops_from(memberships, "absent")) == []


@pytest.mark.parametrize("length", [20, pytest.param(300, marks=pytest.mark.slow)])
def test_hops_from_traverses_entire_chain(spark, length):
    memberships = [
        (n, f"{n + step:03d}{side}")
        for n in range(length)
        for step in (0, 1)
        for side in "ba"
    ]
    hops = hops_from(
        spark.createDataFrame([*memberships, (-1, "apart")], ["group", "node"]), "000a"
    )
    expected = [
        (f"{n:03d}{side}", n, f"{n - 1:03d}a")
        for n in range(1, length + 1)
        for side in "ab"
    ]
    assert rows(hops) == [("000a", 0, None), ("000b", 1, "000a"), *expected]


def test_find_communities_recovers_planted_communities_despite_hub(spark):
    rng = random.Random(0)
    members = [f"{group}{i:02d}" for group in "abcde" for i in range(12)]
    pairs = [
        (a, b)
        for a, b in itertools.combinations(members, 2)
        if rng.random() < (0.7 if a[0] == b[0] else 0.01)
    ]
    pairs += [("hub", member) for member in members]
    edges = spark.createDataFrame(pairs, "a string, b string").select(
        explode_symmetric_pairs("a", "b"), lit(1).alias("weight")
    )
    communities = find_communities(
        spark.createDataFrame(zip([*members, "hub", "lone"]), "node string"), edges
    )

    community_by_node = dict(rows(communities))
    assert community_by_node.pop("lone") == "lone" and community_by_node.pop("hub")
    assert community_by_node == {member: f"{member[0]}00" for member in members}
    assert modularity(edges, communities) > 0.5


def test_find_communities_merges_until_modularity_converges(spark):
    # The optimal communities of a large ring are arcs of about sqrt(n_nodes) nodes, which take many merges to form.
    n_nodes = 3600
    pairs = spark.range(n_nodes).selectExpr("id AS a", f"(id + 1) % {n_nodes} AS b")
    edges = pairs.select(explode_symmetric_pairs("a", "b"), lit(1).alias("weight"))
    communities = find_communities(spark.range(n_nodes).toDF("node"), edges)
    assert modularity(edges, communities) == pytest.approx(
        1 - 2 / n_nodes**0.5, abs=0.003
    )
