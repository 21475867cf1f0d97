import random
from collections import Counter

import numpy as np
import pytest

from kiosque.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    allocate_shard_blocks,
)
from tests.llm.made_up import documents
from tests.support import rows

WEIGHTS = {"web": 2, "books": 5, "rare": 5, None: 1}


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = (
        ["web"] * 900
        + ["books"] * 300
        + ["rare"] * 10
        + [None] * 100
        + ["unwanted"] * 50
    )
    doc_rows = [
        (doc_id, "mot " * rng.randint(1, 40), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return documents(
        spark, [*doc_rows, (-1, None, None, "rare"), (-2, " ", None, "silent")]
    )


def test_source_shortfall_is_iteratively_redistributed_by_weight():
    assert allocate_capped_targets([5, 2, 1], [1000, 1000, 1000], 80) == [50, 20, 10]
    assert allocate_capped_targets([5, 2, 1, 1, 0], [9, 30, 1000, 1000, 1000], 90) == [
        9,
        30,
        25.5,
        25.5,
        0,
    ]
    assert allocate_capped_targets([1, 1], [3, 0], 90) == [3, 0]


@pytest.mark.parametrize("n_shards", [1, 7, 64])
def test_allocation_splits_quotas_exactly_into_disjoint_ranges_and_balanced_shards(
    n_shards,
):
    quotas = np.array([500, 0, 3, 41])
    offsets, counts = np.array(
        [allocate_shard_blocks(quotas, n_shards, shard, 0) for shard in range(n_shards)]
    ).swapaxes(0, 1)
    assert (counts.sum(axis=0) == quotas).all() and (
        offsets == counts.cumsum(axis=0) - counts
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_follow_hypergeometric_distribution():
    samples = [
        allocate_shard_blocks(np.array([300, 700]), 5, 3, seed)[1][0]
        for seed in range(2000)
    ]
    assert np.mean(samples) == pytest.approx(60, rel=0.01)
    assert np.var(samples) == pytest.approx(200 * 0.3 * 0.7 * 800 / 999, rel=0.1)


def test_sources_reach_their_targets_in_well_mixed_shards(corpus):
    mix = mix_sources(corpus, WEIGHTS, n_shards=5, block_words=50)
    report = mix.report().toPandas().fillna({"source": "null"})
    mixed_rows = mix.rows().collect()

    by_source = report.groupby("source").agg(
        {"taken": "sum", "target": "max", "source_size": "max"}
    )
    assert by_source.target.sum() == pytest.approx(report["size"].sum())
    assert (by_source.taken - by_source.target).abs().max() <= 20
    assert (
        by_source.taken["rare"] == 3 * by_source.source_size["rare"]
        and by_source.taken["unwanted"] == 0
    )
    assert by_source.target["web"] == pytest.approx(2 * by_source.target["null"])

    sizes = dict(zip(report.doc_id, report["size"]))
    copy_counts = Counter(row.doc_id for row in mixed_rows)
    assert [copy_counts[doc_id] * sizes[doc_id] for doc_id in report.doc_id] == list(
        report.taken
    )
    assert {copy_counts[row.doc_id] for row in mixed_rows if row.source == "books"} == {
        2,
        3,
    }
    for shard in range(5):
        shard_rows = sorted(
            (row for row in mixed_rows if row.shard == shard),
            key=lambda row: row.position,
        )
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert sum(sizes[row.doc_id] for row in shard_rows) == pytest.approx(
            report.taken.sum() / 5, rel=0.1
        )
        assert {row.source for row in shard_rows[:60]} >= {"web", "books", None}


def test_mix_depends_on_seed_but_not_partitioning(corpus, as_if_large):
    def collect_mix(df, seed):
        return rows(
            mix_sources(df, WEIGHTS, seed=seed).rows(),
            "doc_id",
            "epoch",
            "shard",
            "position",
        )

    assert (
        collect_mix(corpus.repartition(3), 0)
        == collect_mix(corpus, 0)
        != collect_mix(corpus, 1)
    )


def test_duplicate_rows_are_sampled_individually(spark):
    df = documents(
        spark, [(None, "un deux", None, "a")] * 30 + [(1, "un deux", None, "b")] * 10
    )
    assert rows(
        mix_sources(df, {"a": 1, "b": 1}).documents().groupBy("source").count()
    ) == [("a", 20), ("b", 20)]
