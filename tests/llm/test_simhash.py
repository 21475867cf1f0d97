import itertools
import random

import pytest
from pyspark.sql.functions import col

from kiosque.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    build_fingerprint_edges,
    build_bucket_masks,
    near_copy_groups,
)
from kiosque.operators.graph import label_components
from tests.llm import brute_force
from tests.llm.made_up import documents, make_edge_case_rows, prose
from tests.support import rows


def test_fingerprints_and_clusters_match_brute_force(spark):
    rng = random.Random(0)
    texts = [prose(rng, 600) for _ in range(8)]
    texts += [text.replace(rng.choice(text.split()), "x", 1) for text in texts * 3]
    texts += ["Un", "UN", "un deux\ttrois", "a b c d", "a b c d e", "É", "é"]
    df = documents(spark, [*make_edge_case_rows(), *enumerate(texts, 100)])
    actual = near_copy_groups(df).collect()

    assert len(actual) == df.count()
    assert [row.fingerprint % 2**64 for row in actual] == [
        brute_force.simhash(row.text) for row in actual
    ]
    cluster_by_fingerprint = brute_force.cluster_near_duplicates(
        [row.fingerprint for row in actual], 4
    )
    assert len(set(cluster_by_fingerprint.values())) < len(cluster_by_fingerprint)
    for row in actual:
        member_ids = [
            other.doc_id
            for other in actual
            if cluster_by_fingerprint[other.fingerprint]
            == cluster_by_fingerprint[row.fingerprint]
        ]
        assert row.component_id == min(
            doc_id for doc_id in member_ids if doc_id is not None
        )


def test_fingerprint_is_independent_of_position_in_batch(spark, monkeypatch):
    monkeypatch.setattr("kiosque.llm.texts.PORTION_BYTES", 1)
    df = documents(spark, [f"Texte numéro {i}" for i in range(70)]).coalesce(1)
    for text, value in rows(df, "text", fingerprint(col("text"))):
        assert value % 2**64 == brute_force.simhash(text)


@pytest.mark.parametrize("lot_size", [10_000, 20])
def test_small_tiles_and_buckets_preserve_connected_components(
    spark, as_if_large, lot_size
):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] + [
        0,
        0b1111,
        0b1_1111_1111,
        2**64 - 1,
    ]
    for _ in range(600):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5])))
        )
    signed_fingerprints = sorted(
        {value - (value >> 63 << 64) for value in fingerprints}
    )
    df = spark.createDataFrame(zip(signed_fingerprints), "fingerprint long")
    edges_df = build_fingerprint_edges(df, 4, tile_size=8, lot_size=lot_size)
    assert dict(
        rows(label_components(df, "fingerprint", edges_df))
    ) == brute_force.cluster_near_duplicates(signed_fingerprints, 4)


@pytest.mark.parametrize("n_fingerprints", [10**6, 10**9, 10**11])
def test_masks_bound_bucket_size_and_tolerate_any_four_bit_flips(n_fingerprints):
    masks = [mask % 2**64 for mask in build_bucket_masks(n_fingerprints, 16_384, 4)]
    assert len(masks) <= 35 and all(
        n_fingerprints >> mask.bit_count() <= 3 * 16_384 for mask in masks
    )
    affected_mask_sets = {
        frozenset(mask for mask in masks if mask >> bit & 1) for bit in range(64)
    }
    assert all(
        len(frozenset().union(*combination)) < len(masks)
        for combination in itertools.combinations(affected_mask_sets, 4)
    )


def test_dedup_keeps_exactly_one_row_per_cluster(spark):
    text_a, text_b, text_c = (prose(random.Random(seed), 50) for seed in range(3))
    duplicate_rows = [
        (7, text_a),
        (3, text_a.replace(" ", "\n")),
        (None, text_a),
        (5, text_b),
        (5, text_b),
    ]
    df = documents(spark, [*duplicate_rows, (None, text_c), (8, None), (9, " ")])
    assert rows(drop_near_duplicates(df), "doc_id") == [(3,), (5,), (8,), (None,)]
