from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when, xxhash64

from kiosque.llm.sharding import LANES, assign_shards, build_ring, write_shards
from tests.llm.made_up import documents, make_edge_case_rows
from tests.support import rows


def make_doc_ids_df(spark, count):
    return spark.range(count).toDF("doc_id")


def assert_contiguous_positions(positions):
    shard_sizes = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]
    return shard_sizes


@pytest.mark.parametrize("count", [5, 3001])
def test_shards_are_balanced_despite_key_skew(spark, as_if_large, count):
    skewed_df = make_doc_ids_df(spark, count).select(
        when(col("doc_id") % 3 > 0, col("doc_id")).alias("doc_id")
    )
    assignments = rows(assign_shards(skewed_df, 24))
    shard_sizes = assert_contiguous_positions([row[1:] for row in assignments])
    assert len(assignments) == count and {
        shard_sizes[shard] for shard in range(24)
    } == {count // 24, count // 24 + 1}
    assert rows(assign_shards(skewed_df.repartition(3), 24)) == assignments


def test_clockwise_ring_probing_skips_only_full_shards(spark):
    assignments = rows(
        assign_shards(make_doc_ids_df(spark, 2000), 10, 0.1, virtual_nodes=4),
        xxhash64("doc_id"),
        "shard",
        "slot",
    )
    shard_sizes = assert_contiguous_positions([row[1:] for row in assignments])
    ring = build_ring(10, 4)
    skipped_shards = set()
    for key_hash, shard, _ in assignments:
        probe_order = np.roll(
            ring.shards, -np.searchsorted(ring.points, key_hash)
        ).tolist()
        skipped_shards.update(probe_order[: probe_order.index(shard)])
    assert (
        {shard_sizes[shard] for shard in skipped_shards}
        == {max(shard_sizes.values())}
        == {220}
    )


def test_adding_shard_or_rows_reassigns_few_rows(spark):
    def compute_shard_ids(count, n_shards):
        return np.array(
            sorted(
                rows(
                    assign_shards(make_doc_ids_df(spark, count), n_shards),
                    "doc_id",
                    "shard",
                )
            )
        )[:20_000, 1]

    baseline = compute_shard_ids(20_000, 24)
    assert np.mean(baseline != compute_shard_ids(20_000, 25)) < 2 / 25
    assert np.mean(baseline != compute_shard_ids(20_200, 24)) < 0.02


@pytest.mark.parametrize("slack", [0.0, 0.1])
def test_duplicate_documents_are_spaced_apart_within_shard(spark, slack):
    duplicates_df = make_doc_ids_df(spark, 3000).select(
        (col("doc_id") % 1000).alias("doc_id")
    )
    assignments = sorted(rows(assign_shards(duplicates_df, 4, slack)))
    shard_sizes = assert_contiguous_positions([row[1:] for row in assignments])
    slot_gaps = [
        current[2] - previous[2]
        for previous, current in pairwise(assignments)
        if previous[:2] == current[:2]
    ]
    assert (
        len(slot_gaps) > 1900
        and min(slot_gaps) >= min(shard_sizes.values()) // LANES - 1
    )


def test_written_shards_contain_every_row_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, make_edge_case_rows()), 3)
    write_shards(sharded_df, f"{tmp_path}/shards", rows_per_file=2)
    assert rows(spark.read.parquet(f"{tmp_path}/shards"), *sharded_df.columns) == rows(
        sharded_df
    )
    files = sorted(tmp_path.glob("shards/shard=0/*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(5))
