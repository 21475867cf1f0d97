import random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    explode,
    lit,
    row_number,
    sequence,
    spark_partition_id,
)

from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import keep_last_per_key, number_rows, top_k
from kiosque.operators.sizing import fits_broadcast
from tests.support import get_executed_plan, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame where about half the rows share one key and some keys are null."""
    rng = random.Random(0)
    keys = ["hot"] * 10 + [None, *"abcdefghi"]
    return spark.createDataFrame(
        [
            (row_id, rng.choice(keys), rng.choice([None, *range(20)]))
            for row_id in range(3000)
        ],
        "id long, key string, value int",
    )


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_rows_are_numbered_across_partitions(skewed, as_if_large, groups):
    order_by = [desc_nulls_last("value"), "id"]
    expected_df = skewed.withColumn(
        "seq_no", row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    )
    assert rows(number_rows(skewed, order_by, groups, start=1)) == rows(expected_df)


@pytest.mark.parametrize("k", [0, 3, 1200])
def test_top_k_is_exact_for_any_k(skewed, k):
    ranked_df = skewed.withColumn(
        "rank", row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert rows(top_k(skewed, ["key"], ["value", "id"], k)) == rows(
        ranked_df.filter(col("rank") <= k)
    )


def test_window_group_limit_is_applied_before_shuffle(skewed):
    _, pre_shuffle_plan = get_executed_plan(
        keep_last_per_key(skewed, ["key"], ["id"])
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, skewed, as_if_large, how):
    right_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)], "key string, extra int"
    )
    joined_df = skew_join(skewed, right_df, ["key"], how)
    assert "_shard" in get_executed_plan(joined_df)
    assert rows(joined_df) == rows(skewed.join(right_df, "key", how))


def test_salted_join_distributes_duplicate_hot_key_rows_across_partitions(
    skewed, as_if_large
):
    joined_df = skew_join(skewed.select("key"), skewed.groupBy("key").count(), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_salted_join_distributes_hot_key_using_precomputed_counts(skewed, as_if_large):
    joined_df = skew_join(
        skewed, skewed.groupBy("key").count(), ["key"], frequency="count"
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_broadcast_size_check_accounts_for_explode(spark):
    numbers_df = spark.range(100_000)
    assert fits_broadcast(numbers_df)
    assert not fits_broadcast(numbers_df.select(explode(sequence(lit(0), "id"))))


def test_skew_join_broadcasts_small_table(spark, skewed):
    assert "BroadcastHashJoin" in get_executed_plan(
        skew_join(skewed, spark.range(3), ["id"])
    )
