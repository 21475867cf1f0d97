"""Mix sources by target weight into shards that each approximate a random sample of the full mix.

1. Each source is assigned a target word count. Its documents are shuffled once and repeated in that order every
   epoch, and the resulting stream is split into blocks. The blocks up to the target are the source's exact quota.
2. Quotas are split over a binary tree of shards. Each node allocates blocks to its left child with a multivariate
   hypergeometric draw, which matches the distribution of a global shuffle. Nodes are seeded by position,
   so each shard computes its allocation independently by traversing the tree from the root.
3. The allocations are disjoint ranges in a permutation of each source's blocks. Each shard selects the blocks in
   its ranges and shuffles their documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from kiosque.functions.columns import row_hash
from kiosque.llm.arrays import members
from kiosque.llm.frames import pack_columns, unpack_columns
from kiosque.llm.texts import WORD_PATTERN
from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize

# Limit the number of sources because every task holds one quota per source in memory.
MAX_SOURCES = 100_000
BLOCK_WORDS = 2048
SHARD_WORDS = 1 << 23
MIN_SHARDS = 16

# NumPy's hypergeometric sampler requires fewer than a billion items, so larger mixes use larger blocks.
_MAX_BLOCKS = 900_000_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixPlan:
    """A planned mix: the packed documents, per-source targets, and the shard assignment of each sampled copy."""

    _documents: DataFrame
    _sources: DataFrame
    _copies: DataFrame

    def rows(self) -> DataFrame:
        """Return one row per sampled document copy, with its ``epoch``, ``shard`` and ``position`` in that shard."""
        position = row_number().over(Window.partitionBy("shard").orderBy("lottery")) - 1
        return unpack_columns(
            self._copies.join(self._documents, "number"),
            "epoch",
            "shard",
            position=position,
        )

    def documents(self) -> DataFrame:
        """Return the same records and within-shard order as ``rows()``, with only the input columns."""
        joined_df = self._copies.join(self._documents, "number")
        return unpack_columns(
            joined_df.repartition("shard").sortWithinPartitions("shard", "lottery")
        )

    def report(self) -> DataFrame:
        """Return one row per input document with its sampling statistics.

        Adds the document's ``size``, its source's ``source_size`` and ``target``, and its sampled word count ``taken``.
        """
        counts_df = self._copies.groupBy("number").agg(count("*").alias("copies"))
        joined_df = self._documents.join(self._sources, "source").join(
            counts_df, "number", "left"
        )
        return unpack_columns(
            joined_df,
            "size",
            "source_size",
            "target",
            taken=col("size") * coalesce("copies", lit(0)),
        )


def word_count(text_col: str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("long")


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    size: Column | None = None,
    share: float = 1.0,
    max_epochs: int = 3,
    n_shards: int | None = None,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, sampling each ``source`` in proportion to its weight.

    ``weights`` is either a mapping from source to weight (0 if missing) or a callable that computes weights from
    the list of all sources, sorted by code point with nulls last. Each source is capped at ``max_epochs`` epochs,
    and any shortfall is redistributed among the others. ``size`` defaults to the word count of ``text``.

    Documents are never split, so a source can miss its target by up to half a document. Documents with no
    words are never sampled. A null source is treated as its own source, and duplicate rows count separately.
    The mix is deterministic for the given rows and ``seed``, regardless of row order or partitioning.
    """
    if max_epochs < 1 or block_words < 1 or share < 0:
        raise ValueError(
            "max_epochs and block_words must be positive, and share must not be negative"
        )
    size = word_count() if size is None else coalesce(size.cast("long"), lit(0))
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("name"))
    row_id = monotonically_increasing_id()
    packed_df = materialize(
        pack_columns(
            documents,
            source=source_key,
            size=size,
            order=row_hash(documents, seed),
            number=row_id,
        )
    )

    names, sizes = _collect_source_sizes(packed_df)
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(
        source_weights,
        [max_epochs * n_words for n_words in sizes],
        Fraction(share) * sum(sizes),
    )
    sources_df = _build_source_lookup(packed_df, names, sizes, targets)

    block_words = max(block_words, math.ceil(sum(targets) / _MAX_BLOCKS))
    quotas = np.array([math.ceil(target / block_words) for target in targets], np.int64)
    n_shards = n_shards or max(MIN_SHARDS, math.ceil(sum(targets) / SHARD_WORDS))
    sample_blocks = partial(_sample_blocks, quotas, n_shards, seed)
    blocks_df = packed_df.sparkSession.range(n_shards).mapInArrow(
        sample_blocks, "shard int, source_no long, block long"
    )

    # Assign each document to the block that contains its midpoint.
    offsets_df = _with_offsets(
        packed_df.filter(col("size") > 0).drop("row").join(sources_df, "source")
    )
    midpoint = col("epoch") * col("source_size") + col("offset") + col("size") / 2
    sampled_df = offsets_df.withColumn(
        "epoch", explode(lit(list(range(max_epochs))))
    ).filter(midpoint < col("target"))
    sort_key = xxhash64(lit(seed), "source_no", midpoint).alias("lottery")
    assignments_df = sampled_df.select(
        "number",
        "epoch",
        "source_no",
        floor(midpoint / block_words).alias("block"),
        sort_key,
    )
    # Force a sort-merge join: Spark would estimate the size of blocks_df from its few input rows and broadcast it.
    copies_df = assignments_df.join(blocks_df.hint("merge"), ["source_no", "block"])
    return MixPlan(
        packed_df, sources_df, copies_df.select("number", "epoch", "shard", "lottery")
    )


def allocate_capped_targets(
    weights: Sequence[float], caps: Sequence[int], total: Fraction | int
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [0.0] * len(exact_weights)
    remaining_weight = sum(exact_weights)
    for index in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: caps[i] / exact_weights[i],
    ):
        target = min(caps[index], total * exact_weights[index] / remaining_weight)
        targets[index], total, remaining_weight = (
            float(target),
            total - target,
            remaining_weight - exact_weights[index],
        )
    return targets


def allocate_shard_blocks(
    quotas: np.ndarray, n_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of blocks per source allocated to all preceding shards and to this shard."""
    total_blocks = int(quotas.sum())
    low = 0
    high = n_shards
    offsets = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        n_left = total_blocks * middle // n_shards - total_blocks * low // n_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, n_left)
        if shard < middle:
            high, counts = middle, left_counts
        else:
            low = middle
            offsets = offsets + left_counts
            counts = counts - left_counts
    return offsets, counts


def _collect_source_sizes(df: DataFrame) -> tuple[list[str | None], list[int]]:
    source_rows = (
        df.groupBy("source.name")
        .agg(F.sum("size").alias("words"))
        .take(MAX_SOURCES + 1)
    )
    if len(source_rows) > MAX_SOURCES:
        raise ValueError(f"a mix may have at most {MAX_SOURCES} sources")
    source_rows.sort(key=lambda source: (source.name is None, source.name))
    return [source.name for source in source_rows], [
        source.words for source in source_rows
    ]


def _build_source_lookup(
    df: DataFrame, names: list[str | None], sizes: list[int], targets: list[float]
) -> DataFrame:
    columns = {
        "name": pa.array(names, pa.string()),
        "source_no": np.arange(len(names)),
        "source_size": pa.array(sizes, pa.int64()),
        "target": pa.array(targets, pa.float64()),
    }
    sources_df = df.sparkSession.createDataFrame(pa.table(columns))
    return broadcast(sources_df.withColumn("source", struct("name")).drop("name"))


def _with_offsets(df: DataFrame) -> DataFrame:
    """Add ``offset``, the cumulative word count of the preceding documents in the same source.

    Range partitioning avoids processing an entire source in a single task.
    """
    sort_cols = ("source_no", "order", "number")
    partitioned_df = materialize(
        df.repartitionByRange(*sort_cols).withColumn("range", spark_partition_id())
    )
    partition_totals_df = partitioned_df.groupBy("source_no", "range").agg(
        F.sum("size").alias("words"), count("*").alias("n")
    )
    partition_offset = F.sum("words").over(
        Window.partitionBy("source_no").orderBy("range")
    ) - col("words")
    local_offset = F.sum("size").over(
        Window.partitionBy("source_no", "range").orderBy(*sort_cols)
    ) - col("size")
    partition_offsets_df = partition_totals_df.withColumn("earlier", partition_offset)
    joined_df = skew_join(
        partitioned_df.withColumn("within", local_offset),
        partition_offsets_df,
        ["source_no", "range"],
        frequency="n",
    )
    return joined_df.select(
        *df.columns, (col("earlier") + col("within")).alias("offset")
    )


def _sample_blocks(
    quotas: np.ndarray, n_shards: int, seed: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each shard's blocks. Documents are already shuffled, so an affine permutation of the blocks suffices."""
    rng = np.random.default_rng(seed)
    moduli = quotas.clip(1)
    shifts = rng.integers(moduli)
    strides = rng.integers(moduli)
    while (has_common_factor := np.gcd(strides, moduli) > 1).any():
        strides += has_common_factor
    for batch in batches:
        for shard in batch["id"].to_pylist():
            offsets, counts = allocate_shard_blocks(quotas, n_shards, shard, seed)
            source_ids = np.repeat(np.arange(len(quotas)), counts)
            block_ids = (
                members(offsets, offsets + counts) * strides[source_ids]
                + shifts[source_ids]
            ) % moduli[source_ids]
            shard_ids = np.full(len(block_ids), shard, np.int32)
            yield pa.record_batch(
                {"shard": shard_ids, "source_no": source_ids, "block": block_ids}
            )
