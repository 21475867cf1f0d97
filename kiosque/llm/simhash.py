"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Distinct fingerprints with the same popcount are packed into tiles. Pairs of tiles are compared exactly,
using XOR and popcount, unless their popcounts differ by more than the radius.

To keep the number of tile pairs proportional to the corpus size, large fingerprint sets are first split into
buckets (the ``lot`` column) under several bit masks, such that any two within the radius share a bucket.
Bucketing introduces no false negatives, so the groups are the same at any scale.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from kiosque.functions.columns import row_hash
from kiosque.llm.arrays import sizes_to_bounds, members, run_bounds, split_ranges
from kiosque.llm.frames import document_key, pack_columns, unpack_columns, join_results
from kiosque.llm.texts import batched_text_udf, to_text_batch, tokenize_words
from kiosque.operators.graph import label_components
from kiosque.operators.joins import skew_join
from kiosque.operators.ranking import top_k
from kiosque.sources.scratch import materialize, materialized
from kiosque.tasks.union_find import union_edges

BITS = 64
SHINGLE_SEED = 42

# Target number of fingerprints per tile and per bucket.
TILE_SIZE = 4096
BUCKET_SIZE = 16_384

_ROWS_PER_STEP = 16
# Bit counts accumulate in all eight bytes of a uint64 in parallel, and a one-byte counter overflows above 255.
_HASHES_PER_SUM = 255


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of a text: the bits set in over half of the XXH64 hashes of its word shingles.

    Only A to Z are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle.
    Texts that are null or have no words hash to 0.
    """
    return batched_text_udf(partial(_compute_fingerprints, shingle_words), "long")(
        text.cast("binary")
    )


def near_copy_groups(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Add each document's ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Texts that are null or have no
    words are duplicates of each other. Rows that share an id are connected only through their texts, and a
    component whose ids are all null has a null ``component_id``.
    """
    return unpack_columns(
        join_results(
            documents, _find_duplicate_groups(documents, shingle_words, radius)
        ),
        "fingerprint",
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, unchanged: the one with the minimum ``doc_id``."""
    canonical_keys = materialize(
        _find_duplicate_groups(documents, shingle_words, radius)
        .filter("stays")
        .select("key")
    )
    packed = pack_columns(documents, key=document_key(), digest=row_hash(documents))
    return unpack_columns(
        top_k(packed, ["key"], ["digest"], 1).join(canonical_keys, "key", "left_semi")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    radius: int = 4,
    tile_size: int = TILE_SIZE,
    lot_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Build edges (``src``, ``dst``) between distinct values of ``fingerprint``.

    The edges give the same connected components as the full set of pairs within ``radius``. Each tile pair
    emits only a spanning forest of its matches, which keeps the edge count low in dense groups.
    """
    if not 0 <= radius < BITS // 4:
        raise ValueError(f"radius must be at least 0 and less than {BITS // 4}")
    n_fingerprints = fingerprints.count()
    masks = build_bucket_masks(n_fingerprints, lot_size, radius)
    tiles = _build_tiles(fingerprints, masks, tile_size)

    # Pair each tile with the tiles in its bucket whose popcount is equal or higher by at most the radius.
    candidate_popcounts = explode(sequence("ones", col("ones") + radius)).alias("ones")
    tile_key = struct("lot", "ones", "part")
    candidates = tiles.select(
        tile_key.alias("visitor"), "lot", candidate_popcounts
    ).join(tiles.drop("tile"), ["lot", "ones"])
    candidates_by_tile = (
        candidates.filter(col("visitor") <= tile_key)
        .groupBy("visitor")
        .agg(collect_list(tile_key).alias("hosts"))
    )
    # Tile comparison is far more expensive than its input size suggests, so set the partition count explicitly.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, n_fingerprints * len(masks) // (8 * BUCKET_SIZE))
    left_tiles = tiles.join(candidates_by_tile, tile_key == col("visitor")).select(
        "tile", explode("hosts").alias("host")
    )
    right_tiles = tiles.select(col("tile").alias("other"), tile_key.alias("host"))
    tile_pairs = left_tiles.repartition(n_partitions, "host").join(
        right_tiles.repartition(n_partitions, "host").hint("merge"), "host"
    )
    return tile_pairs.drop("host").mapInArrow(
        partial(_compare_tiles, radius), "src long, dst long"
    )


def build_bucket_masks(n_fingerprints: int, lot_size: int, radius: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` are equal under at least one mask.

    Out of ``radius + k`` disjoint bit bands, at least ``k`` must match, so each combination of ``k`` bands is
    a mask. ``k`` is chosen to minimize the number of comparisons, and is 0 for small inputs.
    """
    target_bits = (max(n_fingerprints - 1, 0) // lot_size).bit_length()

    def bits_per_band(k: int) -> int:
        return min(-(-target_bits // k), BITS // (radius + k)) if k else 0

    k = min(
        range(8),
        key=lambda k: comb(radius + k, k) / 2 ** min(k * bits_per_band(k), target_bits),
    )
    bands = [
        ((1 << bits_per_band(k)) - 1) << (band * bits_per_band(k))
        for band in range(radius + k)
    ]
    return (
        np.array([sum(subset) for subset in combinations(bands, k)], np.uint64)
        .view(np.int64)
        .tolist()
    )


@materialized
def _find_duplicate_groups(
    documents: DataFrame, shingle_words: int, radius: int
) -> DataFrame:
    """Return ``fingerprint`` and ``component_id`` per ``key``, with ``stays`` marking each group's canonical key."""
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_key().alias("key"), fingerprint_col).distinct()
    )
    edges = build_fingerprint_edges(
        materialize(fingerprints.select("fingerprint").distinct()), radius
    )
    labelled = materialize(label_components(fingerprints, "fingerprint", edges))

    min_key = F.min(struct(col("key.doc_id").isNull(), "key"))["key"]
    canonical_keys = labelled.groupBy("component").agg(
        min_key.alias("keeper"), count("*").alias("members")
    )
    return skew_join(
        labelled, canonical_keys, ["component"], frequency="members"
    ).select(
        "key",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        (col("key") == col("keeper")).alias("stays"),
    )


@materialized
def _build_tiles(
    fingerprints: DataFrame, masks: list[int], tile_size: int
) -> DataFrame:
    """Group fingerprints into tiles by bucket (``lot``) and popcount (``ones``), salting large groups by ``part``."""
    value = col("fingerprint")
    masked = fingerprints.select(
        value, posexplode(lit(masks).cast("array<long>")).alias("choice", "mask")
    )
    bucket = xxhash64("choice", value.bitwiseAND(col("mask")))
    bucketed = masked.select(value, bucket.alias("lot"), bit_count(value).alias("ones"))
    oversized_groups = (
        bucketed.groupBy("lot", "ones")
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_size)
    )
    with_sizes = skew_join(
        bucketed, oversized_groups, ["lot", "ones"], "left", frequency="size"
    )
    salt = pmod(xxhash64(value), coalesce(ceil(col("size") / tile_size), lit(1)))
    return with_sizes.groupBy("lot", "ones", salt.alias("part")).agg(
        collect_list(value).alias("tile")
    )


def _compare_tiles(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = [
            _spanning_forest_edges(
                left_tile.values.to_numpy(), right_tile.values.to_numpy(), radius
            )
            for left_tile, right_tile in zip(batch["tile"], batch["other"])
        ]
        src, dst = np.concatenate(forests, axis=1)
        yield pa.record_batch({"src": src, "dst": dst})


def _spanning_forest_edges(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> np.ndarray:
    nodes = np.concatenate([left_tile, right_tile])
    roots = np.arange(len(nodes))
    rows = left_tile.view(np.uint64)[:, None]
    columns = right_tile.view(np.uint64)
    for start in range(0, len(rows), _ROWS_PER_STEP):
        distances = np.bitwise_count(rows[start : start + _ROWS_PER_STEP] ^ columns)
        if distances.min() <= radius:
            match_rows, match_columns = np.divmod(
                np.flatnonzero(distances <= radius), len(columns)
            )
            roots = union_edges(roots, start + match_rows, len(rows) + match_columns)
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _compute_fingerprints(shingle_words: int, column: pa.Array) -> pa.Array:
    texts = to_text_batch(column)
    words = tokenize_words(
        texts._replace(data=np.frombuffer(texts.data.tobytes().lower(), np.uint8))
    ).single_spaced()
    n_words = np.diff(words.bounds)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word_idx = members(words.bounds[:-1], words.bounds[:-1] + n_shingles)
    last_word_idx = (
        first_word_idx + np.repeat(np.minimum(n_words, shingle_words), n_shingles) - 1
    )
    slices = map(
        slice,
        memoryview(words.starts[first_word_idx]),
        memoryview(words.ends[last_word_idx]),
    )
    shingles = map(words.data.tobytes().__getitem__, slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SHINGLE_SEED)),
        np.uint64,
        len(first_word_idx),
    )
    majority = (
        2 * _bit_counts(hashes, sizes_to_bounds(n_shingles)) > n_shingles[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _bit_counts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the hashes in each group that have each bit set."""
    group_ids, starts, _ = split_ranges(bounds[:-1], bounds[1:], _HASHES_PER_SUM)
    partial_counts = np.empty((len(starts), BITS), np.uint8)
    for bit in range(8):
        packed_counts = np.add.reduceat(hashes >> bit & 0x0101010101010101, starts)
        partial_counts[:, bit::8] = (
            packed_counts.astype("<u8").view(np.uint8).reshape(-1, 8)
        )
    group_starts = run_bounds(group_ids)[:-1]
    counts = np.zeros((len(bounds) - 1, BITS), np.int64)
    counts[group_ids[group_starts]] = np.add.reduceat(
        partial_counts, group_starts, dtype=np.int64
    )
    return counts
