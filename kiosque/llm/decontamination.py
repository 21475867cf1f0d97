"""Detect benchmark contamination in training documents, tolerating token substitutions.

A document *overlaps* a benchmark item when 12 of 15 aligned tokens match. A token is a lowercased run of
letters and digits, so matching ignores case, punctuation and whitespace.

Both sides are hashed with spaced seeds: fixed masks that ignore some of the tokens they span. A size-capped
Bloom filter drops nearly all training hashes during the scan. The rest are joined with the benchmark hashes,
and each candidate is verified by comparing the surrounding tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    shiftright,
    shiftrightunsigned,
    when,
)

from kiosque.functions.columns import evaluate_once
from kiosque.llm.arrays import mix64
from kiosque.llm.frames import (
    document_key,
    key_field_ddl,
    pack_columns,
    unpack_columns,
    join_results,
)
from kiosque.llm.texts import LETTERS_AND_DIGITS, tokenize_lowercase, rebatch_by_bytes
from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize, materialized

SPAN_TOKENS = 15
MIN_MATCHING_TOKENS = 12

# For any three substitutions within the span, at least one of these masks can be placed to avoid them all.
SEED_MASKS = ("1111111", "111010111", "1110011011", "11011000111", "1110000100111")
SEED_WEIGHT = 7

# The Bloom filter grows with the benchmark up to 32 MB. Beyond that, more false positives reach the join.
MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 256

# A candidate's context covers every span that could contain its seed.
_MARGIN = SPAN_TOKENS - SEED_WEIGHT
_CONTEXT_TOKENS = _MARGIN + SPAN_TOKENS


@materialized
def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return one row per overlapping (document, benchmark item) pair.

    Columns are the document's ``key``, ``item_id``, ``matched_tokens`` (the number of document tokens
    that match the item in any overlap), and the positions ``first_token`` and ``last_token``.
    Items of 7 to 11 tokens must match in full. Shorter or null items are insufficient evidence and never match.
    A passage shared by several items is attributed to the lowest ``item_id``.
    """
    items = benchmark.select(
        col("item_id").alias("key"), make_valid_utf8("text").alias("text")
    )
    min_matches = least("n_tokens", lit(MIN_MATCHING_TOKENS)).alias("needed")
    by_passage = _seeds(items).groupBy(
        "seed", col("context").alias("expected"), min_matches
    )
    benchmark_seeds = materialize(by_passage.agg(F.min("key").alias("item_id")))

    texts = documents.select(
        document_key().alias("key"), make_valid_utf8("text").alias("text")
    )
    candidates = skew_join(
        _seeds(texts, _build_bloom_filter(benchmark_seeds)), benchmark_seeds, ["seed"]
    )
    compared = candidates.select(
        "key",
        "item_id",
        "position",
        "needed",
        evaluate_once(agreeing=_token_match_mask()),
    )
    confirmed = compared.select(
        "*", evaluate_once(confirmed=_confirmed_match_mask())
    ).filter(col("confirmed") != 0)

    # Merge the confirmed token positions of all candidates into bitmaps of 32 positions each.
    context_start = col("position") - _MARGIN
    shifted = call_function(
        "shiftleft",
        col("confirmed").cast("long"),
        pmod(context_start, lit(32)).cast("int"),
    )
    halves = posexplode(
        array(shifted.bitwiseAND(0xFFFFFFFF), shiftright(shifted, 32))
    ).alias("half", "bits")
    bitmaps = (
        confirmed.select(
            "key", "item_id", shiftright(context_start, 5).alias("cell"), halves
        )
        .groupBy("key", "item_id", (col("cell") + col("half")).alias("cell"))
        .agg(bit_or("bits").alias("bits"))
    )
    tokens = bitmaps.withColumn("bit", explode(lit(list(range(32))))).filter(
        bit_get("bits", "bit") == 1
    )
    token_pos = col("cell") * 32 + col("bit")
    return tokens.groupBy("key", "item_id").agg(
        count("*").alias("matched_tokens"),
        F.min(token_pos).alias("first_token"),
        F.max(token_pos).alias("last_token"),
    )


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add a ``contaminated`` flag, the overlapping item count ``n_items`` and the maximum ``matched_tokens``.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. ``doc_id`` may be null or
    duplicated: each row is evaluated on its own text.
    """
    by_document = benchmark_overlaps(documents, benchmark).groupBy("key")
    overlap_stats = by_document.agg(
        count("*").alias("n_items"), F.max("matched_tokens").alias("matched_tokens")
    )
    joined = join_results(documents, materialize(overlap_stats)).fillna(
        0, ["n_items", "matched_tokens"]
    )
    return unpack_columns(
        joined.withColumn("contaminated", col("n_items") > 0),
        "contaminated",
        "n_items",
        "matched_tokens",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents that overlap any benchmark item and return the rest unchanged."""
    contaminated_keys = benchmark_overlaps(documents, benchmark).select("key")
    return unpack_columns(
        pack_columns(documents, key=document_key()).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def _seeds(texts: DataFrame, bit_filter: np.ndarray | None = None) -> DataFrame:
    schema = f"{key_field_ddl(texts)}, seed long, position long, n_tokens long, context array<int>"
    return texts.mapInArrow(partial(_hash_seeds, bit_filter), schema)


def _token_match_mask() -> Column:
    """Build a bitmask of the context tokens that match on both sides. Zero tokens are padding and never match."""
    actual = col("context")
    expected = col("expected")
    bits = (
        ((actual[i] == expected[i]) & (actual[i] != 0)).cast("int") * (1 << i)
        for i in range(_CONTEXT_TOKENS)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _confirmed_match_mask() -> Column:
    """Keep only the ``agreeing`` bits within a span that meets the match threshold."""
    spans = (
        col("agreeing").bitwiseAND(((1 << SPAN_TOKENS) - 1) << start)
        for start in range(_MARGIN + 1)
    )
    matching_spans = (
        when(bit_count(span) >= col("needed"), span).otherwise(0) for span in spans
    )
    return reduce(lambda left, right: left.bitwiseOR(right), matching_spans)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the benchmark seeds, using each seed's low and high 32 bits as the two hashes."""
    n_bits = min(
        max(1 << (seeds.count() * _FILTER_BITS_PER_SEED).bit_length(), 64),
        MAX_FILTER_BITS,
    )
    probes = explode(array("seed", shiftrightunsigned("seed", 32)))
    bits = seeds.select(probes.alias("probe")).select(
        col("probe").bitwiseAND(n_bits - 1).cast("int").alias("bit")
    )
    bit_mask = call_function("shiftleft", lit(1).cast("long"), col("bit") % 64)
    nonzero_words = (
        bits.groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(bit_mask).alias("flags"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[nonzero_words["cell"].to_numpy()] = nonzero_words["flags"].to_numpy()
    return bitmap.view(np.uint8)


def _might_contain(bit_filter: np.ndarray, probes: np.ndarray) -> np.ndarray:
    filter_bytes = bit_filter.take((probes >> 3).view(np.int64) & (len(bit_filter) - 1))
    return (filter_bytes >> (probes.astype(np.uint8) & 7) & 1).view(bool)


def _hash_seeds(
    bit_filter: np.ndarray | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's seeds that pass the optional Bloom filter, along with their context tokens."""
    for batch in rebatch_by_bytes(batches):
        tokens = tokenize_lowercase(batch["text"], LETTERS_AND_DIGITS)
        token_hashes = tokens.hashes()
        seeds_by_mask = [
            _extract_spaced_seeds(token_hashes, tokens.bounds, mask, bit_filter)
            for mask in SEED_MASKS
        ]
        seeds, positions, rows = map(np.concatenate, zip(*seeds_by_mask))
        starts = tokens.bounds[rows]
        ends = tokens.bounds[rows + 1]
        context_idx = positions[:, None] + np.arange(-_MARGIN, SPAN_TOKENS)
        in_bounds = (starts[:, None] <= context_idx) & (context_idx < ends[:, None])
        context = (
            token_hashes.take(context_idx, mode="clip").astype(np.int32) | 1
        ) * in_bounds
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "seed": seeds.view(np.int64),
                "position": positions - starts,
                "n_tokens": ends - starts,
                "context": pa.ListArray.from_arrays(
                    np.arange(len(rows) + 1) * _CONTEXT_TOKENS, context.ravel()
                ),
            }
        )


def _extract_spaced_seeds(
    token_hashes: np.ndarray,
    bounds: np.ndarray,
    mask: str,
    bit_filter: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slide ``mask`` over the tokens and return the seed hashes with their positions and row indices."""
    seeds = np.zeros(max(len(token_hashes) - len(mask) + 1, 0), np.uint64)
    offsets = np.flatnonzero([bit == "1" for bit in mask])
    for offset, multiplier in zip(offsets, mix64(offsets, int(mask, 2)) | 1):
        seeds += token_hashes[offset : offset + len(seeds)] * multiplier
    if bit_filter is None:
        positions = np.arange(len(seeds))
    else:
        positions = np.flatnonzero(_might_contain(bit_filter, seeds))
        positions = positions[_might_contain(bit_filter, seeds[positions] >> 32)]
    rows = np.searchsorted(bounds, positions, "right") - 1
    in_bounds = positions + len(mask) <= bounds[rows + 1]
    return seeds[positions[in_bounds]], positions[in_bounds], rows[in_bounds]
