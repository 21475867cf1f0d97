"""Remove every long byte string that occurs more than once in a corpus, using suffix arrays.

A *window* is ``min_length`` consecutive bytes of a text. The suffix array of a corpus is too large for one
task, so windows are partitioned into small blocks such that equal windows are always co-located:

1. A window's *anchor* is its minimizer: the minimum hash of its substrings of a fixed, shorter length.
   Adjacent windows usually share an anchor and are grouped into one *segment*.
2. A segment with a unique anchor contains no duplicates and is dropped. The rest are deduplicated: one copy
   of each is fetched, weighted by its occurrence count.
3. Segments are partitioned into blocks by anchor. In each block, backward extension on the Burrows-Wheeler
   transform finds the intervals of suffixes with a common prefix of ``min_length`` bytes. An interval with
   a total weight above one is a duplicate.
4. A skewed anchor with too many distinct segments for one block, such as boilerplate in many contexts,
   is split by repartitioning its segments with longer anchors. The longest anchor is the window itself.

Duplicate segments are identified by anchor and 64-bit content hash; all other comparisons use the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    zip_with,
)

from kiosque.llm.arrays import (
    bounds_to_group_ids,
    batch_slices,
    range_hashes,
    run_bounds,
    split_ranges,
    rolling_hashes,
    rolling_min,
)
from kiosque.llm.burrows_wheeler import lcp_array, suffix_array, transform
from kiosque.llm.frames import (
    key_field_ddl,
    to_keyed_bytes,
    unpack_columns,
    join_results,
)
from kiosque.llm.texts import (
    PORTION_BYTES,
    SPANS_TYPE,
    TextBatch,
    remove_spans,
    slice_binary_column,
    flatten_list_fields,
    struct_column,
    batched_text_udf,
    to_text_batch,
)
from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize, materialized

# Mean block size, and the size limit per anchor. Indexing uses about 150 bytes of memory per input byte.
BLOCK_BYTES = 1 << 17

_WINDOWS_PER_STEP = 1 << 16


def remove_repeated_bytes(
    documents: DataFrame, min_length: int = 200, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove from each ``text`` every sequence of ``min_length`` bytes that also occurs elsewhere in the corpus.

    Adds ``kept_bytes`` (the remaining UTF-8 bytes, which may be cut mid-character) and ``removed_spans``
    (the maximal removed ranges). All occurrences are removed, including the first. Matches may overlap or
    occur within one text, but never cross text boundaries. Both columns are empty for null and empty texts.
    ``doc_id`` may be null or non-unique; duplicate rows are treated like any other match. The result does not
    depend on ``block_bytes``.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    anchor_lengths = sorted(
        {max(min_length // 5, 1), min_length - min_length // 8, min_length}
    )
    texts = to_keyed_bytes(documents).withColumn("weight", lit(1).cast("long"))
    repeats = _find_repeated_windows(texts, min_length, anchor_lengths, block_bytes)

    dedup_udf = batched_text_udf(
        partial(_remove_repeated_windows, min_length),
        f"kept binary, spans {SPANS_TYPE}",
    )
    deduplicated = join_results(documents, repeats).withColumn(
        "cut", dedup_udf(col("row.text").cast("binary"), "repeats")
    )
    return unpack_columns(
        deduplicated, kept_bytes=col("cut.kept"), removed_spans=col("cut.spans")
    )


@materialized
def _find_repeated_windows(
    texts: DataFrame, length: int, anchor_lengths: Sequence[int], block_bytes: int
) -> DataFrame:
    """Return ``repeats``, a list of (``start``, ``windows``) runs, by ``key`` for weighted texts with duplicates."""
    anchor_length, *remaining_lengths = anchor_lengths
    segments = _find_candidate_segments(texts, length, anchor_length)
    distinct = _distinct_segments(texts, segments, length)

    anchor_sizes = distinct.groupBy("anchor").agg(
        F.sum("size").alias("bytes"), count("*").alias("n")
    )
    skewed_anchors = materialize(
        anchor_sizes.filter((col("bytes") > block_bytes) & lit(bool(remaining_lengths)))
    )
    unskewed_segments = skew_join(
        distinct, skewed_anchors, ["anchor"], "left_anti", frequency="n"
    )
    n_blocks = (distinct.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
    blocks = unskewed_segments.select(
        "key", "weight", "text", pmod("anchor", lit(n_blocks)).alias("block")
    )
    segment_repeats = blocks.groupBy("block").applyInArrow(
        lambda block: _find_block_repeats(block, length),
        f"{key_field_ddl(distinct)}, start long, windows long",
    )
    if not skewed_anchors.isEmpty():
        skewed_segments = skew_join(
            distinct, skewed_anchors, ["anchor"], "left_semi", frequency="n"
        )
        skewed_repeats = _find_repeated_windows(
            skewed_segments.select("key", "text", "weight"),
            length,
            remaining_lengths,
            block_bytes,
        )
        segment_repeats = segment_repeats.unionByName(
            skewed_repeats.select("key", inline(_merge_adjacent_runs(col("repeats"))))
        )

    locations = segments.select(
        col("key").alias("owner"),
        col("start").alias("offset"),
        col("segment").alias("key"),
    )
    run = struct((col("offset") + col("start")).alias("start"), "windows")
    runs = skew_join(locations, segment_repeats, ["key"]).select(
        col("owner").alias("key"), run.alias("run")
    )
    return runs.groupBy("key").agg(collect_set("run").alias("repeats"))


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge adjacent runs in an array of disjoint window ``runs``.

    A split segment can produce runs as short as one window, which would otherwise all be joined to every copy.
    """
    starts = runs["start"]
    ends = F.transform(runs, lambda run: run["start"] + run["windows"])
    merged_starts = sort_array(array_except(starts, ends))
    merged_ends = sort_array(array_except(ends, starts))
    return zip_with(
        merged_starts,
        merged_ends,
        lambda start, end: struct(start.alias("start"), (end - start).alias("windows")),
    )


@materialized
def _find_candidate_segments(
    texts: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once. Duplicates share a ``segment`` key."""
    schema = f"{key_field_ddl(texts)}, weight long, start long, windows long, anchor long, content long, echoes boolean"
    segments = materialize(
        texts.mapInArrow(partial(_split_into_segments, length, anchor_length), schema)
    )
    occurrences = F.sum(col("weight") + col("echoes").cast("long"))
    repeated_anchors = (
        segments.groupBy("anchor").agg(occurrences.alias("n")).filter(col("n") > 1)
    )
    candidates = skew_join(
        segments.drop("echoes"),
        repeated_anchors,
        ["anchor"],
        "left_semi",
        frequency="n",
    )
    return candidates.select(
        "key",
        "weight",
        "start",
        "windows",
        struct("anchor", "content").alias("segment"),
    )


@materialized
def _distinct_segments(texts: DataFrame, segments: DataFrame, length: int) -> DataFrame:
    """Deduplicate segments and return each as a weighted text with its ``anchor`` and ``size``."""
    representatives = segments.groupBy("segment").agg(
        F.sum("weight").alias("weight"),
        F.min(struct("key", "start", "windows")).alias("place"),
    )
    segment_requests = representatives.groupBy("place.key").agg(
        collect_list(struct("segment", "weight", "place.start", "place.windows")).alias(
            "wanted"
        )
    )
    source_texts = (
        texts.select("key", "text")
        .dropDuplicates(["key"])
        .join(materialize(segment_requests), "key")
    )
    schema = "key struct<anchor: long, content: long>, weight long, text binary"
    fetched = source_texts.mapInArrow(partial(_fetch_segments, length), schema)
    return fetched.withColumns({"anchor": col("key.anchor"), "size": F.length("text")})


def _split_into_segments(
    length: int, anchor_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = to_text_batch(batch["text"])
        for offset in range(0, len(texts.data) - length + 1, _WINDOWS_PER_STEP):
            rows, columns = _segments_for_step(texts, offset, length, anchor_length)
            yield pa.record_batch(
                {
                    "key": batch["key"].take(rows),
                    "weight": batch["weight"].take(rows),
                    **columns,
                }
            )


def _segments_for_step(
    texts: TextBatch, offset: int, length: int, anchor_length: int
) -> tuple[np.ndarray, dict]:
    """Return the row indices and segment columns for one step of windows, starting at byte ``offset``."""
    data = texts.data[offset : offset + _WINDOWS_PER_STEP + length - 1]
    hashes_per_window = length - anchor_length + 1
    hashes = rolling_hashes(data, anchor_length)
    anchors = rolling_min(hashes, hashes_per_window)

    text_bounds = (
        texts.bounds[
            slice(*np.searchsorted(texts.bounds, [offset, offset + len(data)]))
        ]
        - offset
    )
    edges = np.union1d(
        run_bounds(anchors),
        np.concatenate([text_bounds, text_bounds - length + 1]).clip(0, len(anchors)),
    )
    _, starts, ends = split_ranges(edges[:-1], edges[1:], hashes_per_window)
    # Two windows in a segment can be equal only if its anchor enters the sliding window again.
    anchor_reenters = hashes[hashes_per_window - 1 :] == anchors
    anchor_reenters[starts] = False
    has_repeated_anchor = np.logical_or.reduceat(anchor_reenters, starts)

    rows = np.searchsorted(texts.bounds, offset + starts, "right") - 1
    in_bounds = offset + starts + length <= texts.bounds[rows + 1]
    rows = rows[in_bounds]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    return rows, {
        "start": offset + starts - texts.bounds[rows],
        "windows": ends - starts,
        "anchor": anchors[starts].view(np.int64),
        "content": range_hashes(data, starts, ends + length - 1).view(np.int64),
        "echoes": has_repeated_anchor[in_bounds],
    }


def _fetch_segments(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = to_text_batch(batch["text"])
        requests = batch["wanted"].flatten()
        rows, offsets, windows = flatten_list_fields(
            batch["wanted"], "start", "windows"
        )
        starts = texts.bounds[rows] + offsets
        sizes = windows + length - 1
        for chunk in batch_slices(sizes, PORTION_BYTES):
            text = slice_binary_column(
                texts.data, starts[chunk], starts[chunk] + sizes[chunk]
            )
            chunk_requests = requests[chunk]
            yield pa.record_batch(
                {
                    "key": chunk_requests.field("segment"),
                    "weight": chunk_requests.field("weight"),
                    "text": text,
                }
            )


def _find_block_repeats(block: pa.Table, length: int) -> pa.Table:
    """Return the runs of duplicate windows in one block's segments."""
    data, bounds = to_text_batch(block["text"].combine_chunks())
    rows = bounds_to_group_ids(bounds)
    # Suffixes whose first ``length`` bytes cross a segment boundary are not valid windows and get zero weight.
    is_window = np.arange(length, len(data) + length) <= bounds[1:][rows]
    weights = np.append(block["weight"].to_numpy()[rows] * is_window, 0)

    suffixes = suffix_array(data, length)
    intervals = np.flatnonzero(lcp_array(transform(data, suffixes), length) < length)
    is_repeated_interval = np.add.reduceat(weights[suffixes], intervals) > 1
    repeated = np.empty(len(suffixes), bool)
    repeated[suffixes] = np.repeat(
        is_repeated_interval, np.diff(intervals, append=len(suffixes))
    )

    repeat_mask = repeated[:-1] & is_window
    runs = run_bounds(repeat_mask, rows)
    starts = runs[:-1][repeat_mask[runs[:-1]]]
    ends = runs[1:][repeat_mask[runs[:-1]]]
    rows = rows[starts]
    return pa.table(
        {
            "key": block["key"].take(rows),
            "start": starts - bounds[rows],
            "windows": ends - starts,
        }
    )


def _remove_repeated_windows(
    length: int, text: pa.Array, repeats: pa.Array
) -> pa.Array:
    texts = to_text_batch(text)
    rows, offsets, windows = flatten_list_fields(repeats, "start", "windows")
    starts = texts.bounds[rows] + offsets
    deduplicated, spans = remove_spans(
        texts, rows, starts, starts + windows + length - 1
    )
    return struct_column(kept=deduplicated, spans=spans)
