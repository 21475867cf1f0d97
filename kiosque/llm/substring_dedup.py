"""Deduplicate long word sequences that appear in an earlier document, using difference-cover anchors.

A *window* is ``min_words`` consecutive words. An *anchor* is a shorter n-gram, hashed only where its position
modulo a period lies in a difference cover. For any two equal windows, some offset smaller than the period
maps both positions into the cover, so the windows share an anchor at that offset.

1. Each anchor shared by multiple documents is paired with its *origin*, its first occurrence in the earliest
   of them. The number of pairs is therefore linear, not quadratic, in the number of copies of a passage.
2. Each pair is extended word by word in both directions. Windows inside a match are duplicates.
3. A window around a shared anchor may differ from the origin and still equal a window in another document.
   That window also differs from the origin, so these unmatched windows are compared with each other.

Words and windows are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    floor,
    struct,
    substring,
    when,
)

from kiosque.llm.arrays import (
    members,
    merge_ranges,
    bounds_to_group_ids,
    ranges_to_mask,
    run_bounds,
    rolling_hashes,
    rolling_min,
)
from kiosque.llm.frames import (
    key_field_ddl,
    to_keyed_bytes,
    unpack_columns,
    join_results,
)
from kiosque.llm.texts import (
    SPANS_TYPE,
    binary_column,
    remove_spans,
    rebatch_by_bytes,
    flatten_list_fields,
    struct_column,
    batched_text_udf,
    to_text_batch,
    tokenize_words,
)
from kiosque.operators.joins import skew_join
from kiosque.sources.scratch import materialize, materialized

# Perfect difference sets by period: every residue is the difference of two members.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

# Origin texts are fetched in pages to avoid shuffling a long text for a short match.
PAGE_WORDS = 256
_HASH_BYTES = 8


class _WindowConfig(NamedTuple):
    window: int
    period: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can start before its anchor."""
        return self.period - 1

    @property
    def anchor(self) -> int:
        return self.window - self.reach


def remove_repeated_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove every sequence of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace. Adds ``n_words``, ``n_removed``, ``kept_text`` (original layout
    preserved) and ``removed_spans`` (the removed UTF-8 byte ranges). Matches within a text or between rows
    with the same id are ignored, and rows with a null id are excluded from matching.
    Null and empty texts have no words and an empty ``kept_text``.
    """
    if min_words < 1:
        raise ValueError("min_words must be positive")
    # A longer period gives fewer but shorter anchors. At a third of a window, chance matches are still rare.
    shape = _WindowConfig(
        min_words,
        max(period for period in DIFFERENCE_COVERS if period - 1 <= min_words * 2 // 3),
    )
    repeats = _find_repeated_windows(
        to_keyed_bytes(documents.filter(col("doc_id").isNotNull())), shape
    )

    dedup_udf = batched_text_udf(
        partial(_remove_repeated_words, min_words),
        f"words long, removed long, kept binary, spans {SPANS_TYPE}",
    )
    joined = join_results(documents, _force_shuffle_join(repeats))
    return unpack_columns(
        joined.withColumn("cut", dedup_udf(col("row.text").cast("binary"), "repeats")),
        n_words=col("cut.words"),
        n_removed=col("cut.removed"),
        kept_text=col("cut.kept").cast("string"),
        removed_spans=col("cut.spans"),
    )


@materialized
def _find_repeated_windows(texts: DataFrame, shape: _WindowConfig) -> DataFrame:
    """Return ``repeats``, a list of (``start``, ``windows``) runs, for each ``key`` with duplicate windows."""
    distinct_texts = texts.dropDuplicates(["key"])
    stretches = _with_origin_words(
        _build_candidate_ranges(_find_shared_anchors(texts, shape)),
        distinct_texts,
        shape,
    )
    schema = f"{key_field_ddl(texts)}, start long, windows long, left_over long"
    extended = materialize(
        distinct_texts.join(_force_shuffle_join(stretches), "key").mapInArrow(
            partial(_extend_anchor_matches, shape), schema
        )
    )

    unmatched = extended.filter(col("left_over").isNotNull())
    hash_stats = unmatched.groupBy("left_over").agg(
        F.min("key.doc_id").alias("first_holder"), count("*").alias("n")
    )
    duplicates = skew_join(
        unmatched, hash_stats.filter(col("n") > 1), ["left_over"], frequency="n"
    )
    duplicates = duplicates.filter(col("key.doc_id") > col("first_holder")).select(
        *extended.columns
    )
    repeats = extended.filter(col("left_over").isNull()).unionByName(duplicates)
    return repeats.groupBy("key").agg(
        collect_list(struct("start", "windows")).alias("repeats")
    )


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Prevent a broadcast join. Position lists compress so well that their stored size understates memory use."""
    return df.hint("merge")


@materialized
def _find_shared_anchors(texts: DataFrame, shape: _WindowConfig) -> DataFrame:
    """Return the ``first`` and ``last`` position per text of each ``anchor`` shared by multiple documents."""
    schema = f"{key_field_ddl(texts)}, anchor long, first long, last long"
    anchors = materialize(texts.mapInArrow(partial(_hash_anchors, shape), schema))
    shared = (
        anchors.groupBy("anchor")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    return skew_join(anchors, shared, ["anchor"], "left_semi", frequency="holders")


@materialized
def _build_candidate_ranges(anchors: DataFrame) -> DataFrame:
    """Join anchors to their origins and merge pairs with the same origin ``page`` and ``shift``.

    An anchor that recurs within a text is extended only from its first occurrence. The remaining windows up
    to its last occurrence are compared as unmatched windows, so its origin's windows must be included too.
    """
    origins = anchors.groupBy("anchor").agg(
        F.min(struct("key", "first")).alias("place"),
        bool_or(col("last") > col("first")).alias("recurs"),
        count("*").alias("holders"),
    )
    pairs = skew_join(anchors, origins, ["anchor"], frequency="holders")
    pairs = pairs.filter((col("key") != col("place.key")) | col("recurs"))
    return pairs.groupBy(
        "key",
        col("place.key").alias("origin"),
        floor(col("place.first") / PAGE_WORDS).alias("page"),
        (col("place.first") - col("first")).alias("shift"),
    ).agg(
        F.min("first").alias("lowest"),
        F.max("first").alias("highest"),
        F.max("last").alias("last"),
    )


@materialized
def _with_origin_words(
    stretches: DataFrame, texts: DataFrame, shape: _WindowConfig
) -> DataFrame:
    """Collect each text's candidate ranges, with an earlier origin's word hashes (``words``) aligned to ``start``."""
    page_requests = stretches.groupBy(col("origin").alias("key")).agg(
        collect_set(struct("page")).alias("pages")
    )
    schema = f"{key_field_ddl(texts)}, page long, words binary"
    pages = texts.join(_force_shuffle_join(page_requests), "key").mapInArrow(
        partial(_fetch_pages, shape), schema
    )
    with_pages = skew_join(
        stretches, pages.withColumnRenamed("key", "origin"), ["origin", "page"]
    )

    page_offset = col("lowest") + col("shift") - col("page") * PAGE_WORDS
    n_words = col("highest") - col("lowest") + shape.reach + shape.window
    words = substring(
        "words",
        (page_offset * _HASH_BYTES + 1).cast("int"),
        (n_words * _HASH_BYTES).cast("int"),
    )
    candidate_range = struct(
        (col("lowest") - shape.reach).alias("start"),
        "last",
        when(col("origin.doc_id") < col("key.doc_id"), words).alias("words"),
    )
    return with_pages.groupBy("key").agg(
        collect_list(candidate_range).alias("stretches")
    )


def _hash_anchors(
    shape: _WindowConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    in_cover = np.isin(np.arange(shape.period), DIFFERENCE_COVERS[shape.period])
    for batch in rebatch_by_bytes(batches):
        words = tokenize_words(to_text_batch(batch["text"]))
        rows = bounds_to_group_ids(words.bounds)
        positions = np.arange(len(rows)) - words.bounds[rows]
        sizes = np.diff(words.bounds)[rows]
        in_bounds = (positions + shape.anchor <= sizes) & (sizes >= shape.window)
        indices = np.flatnonzero(in_cover[positions % shape.period] & in_bounds)

        hashes = rolling_hashes(words.hashes(), shape.anchor).view(np.int64)
        indices = indices[np.argsort(hashes[indices], kind="stable")]
        groups = run_bounds(hashes[indices], rows[indices])
        # Restore text order so that the keys compress well.
        order = np.argsort(indices[groups[:-1]])
        first = indices[groups[:-1][order]]
        last = indices[groups[1:][order] - 1]
        keys = batch["key"].take(rows[first])
        yield pa.record_batch(
            {
                "key": keys,
                "anchor": hashes[first],
                "first": positions[first],
                "last": positions[last],
            }
        )


def _fetch_pages(
    shape: _WindowConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each page's word hashes, with overlap for all windows around its anchors, zero-padded outside the text."""
    offsets = np.arange(-shape.reach, PAGE_WORDS + shape.window - 1)
    for batch in rebatch_by_bytes(batches):
        words = tokenize_words(to_text_batch(batch["text"]))
        rows, pages = flatten_list_fields(batch["pages"], "page")
        starts = words.bounds[rows, None]
        ends = words.bounds[rows + 1, None]
        indices = starts + pages[:, None] * PAGE_WORDS + offsets
        hashes = words.hashes().take(indices, mode="clip") * (
            (starts <= indices) & (indices < ends)
        )
        column = binary_column(hashes.ravel(), np.arange(len(rows) + 1) * len(offsets))
        yield pa.record_batch(
            {"key": batch["key"].take(rows), "page": pages, "words": column}
        )


def _extend_anchor_matches(
    shape: _WindowConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of windows that match an origin, and the hash of each unmatched window around a shared anchor."""
    for batch in rebatch_by_bytes(batches):
        words = tokenize_words(to_text_batch(batch["text"]))
        hashes = words.hashes()
        word_rows = bounds_to_group_ids(words.bounds)
        rows, starts, last_anchors = flatten_list_fields(
            batch["stretches"], "start", "last"
        )
        text_starts = words.bounds[rows]
        text_ends = words.bounds[rows + 1]

        origin = to_text_batch(batch["stretches"].flatten().field("words"))
        bounds = origin.bounds // _HASH_BYTES
        range_ids = bounds_to_group_ids(bounds)
        indices = members(text_starts + starts, text_starts + starts + np.diff(bounds))
        word_matches = hashes.take(indices, mode="clip") == origin.data.view(np.uint64)
        word_matches &= (text_starts[range_ids] <= indices) & (
            indices < text_ends[range_ids]
        )
        match_starts = np.flatnonzero(rolling_min(word_matches, shape.window))
        matched = np.zeros(len(hashes), bool)
        matched[
            indices[
                match_starts[
                    range_ids[match_starts]
                    == range_ids[match_starts + shape.window - 1]
                ]
            ]
        ] = True

        candidate_ranges = merge_ranges(
            text_starts + starts.clip(0),
            np.minimum(text_starts + last_anchors, text_ends - shape.window) + 1,
        )
        unmatched = np.flatnonzero(
            ranges_to_mask(len(hashes), *candidate_ranges) & ~matched
        )
        runs = run_bounds(matched, word_rows)
        is_match = matched[runs[:-1]]
        for run_starts, windows, digests in (
            (
                runs[:-1][is_match],
                np.diff(runs)[is_match],
                pa.nulls(is_match.sum(), pa.int64()),
            ),
            (
                unmatched,
                np.ones_like(unmatched),
                rolling_hashes(hashes, shape.window)[unmatched].view(np.int64),
            ),
        ):
            keys = batch["key"].take(word_rows[run_starts])
            offsets = run_starts - words.bounds[word_rows[run_starts]]
            yield pa.record_batch(
                {
                    "key": keys,
                    "start": offsets,
                    "windows": windows,
                    "left_over": digests,
                }
            )


def _remove_repeated_words(window: int, text: pa.Array, repeats: pa.Array) -> pa.Array:
    texts = to_text_batch(text)
    words = tokenize_words(texts)
    rows, offsets, windows = flatten_list_fields(repeats, "start", "windows")
    starts = words.bounds[rows] + offsets
    ends = starts + windows + window - 1
    removed = members(*merge_ranges(starts, ends))
    # Remove each word together with its trailing whitespace.
    byte_ends = np.minimum(
        np.append(words.starts, len(texts.data))[ends], texts.bounds[rows + 1]
    )
    deduplicated, spans = remove_spans(texts, rows, words.starts[starts], byte_ends)
    counts = np.diff(np.searchsorted(removed, words.bounds))
    return struct_column(
        words=np.diff(words.bounds), removed=counts, kept=deduplicated, spans=spans
    )
