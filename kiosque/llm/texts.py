"""Vectorised operations on text batches stored as one byte array, avoiding Python loops over words."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kiosque.llm.arrays import (
    sizes_to_bounds,
    members,
    merge_ranges,
    batch_slices,
    ranges_to_mask,
    range_hashes,
)

# Target bytes of text per batch. A single longer text is processed whole.
PORTION_BYTES = 1 << 18

SPACE = ord(" ")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Word-byte lookup tables for three tokenization modes. Non-ASCII bytes always count as word bytes.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)


class TextBatch(NamedTuple):
    """Concatenated texts, where text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray


class WordBatch(NamedTuple):
    """Words as byte ranges in ``data``. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def single_spaced(self) -> WordBatch:
        """Return the words separated by single spaces, with one leading and one trailing space."""
        spaces = sizes_to_bounds(self.ends - self.starts + 1)
        in_word = np.ones(spaces[-1] + 1, bool)
        in_word[spaces] = False
        data = np.full(len(in_word), SPACE, np.uint8)
        data[in_word] = self.data[
            ranges_to_mask(len(self.data), self.starts, self.ends)
        ]
        return WordBatch(data, spaces[:-1] + 1, spaces[1:], self.bounds)


def to_text_batch(column: pa.Array) -> TextBatch:
    """Convert a string or binary column to a ``TextBatch``, treating nulls as empty texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return TextBatch(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def tokenize_words(texts: TextBatch, word_bytes: np.ndarray = NOT_SPACE) -> WordBatch:
    """Tokenize each text into maximal runs of ``word_bytes``."""
    in_word = word_bytes.take(texts.data)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return WordBatch(texts.data, starts, ends, np.searchsorted(starts, texts.bounds))


def tokenize_lowercase(column: pa.Array, word_bytes: np.ndarray) -> WordBatch:
    """Lowercase and tokenize valid UTF-8 strings, also splitting on non-ASCII punctuation and symbols."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(column), r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " "
    )
    return tokenize_words(to_text_batch(normalised), word_bytes)


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` contains the bytes of ``data[bounds[i]:bounds[i + 1]]``."""
    offsets = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def slice_binary_column(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Build a binary column from the given ranges of ``data``."""
    return binary_column(data[members(starts, ends)], sizes_to_bounds(ends - starts))


def flatten_list_fields(column: pa.Array, *names: str) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per named field."""
    rows = np.repeat(
        np.arange(len(column)), pc.list_value_length(column).fill_null(0).to_numpy()
    )
    return [rows, *(column.flatten().field(name).to_numpy() for name in names)]


def remove_spans(
    texts: TextBatch, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove ranges of ``texts.data``, each within its row. Return each text's remaining bytes and removed spans."""
    # Leave a one-position gap between texts so that ranges from adjacent rows are not merged.
    padded_bounds = texts.bounds + np.arange(len(texts.bounds))
    starts, ends = merge_ranges(starts + rows, ends + rows)
    rows = np.searchsorted(padded_bounds, starts, "right") - 1
    bounds = np.searchsorted(starts, padded_bounds)
    spans = struct_column(
        start=starts - padded_bounds[rows], end=ends - padded_bounds[rows]
    )
    remaining_bytes = texts.data[
        ~ranges_to_mask(len(texts.data), starts - rows, ends - rows)
    ]
    remaining_texts = binary_column(
        remaining_bytes, texts.bounds - sizes_to_bounds(ends - starts)[bounds]
    )
    return remaining_texts, pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), spans
    )


def struct_column(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains about ``PORTION_BYTES`` of data in ``column``."""
    for batch in batches:
        yield from (batch[rows] for rows in _text_batch_slices(batch[column]))


def batched_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` in batches sized by the first column, which must be the text."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[rows] for column in columns))
            for rows in _text_batch_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_batches, result_type)


def _text_batch_slices(column: pa.Array) -> Iterator[slice]:
    return batch_slices(pc.binary_length(column).fill_null(0).to_numpy(), PORTION_BYTES)
