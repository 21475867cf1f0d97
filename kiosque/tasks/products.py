"""Executor-side functions for ``Cooccurrence``: compute partial sums of matrix cells and merge them by row block."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kiosque.tasks.sparse import chunks, greatest, list_sizes, positions, runs

PACKET_SCHEMA = "block int, packet array<binary>"

# Chunk size: the number of vector entries or matrix cells a task processes at a time.
PORTION = 1 << 20


class _PartialSums(NamedTuple):
    """Sparse matrix cells over sorted ``terms``. Each key is ``row_term_id << 32 | column_term_id``."""

    terms: pa.Array
    own_weights: np.ndarray
    keys: np.ndarray
    weights: np.ndarray
    n_texts: np.ndarray


def sum_cells(
    n_blocks: int, upper: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield serialized partial sums per row ``block``. Each entry adds ``factor * vector`` to its term's row."""
    for chunk in chunks(batches, "vector", PORTION):
        entries, sizes = chunk["vector"].flatten(), list_sizes(chunk["vector"])
        tf, factor, entry_weights = (
            entries.field(name).to_numpy() for name in ("tf", "factor", "own_weight")
        )
        terms, own_weights, term_ids = _dictionary_encode(
            entries.field("term").cast(pa.binary()), entry_weights
        )
        blocks = np.array([zlib.crc32(term) % n_blocks for term in terms.to_pylist()])[
            term_ids
        ]
        copies = np.repeat(chunk["copies"].to_numpy(), sizes)
        ends = np.repeat(np.cumsum(sizes), sizes)
        widths = (
            ends - np.arange(1, len(ends) + 1) if upper else np.repeat(sizes, sizes)
        )

        active_entries = np.flatnonzero((factor > 0) & (widths > 0))
        active_entries = active_entries[
            np.argsort((blocks << 32 | term_ids)[active_entries])
        ]
        for start, size in zip(
            *runs(blocks[active_entries], np.cumsum(widths[active_entries]) // PORTION)
        ):
            rows = active_entries[start : start + size]
            a = np.repeat(rows, widths[rows])
            b = positions(ends[rows] - widths[rows], widths[rows])
            cells = _totals(
                term_ids[a] << 32 | term_ids[b],
                copies[a] * factor[a] * tf[b],
                copies[a],
            )
            packet = _pack(_PartialSums(terms, own_weights, *cells))
            yield pa.record_batch(
                {"block": pa.array([blocks[rows[0]]], pa.int32()), "packet": [packet]}
            )


def add_packets(
    kind: type, k: int | None, min_strength: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge partial sums and yield each row's top ``k`` off-diagonal pairs by weight that reach ``min_strength``."""
    partial_sums, n_pending_cells = [], 0
    for batch in batches:
        for packet in batch["packet"]:
            partial_sums.append(_unpack(packet.as_py(), kind))
            n_pending_cells += len(partial_sums[-1].keys)
            if n_pending_cells > max(PORTION, len(partial_sums[0].keys) // 2):
                partial_sums = [_merge_partial_sums(partial_sums)]
                n_pending_cells = 0
    if not partial_sums:
        return
    terms, own_weights, keys, weights, n_texts = _merge_partial_sums(partial_sums)
    partial_sums.clear()
    terms, (a, b) = terms.view(pa.string()), _split_keys(keys)
    selected = np.flatnonzero(
        (a != b) & (weights / own_weights[a] >= min_strength)
        if min_strength
        else a != b
    )
    if k is not None:
        selected = selected[greatest(a[selected], weights[selected], k)]
    for chunk in np.array_split(selected, 16 * len(selected) // PORTION + 1):
        columns = {"term_a": terms.take(a[chunk]), "term_b": terms.take(b[chunk])}
        columns |= {"n_texts": n_texts[chunk], "weight": weights[chunk]}
        yield pa.record_batch(
            columns | {"own_a": own_weights[a[chunk]], "own_b": own_weights[b[chunk]]}
        )


def _merge_partial_sums(partial_sums: list[_PartialSums]) -> _PartialSums:
    terms, own_weights, keys, weights, n_texts = zip(*partial_sums)
    offsets = np.cumsum([0, *map(len, terms)])
    terms, own_weights, term_ids = _dictionary_encode(
        pa.concat_arrays(terms), np.concatenate(own_weights)
    )
    keys = np.concatenate(
        [
            _remap_keys(local_keys, term_ids[offset:])
            for local_keys, offset in zip(keys, offsets)
        ]
    )
    return _PartialSums(
        terms,
        own_weights,
        *_totals(keys, np.concatenate(weights), np.concatenate(n_texts)),
    )


def _dictionary_encode(
    terms: pa.Array, own_weights: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sorted distinct terms, their weights, and the dictionary index of each input term."""
    encoded = terms.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    term_ids = np.argsort(order)[encoded.indices.to_numpy()]
    weights = np.empty(len(order), np.int64)
    weights[term_ids] = own_weights
    return encoded.dictionary.take(order), weights, term_ids


def _totals(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    order = np.argsort(keys, kind="stable")
    starts, _ = runs(keys[order])
    return [
        keys[order[starts]],
        *(np.add.reduceat(column[order], starts) for column in columns),
    ]


def _split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32, keys & 0xFFFFFFFF


def _remap_keys(keys: np.ndarray, new_term_ids: np.ndarray) -> np.ndarray:
    a, b = _split_keys(keys)
    return new_term_ids[a] << 32 | new_term_ids[b]


def _pack(sums: _PartialSums) -> list[bytes]:
    """Serialize partial sums, storing each referenced term once and delta-encoding the keys."""
    is_used = np.zeros(len(sums.terms), bool)
    for term_ids in _split_keys(sums.keys):
        is_used[term_ids] = True
    terms = sums.terms.filter(is_used)
    key_deltas = np.diff(_remap_keys(sums.keys, np.cumsum(is_used) - 1), prepend=0)
    lengths = pc.binary_length(terms).to_numpy()
    term_bytes = np.frombuffer(terms.buffers()[2], np.uint8, lengths.sum())
    return list(
        map(
            _compress,
            (
                term_bytes,
                lengths,
                sums.own_weights[is_used],
                key_deltas,
                sums.weights,
                sums.n_texts,
            ),
        )
    )


def _unpack(packet: list[bytes], kind: type) -> _PartialSums:
    dtypes = (np.uint8, np.int32, np.int64, np.int64, kind, np.int64)
    term_bytes, lengths, own_weights, key_deltas, weights, n_texts = map(
        _decompress, packet, dtypes
    )
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    terms = pa.Array.from_buffers(
        pa.binary(),
        len(lengths),
        [None, pa.py_buffer(offsets), pa.py_buffer(term_bytes)],
    )
    return _PartialSums(terms, own_weights, np.cumsum(key_deltas), weights, n_texts)


def _compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress with zstd. Shuffling groups the zero high bytes of small values so they compress well."""
    byte_planes = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(byte_planes).to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def _decompress(data: bytes, kind: type) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(data[4:], int.from_bytes(data[:4]), "zstd"), np.uint8
    )
    return (
        np.stack(byte_planes.reshape(np.dtype(kind).itemsize, -1), axis=1)
        .view(kind)
        .ravel()
    )
