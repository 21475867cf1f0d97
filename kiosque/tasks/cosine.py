"""Executor-side functions for ``nearest_words``: hash unit vectors into LSH buckets and search within each bucket."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kiosque.tasks.sparse import as_lists

NEAREST_SCHEMA = "word_no int, distance array<double>, other array<int>"

# Quantizing at this scale makes products and sums exact, so a pair has the same distance in every shared bucket.
QUANTIZATION_SCALE = 1 << 26


def compute_lsh_codes(
    vectors: pa.Array, centre: np.ndarray, normals: np.ndarray
) -> pa.Array:
    """Compute one LSH code per vector for each set of hyperplanes through ``centre``.

    The sign bits are decoded as a Gray code, so consecutive codes represent adjacent regions.
    """
    sign_bits = (
        np.einsum("vd,tpd->vtp", _to_matrix(vectors) - centre, normals, optimize=True)
        > 0
    )
    codes = (
        np.logical_xor.accumulate(sign_bits, axis=2)
        @ (1 << np.arange(normals.shape[1]))[::-1]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(codes) + 1) * len(normals), codes.ravel()
    )


def find_nearest_in_bucket(bucket: pa.Table, k: int) -> pa.Table:
    """Return the ids (``other``) and cosine distances of each word's ``k`` nearest neighbours in the bucket."""
    bucket = bucket.sort_by("word_no")
    word_ids = bucket["word_no"].combine_chunks()
    vectors = _to_matrix(bucket["point"].combine_chunks()) / QUANTIZATION_SCALE
    distances = 1 - vectors @ vectors.T
    np.fill_diagonal(distances, np.inf)
    k = min(k, len(word_ids) - 1)
    nearest = np.argpartition(distances, k, axis=1)[:, :k]
    flat_columns = [
        np.take_along_axis(distances, nearest, axis=1).ravel(),
        word_ids.take(nearest.ravel()),
    ]
    list_columns = [
        as_lists(values, np.full(len(word_ids), k)) for values in flat_columns
    ]
    return pa.table([word_ids, *list_columns], ["word_no", "distance", "other"])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
