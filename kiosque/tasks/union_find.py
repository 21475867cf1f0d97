"""Executor-side functions for ``connected_components``: run union-find on bounded chunks of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrow batches per merge: two million edges at Spark's default batch size, regardless of partition size.
BATCHES_PER_MERGE = 200


def local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each chunk of (``src``, ``dst``) edges, map each ``node`` to the smallest node in its component (``root``)."""
    for chunk in batched(batches, BATCHES_PER_MERGE):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(edges[endpoint], nodes).to_numpy()
            for endpoint in ("src", "dst")
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "root": nodes.take(union_edges(np.arange(len(nodes)), src, dst)),
            }
        )


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge edges into a copy of ``roots``, a union-find forest mapping each node to the smallest node in its tree."""
    roots = roots.copy()
    while (is_unmerged := roots[src] != roots[dst]).any():
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
