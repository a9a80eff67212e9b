"""An R-tree over count vectors that generates candidates for set similarity search.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure
Indexes" (2017). A set's tokens are hashed into buckets, and its bucket counts form a point. For two
sets, the sum of the element-wise minima is an upper bound on the intersection size, and the sum of
the maxima is a lower bound on the union size. A bounding box gives these bounds for all its points.
"""

import numpy as np

from tallyhouse.llm.similarity import Jaccard

_FANOUT = 16


def count_vectors(
    tokens: np.ndarray, sizes: np.ndarray, num_buckets: int
) -> np.ndarray:
    """Return one row of bucket counts per set, given concatenated token hashes and set ``sizes``."""
    flat_indices = (
        np.repeat(np.arange(len(sizes)) * num_buckets, sizes) + tokens % num_buckets
    )
    counts = np.bincount(flat_indices, minlength=len(sizes) * num_buckets)
    return counts.astype(np.min_scalar_type(counts.max())).reshape(-1, num_buckets)


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices so nearby points share a node, splitting recursively on the highest-variance axis."""
    if len(indices) <= _FANOUT:
        return indices
    subset = points[indices]
    indices = indices[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [_bulk_load_order(points, part) for part in (indices[:split], indices[split:])]
    )


class CountTree:
    """A bulk-loaded R-tree. Each level stores the lower and upper corners of its bounding boxes."""

    def __init__(self, points: np.ndarray):
        self._rows = _bulk_load_order(points, np.arange(len(points)))
        low = high = points[self._rows]
        self._levels = [(low, high)]
        while len(low) > _FANOUT:
            node_starts = np.arange(0, len(low), _FANOUT)
            low = np.minimum.reduceat(low, node_starts)
            high = np.maximum.reduceat(high, node_starts)
            self._levels.insert(0, (low, high))

    def candidates(self, point: np.ndarray, threshold: Jaccard) -> np.ndarray:
        """Return row indices whose similarity upper bound meets the threshold, with no false negatives."""
        nodes = np.zeros(1, np.int64)
        for low, high in self._levels:
            nodes = (nodes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            nodes = nodes[nodes < len(low)]
            max_overlap = np.minimum(high[nodes], point).sum(axis=1, dtype=np.int64)
            min_union = np.maximum(low[nodes], point).sum(axis=1, dtype=np.int64)
            nodes = nodes[threshold.reached(max_overlap, max_overlap + min_union)]
        return self._rows[nodes]
