"""An R-tree over sets encoded as count vectors, giving an upper bound on their overlap with a query set."""

import numpy as np

FANOUT = 8


def count_vectors(token_sets: list[np.ndarray]) -> np.ndarray:
    """Hash tokens into buckets and count each set's tokens per bucket.

    The overlap of two sets is at most the sum of their element-wise minima. This bound is tight only
    when few distinct tokens collide, so the bucket count is roughly the median set size.
    """
    n_buckets = int(
        np.clip(np.median([len(tokens) for tokens in token_sets]), 16, 2048)
    )
    points = np.stack(
        [
            np.bincount((tokens % n_buckets).view(np.int64), minlength=n_buckets)
            for tokens in token_sets
        ]
    )
    return points.astype(np.min_scalar_type(points.max()))


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points so that similar ones share a node, by recursively splitting on the highest-variance axis."""
    if len(indices) <= FANOUT:
        return indices
    capacity = FANOUT
    while capacity * FANOUT < len(indices):
        capacity *= FANOUT
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    split_index = max(len(indices) // (2 * capacity), 1) * capacity
    return np.concatenate(
        [_bulk_load_order(points, half) for half in np.split(indices, [split_index])]
    )


class CountRTree:
    """A bulk-loaded R-tree. Each node stores only the upper corner of its bounding box and its minimum set size."""

    def __init__(self, points: np.ndarray) -> None:
        self._order = _bulk_load_order(points, np.arange(len(points)))
        upper_bounds = points[self._order]
        min_sizes = upper_bounds.sum(axis=1, dtype=np.int64)
        self._levels = [(upper_bounds, min_sizes)]
        while len(upper_bounds) > FANOUT:
            starts = np.arange(0, len(upper_bounds), FANOUT)
            upper_bounds = np.maximum.reduceat(upper_bounds, starts)
            min_sizes = np.minimum.reduceat(min_sizes, starts)
            self._levels.insert(0, (upper_bounds, min_sizes))

    def search(self, query: np.ndarray, min_percent: int) -> np.ndarray:
        """Return indices of sets whose Jaccard similarity to ``query`` may reach ``min_percent``, most likely first."""
        query_size = int(query.sum())
        nodes = np.zeros(1, np.int64)
        for upper_bounds, min_sizes in self._levels:
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(upper_bounds)]
            max_overlap = np.minimum(upper_bounds[nodes], query).sum(
                axis=1, dtype=np.int64
            )
            margin = 100 * max_overlap - min_percent * (
                query_size + np.maximum(min_sizes[nodes] - max_overlap, 0)
            )
            nodes = nodes[margin >= 0]
            margin = margin[margin >= 0]
        return self._order[nodes[np.argsort(-margin, kind="stable")]]
