"""A KD-tree over one shard's integer vectors, with batched best-first search."""

import math
import pickle
from typing import NamedTuple

import numpy as np

INFINITE_DISTANCE = np.iinfo(np.int64).max
METRICS = ("inner_product", "euclidean")

# Distances are clipped to this magnitude, which preserves their order relative to those that fit in a long.
MAX_DISTANCE = INFINITE_DISTANCE - 1


class Neighbours(NamedTuple):
    """Distance and id arrays of the same shape. Distances are squared Euclidean or negated inner products."""

    distances: np.ndarray
    ids: np.ndarray

    def precede(self, other: "Neighbours") -> np.ndarray:
        """Return a mask of the neighbours that are closer than ``other``, breaking ties by lower id."""
        return (self.distances < other.distances) | (
            (self.distances == other.distances) & (self.ids < other.ids)
        )

    def at(self, *index) -> "Neighbours":
        return Neighbours(self.distances[index], self.ids[index])


def choose_exact_dtype(
    queries: np.ndarray, points: np.ndarray, euclidean: bool
) -> type:
    """Choose a dtype that keeps every sum exact: float64 (much faster to multiply), else int64, else Python ints."""
    point_max, query_max = (
        np.abs(values.astype(float)).max(axis=0) for values in (points, queries)
    )
    upper_bound = (
        (point_max + query_max) ** 2 if euclidean else point_max * query_max
    ).sum()
    return (
        np.float64
        if upper_bound < 2**52
        else np.int64 if upper_bound < 2**62 else object
    )


def box_distances(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, euclidean: bool
) -> np.ndarray:
    """Return each query's minimum distance to its bounding box. Cast queries to :func:`choose_exact_dtype` first."""
    if euclidean:
        return _clip_to_int64(
            np.square(queries - np.minimum(np.maximum(queries, low), high)).sum(axis=1)
        )
    return _clip_to_int64(-(queries * np.where(queries > 0, high, low)).sum(axis=1))


def _clip_to_int64(distances: np.ndarray) -> np.ndarray:
    return (
        np.clip(distances, -MAX_DISTANCE, MAX_DISTANCE)
        if distances.dtype == object
        else distances
    ).astype(np.int64)


class KdTree:
    """A KD-tree that splits at the median of the widest axis. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Each node stores a tight bounding box and its minimum id, so ties can be resolved without visiting it. Points that
    tie on the split axis are ordered by id, so the lowest ids among identical vectors share a leaf.
    """

    def __init__(
        self, ids: np.ndarray, points: np.ndarray, metric: str, leaf_size: int
    ):
        self.euclidean = metric == "euclidean"
        self.first_leaf = (
            2 ** max(0, math.ceil(math.log2(len(ids) / max(2, leaf_size)))) - 1
        )
        self.points_scored = 0
        order = np.arange(len(ids))
        self.spans = [slice(0, len(ids))]
        boxes = []
        self.splits = np.zeros((self.first_leaf, 3), np.int64)
        for node in range(2 * self.first_leaf + 1):
            span = self.spans[node]
            node_points = points[order[span]]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append((low, high, ids[order[span]].min()))
            if node < self.first_leaf:
                mid = len(node_points) // 2
                axis = np.argmax(high.astype(float) - low)
                order[span] = order[span][
                    np.lexsort((ids[order[span]], node_points[:, axis]))
                ]
                self.splits[node] = (
                    axis,
                    points[order[span][mid], axis],
                    ids[order[span][mid]],
                )
                self.spans += slice(span.start, span.start + mid), slice(
                    span.start + mid, span.stop
                )
        self.low, self.high, self.least_id = map(np.array, zip(*boxes))
        self.ids, self.points = ids[order], points[order]

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        tree = cls.__new__(cls)
        vars(tree).update(pickle.loads(data))
        return tree

    def leaves_of(self, ids: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Route each given point through the splits and return its zero-based leaf index."""
        nodes = np.zeros(len(ids), int)
        for _ in range(self.first_leaf.bit_length()):
            axes, *medians = self.splits[nodes].T
            nodes = (
                2 * nodes
                + 2
                - Neighbours(points[np.arange(len(ids)), axes], ids).precede(
                    Neighbours(*medians)
                )
            )
        return nodes - self.first_leaf

    def search(
        self,
        queries: np.ndarray,
        k: int,
        limits: Neighbours,
        own_ids: np.ndarray | None = None,
    ) -> Neighbours:
        """Find each query's ``k`` nearest neighbours that rank ahead of its limit, padding the result with the limit.

        Each query has its own priority queue of nodes, ordered by minimum distance to their bounding boxes. On each
        iteration, every active query pops its closest node and stops if that is farther than its current k-th neighbour.
        """
        dtype = choose_exact_dtype(
            queries, np.stack((self.low[0], self.high[0])), self.euclidean
        )
        typed_queries = queries.astype(dtype)
        points = self.points.astype(dtype)
        top_k = Neighbours(*(np.repeat(limit[:, None], k, axis=1) for limit in limits))
        queues = np.full((len(queries), len(self.spans)), INFINITE_DISTANCE)
        active = np.arange(len(queries))
        queues[:, 0] = self._bounds(typed_queries, np.zeros_like(active))
        while len(active):
            nodes = queues[active].argmin(axis=1)
            lower_bounds = Neighbours(queues[active, nodes], self.least_id[nodes])
            kth = top_k.at(active, -1)
            queues[active, nodes] = INFINITE_DISTANCE
            still_active = (lower_bounds.distances < INFINITE_DISTANCE) & (
                lower_bounds.distances <= kth.distances
            )
            should_visit = still_active & lower_bounds.precede(kth)
            is_internal = nodes < self.first_leaf
            query_indices = active[should_visit & is_internal]
            parents = nodes[should_visit & is_internal]
            for children in (2 * parents + 1, 2 * parents + 2):
                queues[query_indices, children] = self._bounds(
                    typed_queries[query_indices], children
                )
            if (at_leaf := should_visit & ~is_internal).any():
                self._scan_leaves(
                    active[at_leaf],
                    nodes[at_leaf],
                    typed_queries,
                    points,
                    top_k,
                    own_ids,
                )
            active = active[still_active]
        return top_k

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return box_distances(queries, self.low[nodes], self.high[nodes], self.euclidean)

    def _scan_leaves(
        self,
        query_indices: np.ndarray,
        leaves: np.ndarray,
        queries: np.ndarray,
        points: np.ndarray,
        top_k: Neighbours,
        own_ids: np.ndarray | None,
    ) -> None:
        """Score each leaf against the queries visiting it, and merge any better neighbours into ``top_k`` in place."""
        hits = []
        for leaf in np.unique(leaves):
            rows = query_indices[leaves == leaf]
            span = self.spans[leaf]
            distances = -(queries[rows] @ points[span].T)
            if self.euclidean:
                distances = (
                    2 * distances
                    + np.square(queries[rows]).sum(1)[:, None]
                    + np.square(points[span]).sum(1)
                )
            distances = _clip_to_int64(distances)
            self.points_scored += distances.size
            row, column = np.nonzero(distances <= top_k.distances[rows, -1:])
            hits.append((rows[row], distances[row, column], self.ids[span][column]))
        hit_query_indices, distances, ids = map(np.concatenate, zip(*hits))
        candidates = Neighbours(distances, ids)
        keep_mask = candidates.precede(top_k.at(hit_query_indices, -1))
        if own_ids is not None:
            keep_mask &= ids != own_ids[hit_query_indices]
        _merge_neighbours(top_k, hit_query_indices[keep_mask], candidates.at(keep_mask))


def _merge_neighbours(
    top_k: Neighbours, query_indices: np.ndarray, candidates: Neighbours
) -> None:
    k = top_k.ids.shape[1]
    rows = np.unique(query_indices)
    query_indices = np.concatenate((np.repeat(rows, k), query_indices))
    merged = Neighbours(
        *(
            np.concatenate((old[rows].ravel(), new))
            for old, new in zip(top_k, candidates)
        )
    )
    order = np.lexsort((merged.ids, merged.distances, query_indices))
    top_indices = order[
        np.searchsorted(query_indices[order], rows)[:, None] + np.arange(k)
    ]
    top_k.distances[rows], top_k.ids[rows] = merged.at(top_indices)
