"""Exact pivot-based nearest-neighbour search over a codebook, following LAESA (Micó, Oncina and Vidal, 1994).

By the triangle inequality, ``|d(point, pivot) - d(entry, pivot)|`` is a lower bound on ``d(point, entry)``.
Point-to-pivot distances are computed once, so a new codebook only needs its own distances to the same pivots.
"""

from itertools import pairwise

import numpy as np

from fleetledger.llm.vectors import choose_integer_dtype, max_abs

# The entry index is packed into the low bits of its bound or distance, so a single comparison also breaks ties.
ENTRY_BITS = 8
MAX_ENTRIES = 2**ENTRY_BITS

# Components and distances are clipped to these limits when computing lower bounds. Clipping can only reduce distances,
# so the bounds remain valid for any input and are computed without rounding error.
MAX_COMPONENT = 2**18
MAX_DISTANCE = 2 ** (31 - ENTRY_BITS) - 1

# Cumulative entry counts at which lower bounds are rechecked. Many points finish in the short early rounds.
SEARCH_ROUND_BOUNDS = (1, 4, 16, 48, 96, 144, 192, 224, MAX_ENTRIES)


def choose_pivots(points: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose up to ``max_pivots`` pivots, one far along each of the top principal axes of ``points``.

    The difference in distance to a remote pivot captures the full separation along its axis, and orthogonal axes are
    not redundant. These pivots therefore prune more entries than the same number picked from the points themselves.
    """
    clipped = np.clip(points, -MAX_COMPONENT // 2, MAX_COMPONENT // 2)
    axes = np.linalg.svd(clipped - clipped.mean(axis=0), full_matrices=False)[2][
        :max_pivots
    ]
    return (clipped.mean(axis=0) + MAX_COMPONENT // 2 * axes).astype(np.int64)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot, rounded down."""
    points, pivots = (
        np.clip(vectors, -MAX_COMPONENT, MAX_COMPONENT) for vectors in (points, pivots)
    )
    sq_distances = (
        (points**2).sum(axis=1)[:, None]
        + (pivots**2).sum(axis=1)
        - 2 * points @ pivots.T
    )
    return np.sqrt(np.minimum(sq_distances, MAX_DISTANCE**2)).astype(np.int32)


class PivotSearch:
    """A search index over a codebook of at most ``MAX_ENTRIES`` integer vectors."""

    def __init__(self, entries: np.ndarray, pivots: np.ndarray):
        self.entries = entries.astype(choose_integer_dtype(max_abs(entries)))
        self.sizes = np.array([max_abs(entry) for entry in entries], np.uint64)
        norms = (entries.astype(object) ** 2).sum(axis=1)
        self.norms = norms.astype(choose_integer_dtype(max_abs(norms)))
        self.from_pivots = np.ascontiguousarray(pivot_distances(entries, pivots).T)
        self.evaluations = 0

    def nearest(
        self, points: np.ndarray, distances_to_pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest entry (the lowest index on ties) and the exact squared distance to it.

        Entries are scanned in order of lower bound. The search for a point stops at the first bound that exceeds its
        best distance so far.
        """
        queues = self._queues(distances_to_pivots)
        max_magnitude = max_abs(points)
        best = self._evaluate(points, queues[:, :1] % MAX_ENTRIES, max_magnitude)
        active = np.arange(len(points))
        for start, stop in pairwise(SEARCH_ROUND_BOUNDS):
            batch = queues[active, start:stop]
            # Both distances to a pivot were rounded down, so their difference may be up to 1 too large.
            radius = (
                np.sqrt(
                    np.minimum(best[active] >> ENTRY_BITS, MAX_DISTANCE**2).astype(
                        float
                    )
                )
                + 1
            )
            in_radius = batch >> ENTRY_BITS <= radius.astype(np.int32)[:, None]
            still_active = in_radius[:, :1].any(axis=1)
            if not len(active := active[still_active]):
                break
            # Replace pruned entries with the first entry of the batch to keep the arrays rectangular.
            batch_best = self._evaluate(
                points[active],
                np.where(in_radius, batch, batch[:, :1])[still_active]
                & (MAX_ENTRIES - 1),
                max_magnitude,
            )
            best = best.astype(np.result_type(best, batch_best), copy=False)
            best[active] = np.minimum(best[active], batch_best)
        return (best % MAX_ENTRIES).astype(np.uint8), best >> ENTRY_BITS

    def _queues(self, distances_to_pivots: np.ndarray) -> np.ndarray:
        """Return each point's packed (lower bound, entry index) pairs in ascending order."""
        bounds, diffs = np.zeros(
            (2, len(distances_to_pivots), len(self.entries)), np.int32
        )
        for point_dists, entry_dists in zip(distances_to_pivots.T, self.from_pivots):
            np.maximum(
                bounds,
                np.abs(
                    np.subtract(point_dists[:, None], entry_dists, out=diffs), out=diffs
                ),
                out=bounds,
            )
        return np.sort(
            bounds << ENTRY_BITS | np.arange(len(self.entries), dtype=np.int32), axis=1
        )

    def _evaluate(
        self, points: np.ndarray, candidates: np.ndarray, max_magnitude: int
    ) -> np.ndarray:
        """Return the packed (squared distance, entry index) of each point's nearest candidate."""
        self.evaluations += candidates.size
        candidates = candidates.astype(np.intp)
        upper_bound = (
            points.shape[1]
            * (max_magnitude + int(self.sizes.take(candidates).max())) ** 2
        )
        points, entries, norms = (
            values.astype(choose_integer_dtype(upper_bound), copy=False)
            for values in (
                points,
                self.entries.take(candidates, axis=0),
                self.norms.take(candidates),
            )
        )
        sq_distances = (
            norms
            - 2 * np.einsum("ijk,ik->ij", entries, points)
            + (points**2).sum(axis=1, keepdims=True)
        )
        return (
            sq_distances.astype(
                choose_integer_dtype((upper_bound + 2**31) << ENTRY_BITS)
            )
            << ENTRY_BITS
            | candidates
        ).min(axis=1)
