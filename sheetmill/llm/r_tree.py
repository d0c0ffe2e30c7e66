"""An R-tree over labelled integer vectors, for top-k inner product search within score ranges. Used inside tasks.

The tree is bulk-loaded with sort-tile-recursive (Leutenegger et al., "STR: A Simple and Efficient Algorithm for R-Tree
Packing"). Each dimension of a bounding box contributes between `min(q * low, q * high)` and `max(q * low, q * high)`
to the inner product with the query, which gives lower and upper bounds on the scores of all rows in the box.
"""

from __future__ import annotations

import heapq
import math
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 128
FAN_OUT = 16

# Minimum slabs per split. In high dimensions, splitting on every axis would produce more tiles than rows.
MIN_SLABS = 4

# Scores are clipped to fit in a long.
MAX_SCORE = 2**63 - 1


class BoundingBoxes(NamedTuple):
    """Minimum bounding boxes, each with its `low` and `high` corners and its minimum and maximum label."""

    low: np.ndarray
    high: np.ndarray
    first_label: np.ndarray
    last_label: np.ndarray

    def merged(self, group_size: int) -> BoundingBoxes:
        """Merge each group of `group_size` consecutive boxes into one bounding box."""
        starts = np.arange(0, len(self.low), group_size)
        return BoundingBoxes(
            *(
                ufunc.reduceat(field, starts)
                for ufunc, field in zip((np.minimum, np.maximum) * 2, self)
            )
        )

    def sliced(self, selection: slice) -> BoundingBoxes:
        """Return the boxes in the given slice."""
        return BoundingBoxes(*(field[selection] for field in self))


class RangeQuery(NamedTuple):
    """A query for rows with the given `label` (or any other label if `same_label` is false), excluding `own_id`.

    Range `i` covers scores from `floors[i]` to `ceilings[i]`, inclusive.
    """

    vector: np.ndarray
    own_id: int
    label: int
    same_label: bool
    floors: np.ndarray
    ceilings: np.ndarray

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return the inner product of the query vector with each point."""
        return _clip_scores(points @ self.vector)

    def reach(self, boxes: BoundingBoxes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and the lower and upper score bounds of boxes that may contain a match for any range."""
        positive = np.maximum(self.vector, 0)
        negative = np.minimum(self.vector, 0)
        lower_bounds = _clip_scores(boxes.low @ positive + boxes.high @ negative)
        upper_bounds = _clip_scores(boxes.high @ positive + boxes.low @ negative)
        if self.same_label:
            label_mask = (boxes.first_label <= self.label) & (
                self.label <= boxes.last_label
            )
        else:
            label_mask = (boxes.first_label != self.label) | (
                boxes.last_label != self.label
            )
        overlaps = (lower_bounds[:, None] <= self.ceilings) & (
            upper_bounds[:, None] >= self.floors
        )
        indices = np.flatnonzero(label_mask & overlaps.any(axis=1))
        return indices, lower_bounds[indices], upper_bounds[indices]


def _clip_scores(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -MAX_SCORE, MAX_SCORE) if scores.dtype == object else scores


def to_exact_dtype(
    points: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert two integer-valued matrices to Python ints if multiplying them as doubles could lose precision."""
    bound = np.abs(points).max(initial=0) * np.abs(queries).sum(axis=1).max(initial=0)
    as_integers = np.frompyfunc(int, 1, 1)
    return (
        (points, queries)
        if bound < 2**52
        else (as_integers(points), as_integers(queries))
    )


def packing_order(
    points: np.ndarray, indices: np.ndarray, leaf_rows: int
) -> np.ndarray:
    """Return `indices` in leaf order by recursively sorting along the widest dimension and splitting into slabs.

    Each slab holds a power-of-two number of full leaves, so that internal nodes span few slabs.
    """
    num_leaves = math.ceil(len(indices) / leaf_rows)
    subset = points[indices]
    if num_leaves <= 1 or not subset.size:
        return indices
    order = indices[
        np.argsort(
            subset[:, np.argmax(subset.max(axis=0) - subset.min(axis=0))], kind="stable"
        )
    ]
    num_slabs = max(MIN_SLABS, math.ceil(num_leaves ** (1 / points.shape[1])))
    size = leaf_rows << (math.ceil(num_leaves / num_slabs) - 1).bit_length()
    return np.concatenate(
        [
            packing_order(points, order[i : i + size], leaf_rows)
            for i in range(0, len(indices), size)
        ]
    )


class RTree:
    """A packed R-tree for one shard. Node `n` covers the `FAN_OUT` nodes starting at `n * FAN_OUT` one level down."""

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        labels: np.ndarray,
        leaf_rows: int = LEAF_ROWS,
    ) -> None:
        order = packing_order(points, np.arange(len(points)), leaf_rows)
        self._points = points[order]
        self._ids = ids[order]
        self._labels = labels[order]
        self._leaf_rows = leaf_rows
        self._levels = [
            BoundingBoxes(
                self._points, self._points, self._labels, self._labels
            ).merged(leaf_rows)
        ]
        while len(self._levels[-1].low) > FAN_OUT:
            self._levels.append(self._levels[-1].merged(FAN_OUT))
        self.rows_scored = 0

    def search(self, query: RangeQuery, k: int) -> list[list[tuple[int, int]]]:
        """Return the top `k` (score, id) pairs for each range, ordered by descending score, then ascending id.

        Uses best-first search. Once a range has `k` results, its lower bound is raised to the k-th score. The bound
        stays inclusive because a box that only ties that score may still contain a smaller id.
        """
        query = query._replace(floors=query.floors.copy())
        top_k: list[list[tuple]] = [[] for _ in query.floors]
        queue = [(-MAX_SCORE, -MAX_SCORE, len(self._levels), 0)]
        while queue:
            neg_upper_bound, lower_bound, level, node = heapq.heappop(queue)
            active_ranges = query.floors <= -neg_upper_bound
            if not active_ranges.any():
                break
            if lower_bound > query.ceilings[active_ranges].max():
                continue
            if level == 0:
                self._scan(
                    slice(node * self._leaf_rows, (node + 1) * self._leaf_rows),
                    query,
                    top_k,
                    k,
                )
                continue
            children = self._levels[level - 1].sliced(
                slice(node * FAN_OUT, (node + 1) * FAN_OUT)
            )
            for child_idx, low, high in zip(
                *(array.tolist() for array in query.reach(children))
            ):
                heapq.heappush(
                    queue, (-high, low, level - 1, node * FAN_OUT + child_idx)
                )
        return [
            [(-int(neg_score), row_id) for neg_score, row_id in results]
            for results in top_k
        ]

    def _scan(
        self, leaf: slice, query: RangeQuery, top_k: list[list[tuple]], k: int
    ) -> None:
        scores = query.scores(self._points[leaf])
        ids = self._ids[leaf]
        self.rows_scored += len(ids)
        eligible = ((self._labels[leaf] == query.label) == query.same_label) & (
            ids != query.own_id
        )
        in_range = (
            eligible
            & (scores >= query.floors[:, None])
            & (scores <= query.ceilings[:, None])
        )
        for range_idx in np.flatnonzero(in_range.any(axis=1)):
            candidates = zip(
                (-scores[in_range[range_idx]]).tolist(),
                ids[in_range[range_idx]].tolist(),
            )
            top_k[range_idx] = sorted([*top_k[range_idx], *candidates])[:k]
            if len(top_k[range_idx]) == k:
                query.floors[range_idx] = -top_k[range_idx][-1][0]
