"""Exact top-k inner product search, using branch and bound on one ball tree per shard.

No vector within `radius` of a `centre` scores more than `query . centre + |query| * radius`, so a node whose bound is
below a query's current kth score is pruned (Ram and Gray, "Maximum Inner-Product Search Using Cone Trees"). Each query
searches one shard first, then uses its kth score as the threshold for the other shards that could still beat it.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetmill.llm.tiles import (
    TilingConfig,
    filter_finite_vectors,
    to_aligned_matrices,
    deduplicate_queries,
    quantize_sql,
)
from sheetmill.llm.top_k import (
    Hits,
    compute_bounding_ball,
    build_ball_shards,
    search_shards,
)
from sheetmill.scratch import materialize

LEAF_ROWS = 256
QUERY_BATCH_SIZE = 8_192

# Scores are clipped to [-LARGEST, LARGEST], which reserves NO_SCORE as the sentinel for an empty slot.
LARGEST, NO_SCORE = 2**63 - 1, -(2**63)


class BallNode(NamedTuple):
    """A tree node covering shard `rows` that lie within `radius` of `centre`. `halves` holds its children, if any."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    halves: tuple[BallNode, ...]


def build_tree(
    points: np.ndarray, indices: np.ndarray, leaf_rows: int = LEAF_ROWS
) -> BallNode:
    """Build a ball tree by recursive median splits along the line between two distant points, even for duplicates."""
    node_points = points[indices]
    centre, radius, distances = compute_bounding_ball(node_points)
    if len(indices) <= leaf_rows:
        return BallNode(indices, centre, radius, ())
    offsets = node_points - node_points[distances.argmax()]
    sorted_indices = indices[
        np.argsort(offsets @ offsets[np.linalg.norm(offsets, axis=1).argmax()])
    ]
    return BallNode(
        indices,
        centre,
        radius,
        tuple(
            build_tree(points, half, leaf_rows)
            for half in np.array_split(sorted_indices, 2)
        ),
    )


class TreeSearch:
    """Batched top-k search of one tree. `scores` and `found` hold each query's current scores and IDs, best first."""

    def __init__(
        self,
        points: np.ndarray,
        ids: np.ndarray,
        queries: np.ndarray,
        query_ids: np.ndarray,
        floors: np.ndarray,
        k: int,
    ) -> None:
        self._points = points
        self._ids = ids
        self._queries = queries
        self._own_ids = query_ids
        self._norms = np.linalg.norm(queries, axis=1)
        self._floors = floors.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.found = np.zeros((len(queries), k), np.int64)
        self.products = 0

    def visit(self, node: BallNode, active: np.ndarray) -> None:
        """Search `node` for each `active` query that cannot prune it, starting at the child with the higher bound."""
        active = active[self._bound(node, active) >= self._floors[active]]
        if len(active) and node.halves:
            left, right = node.halves
            left_first = self._bound(left, active) >= self._bound(right, active)
            self.visit(left, active[left_first])
            self.visit(right, active)
            self.visit(left, active[~left_first])
        elif len(active):
            self._scan(node, active)

    def _bound(self, node: BallNode, active: np.ndarray) -> np.ndarray:
        return np.maximum(
            self._queries[active] @ node.centre + self._norms[active] * node.radius,
            NO_SCORE,
        )

    def _scan(self, leaf: BallNode, active: np.ndarray) -> None:
        queries, points, ids = (
            self._queries[active],
            self._points[leaf.rows],
            self._ids[leaf.rows],
        )
        # Doubles represent integers exactly only up to 2 ** 53. Fall back to Python integers for larger scores.
        if (
            self._norms[active].max() * (np.linalg.norm(leaf.centre) + leaf.radius)
            >= 2**52
        ):
            queries, points = (
                np.frompyfunc(int, 1, 1)(matrix) for matrix in (queries, points)
            )
        scores = np.clip(queries @ points.T, -LARGEST, LARGEST).astype(np.int64)
        scores[
            (scores < self._floors[active, None]) | (ids == self._own_ids[active, None])
        ] = NO_SCORE
        self.products += scores.size
        has_candidates = scores.max(axis=1) > NO_SCORE
        active = active[has_candidates]
        scores = scores[has_candidates]
        candidate_ids = np.hstack(
            [self.found[active], np.broadcast_to(ids, scores.shape)]
        )
        scores = np.hstack([self.scores[active], scores])
        top_indices = np.lexsort((candidate_ids, ~scores))[:, : self.scores.shape[1]]
        self.found[active] = np.take_along_axis(candidate_ids, top_indices, 1)
        self.scores[active] = np.take_along_axis(scores, top_indices, 1)
        self._floors[active] = np.maximum(self._floors[active], self.scores[active, -1])


def _search_shard(shard: pa.Table, asked: pa.Table, k: int) -> Hits:
    (points, queries), query_ids = (
        to_aligned_matrices(shard, asked),
        asked["vec_id"].to_numpy(),
    )
    thresholds = asked["floor"].fill_null(NO_SCORE).to_numpy()
    search = TreeSearch(
        points, shard["vec_id"].to_numpy(), queries, query_ids, thresholds, k
    )
    tree = build_tree(points, np.arange(len(points)))
    for batch in np.array_split(
        np.arange(len(queries)), 1 + len(queries) // QUERY_BATCH_SIZE
    ):
        search.visit(tree, batch)
    query_idx, rank_idx = np.nonzero(search.scores > NO_SCORE)
    return (
        query_ids[query_idx],
        search.found[query_idx, rank_idx],
        search.scores[query_idx, rank_idx],
    )


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    return filter_finite_vectors(df).withColumn("embedding", expr(quantize_sql(scale)))


def exact_top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    scale: int = 1024,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the top `k` vectors per query, or all if there are fewer.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Components are quantized to
    `floor(scale * x)`, so scores are integer inner products and ties are exact; the smaller ID ranks first. Scores that
    overflow a long are clipped. A query never matches its own ID. Null IDs, null vectors and vectors with a null or
    non-finite component are excluded. Shorter vectors are treated as zero-padded, and a very long vector does not widen
    the others in memory. Queries are deduplicated, but vectors are not. The result is empty if either input is empty.
    """
    distinct_queries_df = materialize(
        deduplicate_queries(_quantize_vectors(queries_df, scale)), "queries"
    )
    return search_shards(
        build_ball_shards(_quantize_vectors(vectors_df, scale), tiling),
        distinct_queries_df,
        partial(_search_shard, k=k),
        "long",
        k,
    )
