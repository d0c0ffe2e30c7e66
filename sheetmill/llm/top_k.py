"""Top-k maximum inner product search across shards, given a per-shard search function.

The score of any vector within `radius` of a `centroid` is at most `query . centroid + |query| * radius`. Each query
first searches its home shard, the one with the highest-scoring centroid. It then searches the remaining shards,
pruning those whose upper bound is below the kth score from the home shard.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from sheetmill.llm.tiles import (
    Shards,
    TilingConfig,
    as_matrix,
    build_shards,
    to_aligned_matrices,
    get_max_dimension,
)
from sheetmill.operators.ordering import top_n
from sheetmill.scratch import materialize

# Parallel arrays of query id, vector id and score, with one entry per hit.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


def compute_bounding_ball(points: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """Return the centroid of `points`, a radius that encloses them all, and each point's distance to the centroid."""
    centroid = points.mean(axis=0)
    distances = np.linalg.norm(points - centroid, axis=1)
    # Pad the radius well beyond any floating-point error in the upper bound, so ties are never pruned.
    return (
        centroid,
        distances.max() + 1e-9 * (distances.max() + np.linalg.norm(centroid)),
        distances,
    )


def _describe_shard(shard: pa.Table) -> pa.Table:
    centroid, radius, _ = compute_bounding_ball(
        as_matrix(shard["embedding"], get_max_dimension(shard))
    )
    centroids = pa.array([centroid], pa.list_(pa.float64()))
    return pa.table(
        {"shard": shard["shard"][:1], "embedding": centroids, "radius": [radius]}
    )


def build_ball_shards(df: DataFrame, tiling: TilingConfig) -> Shards:
    """Shard `df` and record each shard's bounding ball in the directory."""
    return build_shards(df, _describe_shard, "radius double", tiling)


def _route_to_best_shard(page: pa.Table, asked: pa.Table) -> tuple[np.ndarray, ...]:
    centroids, queries = to_aligned_matrices(page, asked)
    scores = queries @ centroids.T
    return (
        np.arange(len(asked)),
        page["shard"].to_numpy()[scores.argmax(axis=1)],
        scores.max(axis=1),
    )


def _route_to_candidate_shards(
    page: pa.Table, asked: pa.Table
) -> tuple[np.ndarray, ...]:
    (centroids, queries), shard_ids = (
        to_aligned_matrices(page, asked),
        page["shard"].to_numpy(),
    )
    upper_bounds = queries @ centroids.T + np.outer(
        np.linalg.norm(queries, axis=1), page["radius"].to_numpy()
    )
    # A query without a kth score has a NaN threshold, which prunes nothing. Bounds are clamped to the int64 minimum
    # so that a score clipped to that value prunes nothing either.
    thresholds = asked["floor"].cast(pa.float64(), safe=False).to_numpy()[:, None]
    is_candidate = ~(np.maximum(upper_bounds, -(2.0**63)) < thresholds) & (
        shard_ids != asked["home"].to_numpy()[:, None]
    )
    query_indices, shard_indices = np.nonzero(is_candidate)
    return query_indices, shard_ids[shard_indices], upper_bounds[is_candidate]


def select_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Return the `k` highest-scoring hits per query with a 1-based `rank`, breaking ties by ascending `vec_id`."""
    ranked = top_n(hits, ["query_id"], [desc("score"), "vec_id"], k)
    return ranked.selectExpr("query_id", "position AS rank", "vec_id", "score")


def search_shards(
    shards: Shards,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table], Hits],
    score_type: str,
    k: int,
) -> DataFrame:
    """Run `search(shard, block)` on each shard and its routed query blocks, and merge with `select_top_k_hits`.

    Each query's `floor` column holds its pruning threshold: the kth score so far, or null if there is none yet.
    """
    hit_cols = ["query_id", "vec_id", "score"]

    def find_hits(query_df: DataFrame, visits: DataFrame) -> DataFrame:
        schema = f"query_id long, vec_id long, score {score_type}"
        return shards.meet(
            query_df,
            visits,
            lambda shard, block: pa.table(list(search(shard, block)), hit_cols),
            schema,
        )

    routes_by_query = shards.visits(queries, _route_to_best_shard).groupBy("vec_id")
    home_shards = materialize(
        routes_by_query.agg(expr("max(struct(promise, shard)).shard AS shard")),
        "home-shards",
    )
    unbounded = queries.withColumn("floor", lit(None).cast(score_type))
    home_hits = materialize(
        select_top_k_hits(find_hits(unbounded, home_shards), k), "home-hits"
    )
    thresholds = home_hits.filter(col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS floor"
    )
    bounded = queries.join(
        home_shards.withColumnRenamed("shard", "home"), "vec_id"
    ).join(thresholds, "vec_id", "left")
    visits = materialize(
        shards.visits(bounded, _route_to_candidate_shards).drop("promise"), "visits"
    )
    return select_top_k_hits(
        home_hits.select(hit_cols).union(find_hits(bounded, visits)), k
    )
