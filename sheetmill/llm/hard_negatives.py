"""Hard negative mining for contrastive training: find rows with a different label that score close to a positive.

The vectors are indexed in one distributed R-tree. Spark bulk-loads the upper levels into shards (see `tiles`) using
sort-tile-recursive with the label as the first coordinate, and the shard directory stores each shard's bounding box.
Anchors are routed only to shards whose label and score ranges can match. Within a shard, `r_tree` builds the lower
levels and runs a best-first search. Positives have no initial score window, so the most promising shard is searched
first and its kth score is used to prune the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from sheetmill.llm.r_tree import (
    MAX_SCORE,
    BoundingBoxes,
    RangeQuery,
    RTree,
    to_exact_dtype,
)
from sheetmill.llm.tiles import (
    Shards,
    TilingConfig,
    as_matrix,
    build_shards,
    filter_finite_vectors,
    to_aligned_matrices,
    quantize_sql,
    get_max_dimension,
)
from sheetmill.operators.ordering import top_n
from sheetmill.scratch import materialize

_HIT_SCHEMA = pa.schema(
    {
        "anchor_id": pa.int64(),
        "window": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


@dataclass(frozen=True)
class MiningConfig:
    """Number of `positives` per anchor, number of `negatives` per positive, and the score window for negatives.

    The window bounds are percentages of the positive's score. Rows scoring above the window are more likely to be
    mislabelled than to be hard negatives.
    """

    positives: int = 5
    negatives: int = 5
    lowest_percent: int = 80
    highest_percent: int = 100


@dataclass(frozen=True)
class PackedIndex:
    """Materialized `shards` of vectors, with each component quantized as `floor(scale * x)`."""

    shards: Shards
    scale: int


def _quantize_vectors(df: DataFrame, scale: int) -> DataFrame:
    valid_df = filter_finite_vectors(df, "bigint(label) AS label").filter(
        "label IS NOT NULL"
    )
    return valid_df.withColumn("embedding", expr(quantize_sql(scale)))


def _compute_bounding_box(shard: pa.Table) -> pa.Table:
    points = as_matrix(shard["embedding"], get_max_dimension(shard))
    labels = shard["label"].to_numpy()
    low, high = (
        pa.array([corner], pa.list_(pa.float64()))
        for corner in (points.min(axis=0), points.max(axis=0))
    )
    bounds = {
        "embedding": low,
        "high": high,
        "first_label": [labels.min()],
        "last_label": [labels.max()],
    }
    return pa.table({"shard": shard["shard"][:1], **bounds})


def pack_index(
    vectors: DataFrame, scale: int = 256, tiling: TilingConfig = TilingConfig()
) -> PackedIndex:
    """Index the valid rows of `vec_id`, `embedding` and integer `label`, quantizing components as `floor(scale * x)`."""
    bounds_schema = "high array<double>, first_label long, last_label long"
    return PackedIndex(
        build_shards(
            _quantize_vectors(vectors, scale),
            _compute_bounding_box,
            bounds_schema,
            tiling,
            first=["label"],
        ),
        scale,
    )


def _build_range_queries(
    asked: pa.Table, vectors: np.ndarray, same_label: bool
) -> Iterator[RangeQuery]:
    anchor_rows = zip(
        *(asked[name].to_pylist() for name in ("vec_id", "label", "floors", "ceilings"))
    )
    for vector, (anchor_id, label, floors, ceilings) in zip(vectors, anchor_rows):
        yield RangeQuery(
            vector,
            anchor_id,
            label,
            same_label,
            *np.array([floors, ceilings], vectors.dtype),
        )


def _route_to_candidate_shards(
    page: pa.Table, asked: pa.Table, same_label: bool
) -> tuple[np.ndarray, ...]:
    low, vectors = to_aligned_matrices(page, asked)
    corners, vectors = to_exact_dtype(
        np.stack([low, as_matrix(page["high"], low.shape[1])]), vectors
    )
    boxes = BoundingBoxes(
        *corners, page["first_label"].to_numpy(), page["last_label"].to_numpy()
    )
    box_indices, min_scores, max_scores = zip(
        *(
            query.reach(boxes)
            for query in _build_range_queries(asked, vectors, same_label)
        )
    )
    anchor_indices = np.repeat(np.arange(len(asked)), [*map(len, box_indices)])
    midpoints = (np.concatenate(min_scores) + np.concatenate(max_scores)).astype(
        float
    ) / 2
    return (
        anchor_indices,
        page["shard"].to_numpy()[np.concatenate(box_indices)],
        midpoints,
    )


def _route_to_best_shard(page: pa.Table, asked: pa.Table) -> tuple[np.ndarray, ...]:
    """Route each anchor to the shard with the highest score range midpoint among those that may contain its label."""
    anchor_indices, shards, midpoints = _route_to_candidate_shards(
        page, asked, same_label=True
    )
    best = np.lexsort((-midpoints, anchor_indices))[
        np.unique(anchor_indices, return_index=True)[1]
    ]
    return anchor_indices[best], shards[best], midpoints[best]


def _search_shard(
    shard: pa.Table, asked: pa.Table, same_label: bool, k: int
) -> pa.Table:
    """Return the top `k` rows in one shard for each anchor and score window."""
    points, vectors = to_exact_dtype(*to_aligned_matrices(shard, asked))
    tree = RTree(points, shard["vec_id"].to_numpy(), shard["label"].to_numpy())
    hits = [np.empty((0, len(_HIT_SCHEMA)), np.int64)]
    for query in _build_range_queries(asked, vectors, same_label):
        window_results = enumerate(tree.search(query, k))
        anchor_hits = [
            (query.own_id, window, row_id, score)
            for window, rows in window_results
            for score, row_id in rows
        ]
        hits.append(np.array(anchor_hits, np.int64).reshape(-1, len(_HIT_SCHEMA)))
    return pa.table(list(np.concatenate(hits).T), names=_HIT_SCHEMA.names).cast(
        _HIT_SCHEMA
    )


def find_candidate_shards(
    index: PackedIndex, asked: DataFrame, same_label: bool
) -> DataFrame:
    """Pair each `vec_id` in `asked` with every `shard` whose bounding box may match one of its score windows."""
    return index.shards.visits(
        asked, partial(_route_to_candidate_shards, same_label=same_label)
    ).drop("promise")


def _search_candidate_shards(
    index: PackedIndex,
    asked: DataFrame,
    candidate_shards: DataFrame,
    same_label: bool,
    k: int,
) -> DataFrame:
    search = partial(_search_shard, same_label=same_label, k=k)
    return index.shards.meet(
        asked,
        candidate_shards,
        search,
        "anchor_id long, window int, vec_id long, score long",
    )


def _top_k_per_window(hits: DataFrame, k: int) -> DataFrame:
    """Return the top `k` hits per anchor and `window` (an index into `floors` and `ceilings`), ranked in `position`."""
    return top_n(hits, ["anchor_id", "window"], [desc("score"), "vec_id"], k)


def _find_positives(index: PackedIndex, asked: DataFrame, k: int) -> DataFrame:
    """Return the top `k` same-label rows per anchor. Shards that can only tie the initial kth score are still searched."""
    unbounded = asked.selectExpr(
        "*", f"array(-{MAX_SCORE}L) AS floors", f"array({MAX_SCORE}L) AS ceilings"
    )
    shards_by_anchor = index.shards.visits(unbounded, _route_to_best_shard).groupBy(
        "vec_id"
    )
    best_shards = materialize(
        shards_by_anchor.agg(expr("max(struct(promise, shard)).shard AS shard")),
        "home-shards",
    )
    initial_hits = materialize(
        _top_k_per_window(
            _search_candidate_shards(index, unbounded, best_shards, True, k), k
        ),
        "home-hits",
    )
    kth_scores = initial_hits.filter(col("position") == k).selectExpr(
        "anchor_id AS vec_id", "array(score) AS kth"
    )
    bounded = (
        unbounded.join(kth_scores, "vec_id", "left")
        .withColumn("floors", expr("nvl(kth, floors)"))
        .drop("kth")
    )
    remaining_shards = materialize(
        find_candidate_shards(index, bounded, True).join(
            best_shards, ["vec_id", "shard"], "anti"
        ),
        "visits",
    )
    return _top_k_per_window(
        initial_hits.drop("position").union(
            _search_candidate_shards(index, bounded, remaining_shards, True, k)
        ),
        k,
    )


def _find_negatives(index: PackedIndex, asked: DataFrame, k: int) -> DataFrame:
    """Return the top `k` rows with a different label for each anchor and score window."""
    return _top_k_per_window(
        _search_candidate_shards(
            index,
            asked,
            materialize(find_candidate_shards(index, asked, False), "visits"),
            False,
            k,
        ),
        k,
    )


def _compute_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Collect each anchor's positives with their integer score window bounds, dropping those with an empty window."""
    one_percent_sql = "CAST(score AS decimal(19)) * 0.01"
    bounded = positives.selectExpr(
        "*",
        f"greatest(ceil({one_percent_sql} * {config.lowest_percent}), -{MAX_SCORE}) AS low",
        f"least(floor({one_percent_sql} * {config.highest_percent}), {MAX_SCORE}) AS high",
    )
    windows_sql = "sort_array(collect_list(struct(position, vec_id, score, bigint(low) AS low, bigint(high) AS high)))"
    return (
        bounded.filter("low <= high")
        .groupBy("anchor_id")
        .agg(expr(f"{windows_sql} AS windows"))
    )


def mine_hard_negatives(
    index: PackedIndex, anchors: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return triplets as `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score` and `negative_score`.

    Scores are integer inner products, clipped to fit a long. Rows are ranked by descending score, with ties broken by
    the smaller id. An anchor's positives are the top rows with the same label and a different id. Each positive is
    paired with the top rows of other labels within its score window, or all of them if there are too few. A positive
    that scores below zero has an empty window. The search is exact.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Shorter vectors are
    treated as zero-padded, and a very long vector does not cause the others to be padded in memory. Anchors are
    deduplicated by id, keeping the one that sorts last; indexed rows are not deduplicated. Other columns are ignored.
    The result is empty if the index or `anchors` is empty.
    """
    last_per_id = (
        _quantize_vectors(anchors, index.scale)
        .groupBy("vec_id")
        .agg(expr("max(struct(label, embedding)) AS last"))
    )
    unique_anchors = materialize(last_per_id.select("vec_id", "last.*"), "anchors")
    windows = materialize(
        _compute_score_windows(
            _find_positives(index, unique_anchors, config.positives), config
        ),
        "positives",
    )
    bounds = windows.selectExpr(
        "anchor_id AS vec_id", "windows.low AS floors", "windows.high AS ceilings"
    )
    negatives = _find_negatives(
        index, unique_anchors.join(bounds, "vec_id"), config.negatives
    )
    return negatives.join(windows, "anchor_id").selectExpr(
        "anchor_id",
        "windows[window].vec_id AS positive_id",
        "position AS rank",
        "vec_id AS negative_id",
        "windows[window].score AS positive_score",
        "score AS negative_score",
    )
