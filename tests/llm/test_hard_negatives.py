"""Test hard-negative mining against a brute-force reference, and check bounding-box pruning."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import expr

from sheetmill.llm.hard_negatives import (
    MiningConfig,
    mine_hard_negatives,
    pack_index,
    find_candidate_shards,
)
from sheetmill.llm.r_tree import (
    MAX_SCORE,
    BoundingBoxes,
    RangeQuery,
    RTree,
    packing_order,
)
from sheetmill.llm.tiles import Shards, TilingConfig
from tests.support.compare import assert_rows_equal

SMALL_SHARDS = TilingConfig(shard_numbers=3_000, block_numbers=1_000)


def make_vectors_df(spark, rows):
    """Build a vector DataFrame with extra columns whose names collide with those used during mining."""
    schema = "vec_id long, label int, embedding array<double>, score string, shard int, floors int"
    return spark.createDataFrame(
        [(*row, "x", None, 1) for row in rows], schema
    ).coalesce(2)


def make_clustered_vectors(count: int, dim: int, noise_std: float) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.normal(size=(12, dim))[rng.integers(12, size=count)] + rng.normal(
        0, noise_std, (count, dim)
    )


def brute_force_negatives(
    rows: list[tuple], anchors: list[tuple], config: MiningConfig = MiningConfig()
) -> list[tuple]:
    def quantize(records):
        return [
            (vec_id, label, [math.floor(256 * value) for value in vector])
            for vec_id, label, vector in records
        ]

    expected, rows = [], quantize(rows)
    for anchor_id, anchor_label, query in quantize(anchors):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        candidates = [
            (vec_id, -cost, label)
            for cost, vec_id, label in scored
            if vec_id != anchor_id
        ]
        for positive_id, score, _ in [
            row for row in candidates if row[2] == anchor_label
        ][: config.positives]:
            low, high = config.lowest_percent * score, config.highest_percent * score
            negatives = [
                row
                for row in candidates
                if row[2] != anchor_label and low <= 100 * row[1] <= high
            ][: config.negatives]
            expected += [
                (anchor_id, positive_id, rank, row[0], score, row[1])
                for rank, row in enumerate(negatives, start=1)
            ]
    return expected


def test_packing_tiles_a_grid_into_squares():
    grid = np.array([(x, y) for x in range(16) for y in range(16)], float)
    packed = grid[
        packing_order(grid, np.random.default_rng(0).permutation(256), leaf_rows=16)
    ]
    leaves = BoundingBoxes(packed, packed, np.zeros(256), np.zeros(256)).merged(16)
    assert (
        len(np.unique(packed, axis=0)) == 256 and (leaves.high - leaves.low == 3).all()
    )


def test_range_and_top_k_pruning_returns_exact_results():
    points = np.floor(256 * make_clustered_vectors(20_000, 4, 0.1))
    ids = np.arange(20_000)
    scores = points @ points[0]
    tree = RTree(points, ids, ids % 2, leaf_rows=32)
    median = np.median(scores)
    for low, high, k in [
        (-MAX_SCORE, MAX_SCORE, 5),
        (median - 50, median + 50, 10_000),
        (-MAX_SCORE, median, 5),
    ]:
        tree.rows_scored = 0
        (actual,) = tree.search(
            RangeQuery(points[0], 0, 0, False, *np.array([[low], [high]], float)), k
        )
        in_range = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(scores)
            if vec_id % 2 and low <= score <= high
        )
        assert actual == [
            (-cost, vec_id) for cost, vec_id in in_range[:k]
        ] and 0 < tree.rows_scored < 0.15 * len(points)


def test_bounding_box_tied_with_kth_score_is_not_pruned():
    ids = np.arange(1000)[::-1]
    tree = RTree(np.ones((1000, 2)), ids, np.zeros(1000), leaf_rows=8)
    assert tree.search(
        RangeQuery(np.ones(2), 1, 0, True, np.zeros(1), np.full(1, 2.0)), 2
    ) == [[(2, 0), (2, 2)]]


@pytest.mark.parametrize(
    ("tiling", "mining"),
    [(TilingConfig(), MiningConfig()), (SMALL_SHARDS, MiningConfig(2, 7, 55, 95))],
)
def test_matches_brute_force_with_ties_and_skew(spark, tiling, mining):
    rng = np.random.default_rng(1)
    points = make_clustered_vectors(1200, 5, 0.6).round(1)
    points[::3] = points[0]
    labels = rng.choice(4, 1200, p=[0.5, 0.3, 0.195, 0.005])
    rows = list(zip(rng.permutation(1200).tolist(), labels.tolist(), points.tolist()))
    index = pack_index(make_vectors_df(spark, rows), tiling=tiling)
    assert_rows_equal(
        mine_hard_negatives(index, make_vectors_df(spark, rows[:50]), mining),
        brute_force_negatives(rows, rows[:50], mining),
    )


def test_anchors_are_routed_only_to_candidate_shards(spark):
    rows = [
        (vec_id, vec_id % 2, vector)
        for vec_id, vector in enumerate(make_clustered_vectors(3000, 2, 0.05).tolist())
    ]
    index = pack_index(
        make_vectors_df(spark, [*rows, (-1, 0, [0.0] * 5000)]), tiling=SMALL_SHARDS
    )
    anchors = index.shards.rows.filter("vec_id BETWEEN 0 AND 39").drop("shard")
    total_pairs = 40 * sum(len(page.value) for page in index.shards.pages)

    def compute_selectivity(low: int, high: int, same_label: bool) -> float:
        range_queries = anchors.selectExpr(
            "*", f"array({low}L) AS floors", f"array({high}L) AS ceilings"
        )
        return (
            find_candidate_shards(index, range_queries, same_label).count()
            / total_pairs
        )

    assert (
        compute_selectivity(-MAX_SCORE, MAX_SCORE, True) < 0.6
        and compute_selectivity(40_000, 50_000, False) < 0.2
    )
    shard_dims = index.shards.rows.groupBy("shard").agg(
        expr("min(size(embedding))"), expr("max(size(embedding))")
    )
    assert_rows_equal(shard_dims.drop("shard").distinct(), [(2, 2), (5000, 5000)])


def test_positive_search_probes_few_shards_for_frequent_label(spark, monkeypatch):
    def count_probes(shards, queries, probes, *args):
        probe_counts.append(probes.count())
        return original_meet(shards, queries, probes, *args)

    rows = [
        (vec_id, int(vec_id % 10 == 9), vector)
        for vec_id, vector in enumerate(make_clustered_vectors(3000, 2, 0.05).tolist())
    ]
    index = pack_index(make_vectors_df(spark, rows), tiling=SMALL_SHARDS)
    anchors = rows[:200:10]
    probe_counts, original_meet = [], Shards.meet
    monkeypatch.setattr(Shards, "meet", count_probes)
    assert_rows_equal(
        mine_hard_negatives(index, make_vectors_df(spark, anchors)),
        brute_force_negatives(rows, anchors),
    )
    label_shard_count = (
        index.shards.rows.filter("label = 0").select("shard").distinct().count()
    )
    assert sum(probe_counts[:-1]) < 0.3 * len(anchors) * label_shard_count


def test_handles_edge_case_rows(spark):
    rows = [
        (1, 0, [0.0, 0.0]),
        (2, 0, [-0.001, 0.5]),
        (2, 0, [-0.001, 0.5]),
        (3, 1, [0.0, 0.45]),
        (4, 1, []),
    ]
    rows += [(5, 0, [1.0]), (9, 0, [0.5] * 3000)]
    rows += [
        (6, 2, [9e6 + 0.01, 1.0]),
        (7, 2, [9e6 + 0.03, -1.0, 7.0]),
        (8, 3, [9e6 + 0.02]),
    ]
    invalid_rows = [
        (90, 0, None),
        (91, 0, [1.0, None]),
        (92, 1, [math.nan]),
        (93, 1, [math.inf]),
        (94, None, [1.0]),
    ]
    vectors = make_vectors_df(spark, [*rows, *invalid_rows, (None, 0, [1.0])])
    index = pack_index(vectors)
    assert_rows_equal(
        mine_hard_negatives(index, vectors),
        brute_force_negatives(rows, [rows[0], *rows[2:]]),
    )
    assert mine_hard_negatives(index, vectors.limit(0)).isEmpty()
    assert mine_hard_negatives(pack_index(vectors.limit(0)), vectors).isEmpty()


def test_scores_that_overflow_long_are_clipped(spark):
    vectors = make_vectors_df(
        spark, [(1, 0, [1e300]), (2, 0, [1e300]), (3, 1, [1e200])]
    )
    actual = mine_hard_negatives(pack_index(vectors), vectors.filter("vec_id = 1"))
    assert_rows_equal(actual, [(1, 2, 1, 3, MAX_SCORE, MAX_SCORE)])
