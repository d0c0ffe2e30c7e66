"""Test exact and approximate vector search against a brute-force reference."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from sheetmill.llm import ball_tree, cross_polytope, queries
from sheetmill.llm.cross_polytope import CrossPolytopeHasher
from sheetmill.llm.tiles import Shards, TilingConfig
from tests.support.compare import assert_matches_sql, assert_rows_equal, collect_rows

SMALL_TILES = TilingConfig(shard_numbers=12_000, block_numbers=2_000)
INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [1.0, 1.0]),
]


def make_vectors_df(spark, rows):
    """Build a DataFrame of vectors with two extra columns whose names conflict with those the searches use."""
    schema = "vec_id long, embedding array<double>, score string, tile int"
    return spark.createDataFrame([(*row, "x", None) for row in rows], schema).coalesce(
        2
    )


def brute_force_knn(rows: list[tuple], query_rows: list[tuple], k: int) -> list[tuple]:
    expected = []
    for query_id, query in query_rows:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return expected


def whole(rows: list[tuple]) -> list[tuple]:
    return [
        (vec_id, [math.floor(1024 * value) for value in vector])
        for vec_id, vector in rows
    ]


def make_clustered_vectors(count: int, dimension: int, std: float) -> np.ndarray:
    rng = np.random.default_rng(5)
    return rng.normal(size=(20, dimension))[rng.integers(20, size=count)] + rng.normal(
        0, std, (count, dimension)
    )


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize("tiling", [TilingConfig(), SMALL_TILES])
def test_exact_search_handles_ties_and_skew(spark, tiling):
    points = make_clustered_vectors(1500, 6, 0.5).round()
    points[::3] = points[0]
    rows = list(
        zip(np.random.default_rng(1).permutation(1500).tolist(), points.tolist())
    )
    actual = ball_tree.exact_top_k(
        make_vectors_df(spark, rows),
        make_vectors_df(spark, rows[:60]),
        10,
        tiling=tiling,
    )
    assert_rows_equal(actual, brute_force_knn(whole(rows), whole(rows[:60]), 10))


def test_bounds_prune_search_and_shared_kth_score_improves_pruning():
    points = np.floor(1024 * make_clustered_vectors(8000, 8, 0.1))
    ids = np.arange(8000)
    tree = ball_tree.build_tree(points, ids, leaf_rows=32)

    def run_search(lower_bounds):
        search = ball_tree.TreeSearch(
            points, ids, points[:50], ids[:50], lower_bounds, 10
        )
        search.visit(tree, ids[:50])
        return search

    baseline = run_search(np.full(50, ball_tree.NO_SCORE))
    assert (
        run_search(2 * baseline.scores[:, -1]).products
        < baseline.products / 2
        < 0.15 * 50 * 8000
    )


def test_shuffle_grows_at_most_6x_for_4x_clustered_rows(spark, monkeypatch):
    original_meet = Shards.meet
    shuffle_counts = Counter()

    def counting_meet(shards, query_df, visits, *args):
        shuffle_counts[row_count] += (
            visits.count() + shards.rows.join(visits, "shard", "semi").count()
        )
        return original_meet(shards, query_df, visits, *args)

    monkeypatch.setattr(Shards, "meet", counting_meet)
    for row_count in (2_000, 8_000):
        rows = list(enumerate(make_clustered_vectors(row_count, 4, 0.02).tolist()))
        ball_tree.exact_top_k(
            make_vectors_df(spark, rows),
            make_vectors_df(spark, rows[::20]),
            5,
            tiling=TilingConfig(3_600),
        )
    assert shuffle_counts[8_000] <= 6 * shuffle_counts[2_000]


def test_exact_search_handles_edge_case_rows(spark):
    rows = [
        (1, [0.0, 0.0]),
        (2, [-0.0001, 0.5]),
        (2, [-0.0001, 0.5]),
        (3, [1.0]),
        (4, []),
        (5, [2e6 + 0.001, 1.0]),
    ]
    rows.append((6, [2e6 + 0.003, -1.0, 7.0]))
    vectors = make_vectors_df(spark, rows + INVALID_VECTOR_ROWS)
    assert_rows_equal(
        ball_tree.exact_top_k(vectors, vectors, 10),
        brute_force_knn(whole(rows), whole(dict(rows).items()), 10),
    )
    overflow_df = make_vectors_df(spark, [(1, [1e300]), (2, [-1e300])])
    assert_rows_equal(
        ball_tree.exact_top_k(overflow_df, overflow_df, 1).select("score"),
        [(1 - 2**63,)] * 2,
    )
    assert ball_tree.exact_top_k(vectors.limit(0), vectors, 10).isEmpty()


def test_exact_query_matches_reference_sql(spark, medium_folder):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW embeddings AS FROM '{medium_folder}/embeddings.parquet'"
    )
    assert_matches_sql(
        queries.exact_neighbours(spark, medium_folder),
        queries.EXACT_NEIGHBOURS_SQL,
        connection,
    )


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1.0, 1.0], [1.0, -1.0]])
    assert np.array_equal(
        cross_polytope.hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2))
    )


@pytest.mark.parametrize(
    "vector",
    [make_clustered_vectors(1, 20, 1), np.eye(1, 20)],
    ids=["few ties", "many ties"],
)
def test_probes_start_at_query_bucket_and_are_ordered_by_closeness(vector):
    hasher = CrossPolytopeHasher(dimension=20, tables=3)
    probes = hasher.probes(vector[0], 40)
    assert np.array_equal(probes[:, 0], hasher.codes(1e200 * vector)[0])
    for (first, second), table_probes in zip(
        hasher.closeness(vector)[0].astype(float), probes
    ):
        assert np.array_equal(
            table_probes,
            np.argsort(-np.add.outer(first, second), axis=None, kind="stable")[:40],
        )


def test_lsh_reaches_target_recall_with_few_probes_on_clustered_data(spark):
    rows = list(
        enumerate(
            (
                make_clustered_vectors(1200, 24, 0.3)
                * np.linspace(0.8, 1.2, 1200)[:, None]
            ).tolist()
        )
    )
    vectors = make_vectors_df(spark, rows)
    query_df = make_vectors_df(spark, rows[:100])
    expected = brute_force_knn(rows, rows[:100], 10)
    index = cross_polytope.tune_probes(
        cross_polytope.build_index(vectors, tiling=SMALL_TILES),
        query_df,
        10,
        sample_size=30,
    )
    actual = collect_rows(cross_polytope.find_nearest_neighbours(index, query_df, 10))
    assert (
        len(actual) == len(expected)
        and min(index.recall, recall(actual, expected)) >= 0.9
    )
    assert index.probes * index.hashes.tables < 0.05 * index.hashes.buckets
    assert [row[3] for row in actual] == pytest.approx(
        [np.dot(rows[row[0]][1], rows[row[2]][1]) for row in actual]
    )


def test_oversized_vector_is_found_without_increasing_hash_dimension(spark):
    rows = [*enumerate(make_clustered_vectors(300, 8, 0.1).tolist())]
    rows.append((300, [3 * value for value in rows[0][1]] + [0.0] * 200_000 + [1.0]))
    index = cross_polytope.build_index(make_vectors_df(spark, rows))
    actual = cross_polytope.find_nearest_neighbours(
        index, make_vectors_df(spark, [rows[0], rows[300]]), 1
    )
    assert (
        index.hashes.dimension == 8
        and actual.count() == 2
        and actual.filter("query_id = 0").first().vec_id == 300
    )


def test_lsh_returns_all_candidates_for_edge_case_rows(spark):
    rows = [
        (1, [1.0, 2.0]),
        (2, [-1.0, -2.0]),
        (4, [0.5]),
        (3, [0.5]),
        (3, [0.5]),
        (5, [0.0, 0.0, 3.0]),
    ]
    vectors = make_vectors_df(
        spark, [*rows, *INVALID_VECTOR_ROWS, (94, [0.0, -0.0]), (95, [])]
    )
    actual = cross_polytope.find_nearest_neighbours(
        cross_polytope.build_index(vectors), vectors, 20
    )
    assert_rows_equal(actual, brute_force_knn(rows, list(dict(rows).items()), 20))
    empty_index = cross_polytope.tune_probes(
        cross_polytope.build_index(vectors.limit(0)), vectors, 20
    )
    assert cross_polytope.find_nearest_neighbours(empty_index, vectors, 20).isEmpty()


def test_approximate_query_reaches_90_percent_recall(spark, medium_folder):
    rows = collect_rows(
        pq.read_table(
            f"{medium_folder}/embeddings.parquet", columns=["vec_id", "embedding"]
        )
    )
    expected = brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20)
    actual = collect_rows(queries.approximate_neighbours(spark, medium_folder))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
