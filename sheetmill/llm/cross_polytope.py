"""Approximate nearest neighbour search with cross-polytope locality-sensitive hashing (LSH).

Each hash applies a pseudo-random rotation to a vector and returns the nearest signed axis. Each hash table buckets a
shard's vectors by a pair of these hashes. A query probes its nearest buckets in every table, and the resulting
candidates are ranked by their exact inner products (Andoni et al., "Practical and Optimal LSH
for Angular Distance").

The number of probes needed to reach a target recall depends on the data, so it is tuned empirically.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    percentile_approx,
    size,
    xxhash64,
)

from sheetmill.llm.tiles import (
    Shards,
    TilingConfig,
    as_matrix,
    filter_finite_vectors,
    to_aligned_matrices,
    deduplicate_queries,
)
from sheetmill.llm.top_k import Hits, build_ball_shards, search_shards
from sheetmill.llm.words import positions_in_runs
from sheetmill.scratch import materialize

ROTATION_ROUNDS = 3
MIN_WIDTH = 16
ELEMENTS_PER_BATCH = 2**18

# Quantile of the vector lengths used as the hash dimension. Longer vectors are wrapped and summed to fit.
USUAL_SHARE = 0.99

# Fixed-point scale for projections. Quantizing them to integers makes sums and ties exact.
STEPS = 2**20


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unnormalised fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    result, stride = columns.copy(), 1
    while stride < len(columns):
        upper, lower = result.reshape(len(columns) // (2 * stride), 2, -1).swapaxes(
            0, 1
        )
        upper[:], lower[:] = upper + lower, upper - lower
        stride *= 2
    return result


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """Hash vectors of length `dimension` into `tables` LSH tables."""

    dimension: int
    tables: int = 16
    seed: int = 0

    @property
    def width(self) -> int:
        """The number of axes after the rotation."""
        return max(MIN_WIDTH, 1 << (self.dimension - 1).bit_length())

    @property
    def buckets(self) -> int:
        """The number of buckets in a table."""
        return (2 * self.width) ** 2

    @cached_property
    def _signs(self) -> np.ndarray:
        shape = (ROTATION_ROUNDS, self.width, 2, self.tables, 1)
        return np.random.default_rng(self.seed).choice(
            np.array([-1, 1], np.float32), shape
        )

    def folded(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Resize vectors to `dimension`: zero-pad shorter ones, and sum longer ones by index modulo `dimension`."""
        lengths = np.asarray(pc.list_value_length(embeddings))
        values = np.asarray(pc.list_flatten(embeddings))
        row_offsets = np.repeat(np.arange(len(lengths)) * self.dimension, lengths)
        flat_indices = row_offsets + positions_in_runs(lengths) % self.dimension
        return np.bincount(flat_indices, values, len(lengths) * self.dimension).reshape(
            -1, self.dimension
        )

    def closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return quantized projections of the rotated unit vectors, indexed by (vector, table, hash, signed axis)."""
        rotated = np.zeros((self.width, 1, 1, len(vectors)), np.float32)
        scaled = vectors / np.abs(vectors).max(
            axis=1, keepdims=True, initial=np.finfo(float).tiny
        )
        rotated[: self.dimension, 0, 0] = scaled.T / np.maximum(
            np.linalg.norm(scaled, axis=1), 1
        )
        for signs in self._signs:
            rotated = hadamard_transform(rotated * signs)
        quantized = np.rint(
            rotated * np.float32(STEPS / self.width ** (ROTATION_ROUNDS / 2))
        ).astype(np.int32)
        return np.concatenate([quantized, -quantized]).T

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket ID of each vector in each table."""
        batches = np.array_split(
            vectors,
            math.ceil(
                len(vectors) / max(1, ELEMENTS_PER_BATCH // (self.width * self.tables))
            ),
        )
        axes = np.concatenate(
            [self.closeness(batch).argmax(axis=3) for batch in batches]
        )
        return axes[..., 0] * 2 * self.width + axes[..., 1]

    def probes(self, query: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each table's top `num_probes` buckets, ranked by the query's summed projections, then by bucket ID."""
        projections = self.closeness(query[None])[0].astype(np.int64)
        axes = np.argsort(-projections, axis=2, kind="stable")
        sorted_projections = np.take_along_axis(projections, axes, 2)
        # The pair of the ith and jth closest axes ranks behind i * j - 1 others, so few pairs need to be scored.
        pair_counts = np.minimum(
            num_probes // np.arange(1, 2 * self.width + 1), 2 * self.width
        )
        first = np.repeat(np.arange(2 * self.width), pair_counts)
        second = positions_in_runs(pair_counts)
        buckets = axes[:, 0, first] * 2 * self.width + axes[:, 1, second]
        sort_keys = (
            buckets
            - (sorted_projections[:, 0, first] + sorted_projections[:, 1, second])
            * self.buckets
        )
        return np.sort(sort_keys, axis=1)[:, :num_probes] % self.buckets


@dataclass(frozen=True)
class LshIndex:
    """An LSH index. `shards` stores the vectors with their hash `codes`, `probes` is the number of buckets a query
    probes per table, and `recall` is the recall measured on the tuning sample.
    """

    shards: Shards
    hashes: CrossPolytopeHasher
    probes: int = 1
    recall: float | None = None


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return filter_finite_vectors(df).filter("exists(embedding, x -> x <> 0)")


def build_index(
    vectors_df: DataFrame,
    num_tables: int = 16,
    seed: int = 0,
    tiling: TilingConfig = TilingConfig(),
) -> LshIndex:
    """Hash every valid (`vec_id`, `embedding`) row and persist the index in the shared folder."""
    valid_df = _filter_nonzero_vectors(vectors_df)
    dimension = valid_df.agg(percentile_approx(size("embedding"), USUAL_SHARE)).first()[
        0
    ]
    hashes = CrossPolytopeHasher(dimension or 1, num_tables, seed)

    @arrow_udf("array<long>")
    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            list(hashes.codes(hashes.folded(embeddings))), pa.list_(pa.int64())
        )

    return LshIndex(
        build_ball_shards(
            valid_df.withColumn("codes", hash_embeddings("embedding")), tiling
        ),
        hashes,
    )


def _search_shard(
    shard: pa.Table,
    asked: pa.Table,
    hashes: CrossPolytopeHasher,
    probes: int | None,
    k: int,
) -> Hits:
    """Return each query's top `k` rows from its probed buckets, or from the whole shard if `probes` is None."""
    ids, (points, queries) = shard["vec_id"].to_numpy(), to_aligned_matrices(
        shard, asked
    )
    table_offsets = np.arange(hashes.tables) * hashes.buckets
    bucket_ids = (as_matrix(shard["codes"], hashes.tables) + table_offsets).ravel()
    order = np.argsort(bucket_ids)
    sorted_buckets = bucket_ids[order]
    row_indices = order // hashes.tables
    hits = []
    for query_id, query, resized_query in zip(
        asked["vec_id"].to_numpy(), queries, hashes.folded(asked["embedding"])
    ):
        is_candidate = np.full(len(ids), probes is None)
        if probes:
            probed_buckets = np.sort(
                hashes.probes(resized_query, probes) + table_offsets[:, None], axis=None
            )
            starts = np.searchsorted(sorted_buckets, probed_buckets)
            sizes = np.searchsorted(sorted_buckets, probed_buckets, "right") - starts
            is_candidate[
                row_indices[np.repeat(starts, sizes) + positions_in_runs(sizes)]
            ] = True
        candidates = np.flatnonzero(is_candidate & (ids != query_id))
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", points[candidates], query)
        shortlist = (
            np.flatnonzero(~(scores < np.partition(scores, -k)[-k]))
            if len(candidates) > k
            else np.arange(len(candidates))
        )
        top_indices = shortlist[np.argsort(-scores[shortlist], kind="stable")[:k]]
        hits.append(
            (
                np.full(len(top_indices), query_id),
                ids[candidates[top_indices]],
                scores[top_indices],
            )
        )
    return tuple(map(np.concatenate, zip(*hits)))


def _search(
    index: LshIndex, queries_df: DataFrame, probes: int | None, k: int
) -> DataFrame:
    search_fn = partial(_search_shard, hashes=index.hashes, probes=probes, k=k)
    return search_shards(index.shards, queries_df, search_fn, "double", k)


def _count_required_probes(
    hashes: CrossPolytopeHasher, query: np.ndarray, codes: np.ndarray
) -> np.ndarray:
    """Return the number of probes per table that `query` needs to retrieve each vector, given its hash `codes`."""
    probe_counts = []
    for (first, second), table_codes in zip(
        hashes.closeness(query[None])[0].astype(float), codes.T
    ):
        bucket_scores = (
            first[table_codes // len(first)] + second[table_codes % len(first)]
        )
        probe_counts.append(
            hashes.buckets
            - np.searchsorted(np.sort(second), bucket_scores[:, None] - first).sum(
                axis=1
            )
        )
    return np.min(probe_counts, axis=0)


def tune_probes(
    index: LshIndex,
    queries_df: DataFrame,
    k: int,
    target_recall: float = 0.96,
    sample_size: int = 128,
) -> LshIndex:
    """Return the index with the fewest probes needed for recall@k to reach `target_recall`.

    Recall is measured on `sample_size` queries, against ground truth from a brute-force search of all rows.
    """
    distinct_queries_df = deduplicate_queries(_filter_nonzero_vectors(queries_df))
    sample_df = materialize(
        distinct_queries_df.orderBy(xxhash64("vec_id")).limit(sample_size),
        "tuning-queries",
    )
    ground_truth_df = broadcast(
        _search(index, sample_df, None, k).select("query_id", "vec_id").distinct()
    )
    grouped = index.shards.rows.join(ground_truth_df, "vec_id").groupBy(
        "query_id", "vec_id"
    )
    neighbours = grouped.agg(F.max("codes").alias("codes")).toArrow()
    if not len(neighbours):
        return index
    hashes = index.hashes
    sample_queries = sample_df.toArrow()
    query_ids = neighbours["query_id"].to_numpy()
    codes = as_matrix(neighbours["codes"], hashes.tables)
    required_probes = np.concatenate(
        [
            _count_required_probes(hashes, query, codes[query_ids == query_id])
            for query_id, query in zip(
                sample_queries["vec_id"].to_numpy(),
                hashes.folded(sample_queries["embedding"]),
            )
        ]
    )
    probes = int(np.quantile(required_probes, target_recall, method="higher"))
    return replace(
        index, probes=probes, recall=float(np.mean(required_probes <= probes))
    )


def find_nearest_neighbours(
    index: LshIndex, queries_df: DataFrame, k: int
) -> DataFrame:
    """Return `query_id`, `rank`, `vec_id` and `score` for the approximate top `k` rows per query.

    Scores are double-precision inner products. Queries with fewer than `k` candidates fall back to brute force, so each
    gets `k` rows, or all rows if there are fewer. A query never matches its own ID, and ties go to the smaller ID. Null
    IDs, null or zero vectors, and vectors with a null or non-finite component are excluded. Shorter vectors are treated
    as zero-padded. A very long vector is scored in full but widens neither the hashes nor other vectors. Queries are
    deduplicated, but vectors are not. Columns other than `vec_id` and `embedding` are ignored. The result is empty if
    the index is empty or there are no queries.
    """
    queries_df = materialize(
        deduplicate_queries(_filter_nonzero_vectors(queries_df)), "queries"
    )
    neighbours_df = materialize(
        _search(index, queries_df, index.probes, k), "neighbours"
    )
    fallback_df = queries_df.join(
        neighbours_df.filter(col("rank") == k).selectExpr("query_id AS vec_id"),
        "vec_id",
        "anti",
    )
    if fallback_df.isEmpty():
        return neighbours_df
    return neighbours_df.join(
        fallback_df.selectExpr("vec_id AS query_id"), "query_id", "anti"
    ).union(_search(index, fallback_df, None, k))
