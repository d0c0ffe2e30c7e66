"""Shared utilities for text classifiers: sparse feature hashing, bounded training samples and an optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, octet_length, xxhash64

from sheetmill.llm.words import iter_text_slices
from sheetmill.scratch import materialize


class SparseRows(NamedTuple):
    """A sparse matrix stored in row-major order, where `sizes` holds the number of entries in each row."""

    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        sums = np.zeros(len(self.sizes))
        non_empty = self.sizes > 0
        row_offsets = np.cumsum(self.sizes) - self.sizes
        sums[non_empty] = np.add.reduceat(
            weights[self.columns] * self.values, row_offsets[non_empty]
        )
        return sums

    def column_sums(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the column sums, weighted by `row_weights`."""
        return np.bincount(
            self.columns, np.repeat(row_weights, self.sizes) * self.values, num_columns
        )

    def only(self, columns: np.ndarray) -> SparseRows:
        """Select the given `columns`, which must be sorted, and reindex them from 0."""
        indices = np.flatnonzero(np.isin(self.columns, columns))
        sizes = np.diff(np.searchsorted(indices, np.cumsum(self.sizes)), prepend=0)
        return SparseRows(
            sizes, np.searchsorted(columns, self.columns[indices]), self.values[indices]
        )


def count_features(
    num_rows: int, features: Iterable[tuple[np.ndarray, np.ndarray]], bits: int
) -> SparseRows:
    """Count hashed features in `2 ** bits` columns. `features` yields (row indices, 64-bit hashes) array pairs."""
    cells = np.concatenate(
        [
            (row_ids << bits) | (hashes >> (64 - bits)).view(np.int64)
            for row_ids, hashes in features
        ]
    )
    cells, counts = np.unique(cells, return_counts=True)
    columns = (cells & (2**bits - 1)).astype(np.int32)
    return SparseRows(
        np.bincount(cells >> bits, minlength=num_rows),
        columns,
        counts.astype(np.float32),
    )


def stack_rows(matrices: Iterable[SparseRows]) -> SparseRows:
    """Stack one or more sparse matrices vertically."""
    return SparseRows(*map(np.concatenate, zip(*matrices)))


def featurize(
    texts: pa.Array, extract_features: Callable[[list[bytes]], SparseRows]
) -> SparseRows:
    """Apply `extract_features` to a text column in batches and stack the results."""
    return stack_rows(extract_features(batch) for _, batch in iter_text_slices(texts))


def sigmoid(scores: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -scores))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int,
    history_size: int = 6,
) -> np.ndarray:
    """Run up to `steps` iterations of L-BFGS on an `objective` that returns its value and gradient."""
    x, history = x0, deque(maxlen=history_size)
    loss, gradient = objective(x)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = history[-1] if history else (None, None)
        direction *= (
            step @ grad_diff / (grad_diff @ grad_diff)
            if history
            else 1 / (1 + np.linalg.norm(gradient))
        )
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while not (trial := objective(x + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        x, (loss, gradient) = x + direction, trial
        if improvement <= 1e-6 * abs(loss) or direction @ grad_diff <= 0:
            break
        history.append((direction, grad_diff))
    return x


@dataclass(frozen=True)
class SampleBounds:
    """Size limits for the training sample, which is the only data collected into a single process.

    Labelled documents are sampled in an order determined by `seed` until either limit is reached. Texts larger than
    1/16 of `max_bytes` are skipped.
    """

    max_examples: int = 12_000
    max_bytes: int = 32 * 2**20
    seed: int = 0


def collect_training_sample(
    docs: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> tuple[pa.Array, np.ndarray]:
    """Collect a sample of full texts from `docs` with their numeric `labels` (`doc_id`, `label`).

    The sample is independent of input partitioning. Null or NaN labels and null texts are excluded. Rows are
    deduplicated by id, keeping the highest label and the text that sorts last.
    """
    sort_key = xxhash64("doc_id", lit(bounds.seed)).alias("draw")
    valid_labels = labels.filter("NOT isnan(label) AND label IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    deduped_labels = (
        valid_labels.groupBy("doc_id")
        .agg(expr("double(max(label)) AS label"))
        .select("*", sort_key)
    )
    sampled_labels = broadcast(
        deduped_labels.orderBy("draw").limit(bounds.max_examples)
    )
    texts = docs.selectExpr("doc_id", "string(text) AS text").filter(
        octet_length("text") <= bounds.max_bytes // 16
    )
    examples = (
        texts.join(sampled_labels, "doc_id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )
    examples = materialize(
        examples.withColumn("bytes", octet_length("text")), "examples"
    )
    sizes = examples.select("draw", "bytes").toArrow().sort_by("draw")
    over_budget_keys = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > bounds.max_bytes
    ]
    within_budget = (
        examples.filter(col("draw") < int(over_budget_keys[0]))
        if len(over_budget_keys)
        else examples
    )
    sample = within_budget.toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["label"].to_numpy()
