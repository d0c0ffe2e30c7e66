"""Document quality scoring using ordinal regression with a cumulative logit link.

A single weight vector maps hashed text features to a score, and ordered thresholds split the scores into grades:
the probability of a given grade or higher is `sigmoid(score - threshold)`. Unlike multiclass classification, this uses
the order of the grades, and unlike linear regression it does not assume they are evenly spaced (McCullagh, "Regression
Models for Ordinal Data").
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from sheetmill.llm.linear import (
    SampleBounds,
    SparseRows,
    count_features,
    featurize,
    minimize,
    sigmoid,
    collect_training_sample,
)
from sheetmill.llm.sharing import broadcast
from sheetmill.llm.words import find_words, mix_hash64, iter_text_slices

# Word shapes preserve punctuation and reduce other characters to their class: digit, uppercase or other letter.
_CHAR_SHAPE_TABLE = np.arange(256, dtype=np.uint64)
(
    _CHAR_SHAPE_TABLE[48:58],
    _CHAR_SHAPE_TABLE[65:91],
    _CHAR_SHAPE_TABLE[97:123],
    _CHAR_SHAPE_TABLE[128:],
) = b"0Aaa"


def text_features(texts: list[bytes], bits: int) -> SparseRows:
    """Return the square root of each word and word-shape frequency, so the norm is independent of text length.

    A shape encodes the classes of a word's first and last characters and whether it repeats the previous word.
    """
    words = find_words(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    data = np.frombuffer(words.data, np.uint8)
    shapes = (
        _CHAR_SHAPE_TABLE[data[words.start]] << 9
        | _CHAR_SHAPE_TABLE[data[words.start + words.length - 1]] << 1
    )
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (text_indices[1:] == text_indices[:-1])
    counts = count_features(
        len(texts), [(text_indices, hashes), (text_indices, mix_hash64(shapes))], bits
    )
    frequencies = counts.values / np.repeat(np.diff(words.bounds), counts.sizes)
    return counts._replace(values=np.sqrt(frequencies, dtype=np.float32))


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model: the observed `grades` (ascending), a threshold for all but the lowest, and shared `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def reach(self, texts: list[bytes]) -> np.ndarray:
        """Return P(grade >= g) for each text and grade g. Texts with no words get the lowest grade."""
        features = text_features(texts, len(self.weights).bit_length() - 1)
        tail_probs = (
            sigmoid(features.dot(self.weights)[:, None] - self.thresholds)
            * (features.sizes > 0)[:, None]
        )
        return np.hstack([np.ones((len(texts), 1)), tail_probs])


def _fit(
    features: SparseRows,
    ratings: np.ndarray,
    num_features: int,
    penalty: float,
    steps: int,
) -> QualityModel:
    grades, rank = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return QualityModel(grades, np.empty(0), np.zeros(num_features, np.float32))

    # Fit the first threshold and the log of each later increment so the thresholds stay ordered.
    def get_increments(params: np.ndarray) -> np.ndarray:
        return np.append(params[num_features], np.exp(params[num_features + 1 :]))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:num_features]
        cutpoints = np.concatenate(
            [[-np.inf], np.cumsum(get_increments(params)), [np.inf]]
        )
        scores = features.dot(weights)
        low = cutpoints[rank]
        high = cutpoints[rank + 1]
        loss = (
            np.logaddexp(0, low - scores)
            + np.logaddexp(0, scores - high)
            - np.log(-np.expm1(low - high))
        )
        p_below = sigmoid(low - scores)
        p_above = sigmoid(scores - high)
        gap_term = 1 / np.expm1(high - low)
        cutpoint_grad = (
            np.bincount(rank, p_below + gap_term)[1:]
            - np.bincount(rank, p_above + gap_term)[:-1]
        )
        increment_grad = np.cumsum(cutpoint_grad[::-1])[::-1] * np.append(
            1, get_increments(params)[1:]
        )
        weight_grad = (
            features.column_sums(p_above - p_below, num_features) + penalty * weights
        )
        return loss.sum() + penalty / 2 * weights @ weights, np.append(
            weight_grad, increment_grad
        )

    solution = minimize(objective, np.zeros(num_features + len(grades) - 1), steps)
    return QualityModel(
        grades,
        np.cumsum(get_increments(solution)),
        solution[:num_features].astype(np.float32),
    )


def fit_quality(
    docs: DataFrame,
    ratings: DataFrame,
    bounds: SampleBounds = SampleBounds(),
    bits: int = 18,
    penalty: float = 1.0,
    steps: int = 80,
) -> QualityModel:
    """Fit a model with `2 ** bits` weights to `ratings` (`doc_id`, `grade`) on a sample of `docs` limited by `bounds`.

    Grades can be any numbers; higher is better. Edge cases are handled as in `collect_training_sample`.
    """
    texts, grades = collect_training_sample(
        docs, ratings.selectExpr("doc_id", "grade AS label"), bounds
    )
    return _fit(
        featurize(texts, partial(text_features, bits=bits)),
        grades,
        2**bits,
        penalty,
        steps,
    )


def _predict_grades(docs: DataFrame, model: QualityModel, min_grade: float) -> Column:
    if not len(model.grades):
        return expr("struct(double(NULL) AS expected_grade, 1D AS tail_probability)")
    broadcast_model = broadcast(docs.sparkSession, model)
    grades = model.grades

    @arrow_udf("expected_grade double, tail_probability double")
    def predict_batch(texts: pa.Array) -> pa.Array:
        tail_probs = np.vstack(
            [broadcast_model.value.reach(batch) for _, batch in iter_text_slices(texts)]
        )
        tail = tail_probs[:, grades >= min_grade].max(axis=1, initial=0)
        expected = (tail_probs * np.diff(grades, prepend=0)).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(expected), pa.array(tail)], ["expected_grade", "tail_probability"]
        )

    return predict_batch(col("text").cast("string"))


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, confidence: float = 0.5
) -> DataFrame:
    """Score each full text, adding `expected_grade`, `tail_probability` (P(grade >= `min_grade`)) and a `keep` flag.

    `keep` is true when that probability is at least `confidence`. Null texts and texts with no words get the lowest
    grade with probability 1. A model trained on one grade always predicts it; a model trained on none keeps every
    document, with a null grade. Identical texts get identical results. Existing columns with these three names are
    overwritten, other columns are preserved, and empty input returns no rows.
    """
    prediction = _predict_grades(docs, model, min_grade)
    expected = prediction.expected_grade
    tail = prediction.tail_probability
    return docs.withColumns(
        {
            "expected_grade": expected,
            "tail_probability": tail,
            "keep": tail >= confidence,
        }
    )


def select_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, confidence: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `grade_documents` would flag as `keep`, leaving them unchanged."""
    return docs.filter(
        _predict_grades(docs, model, min_grade).tail_probability >= confidence
    )
