"""Tests for the ordinal regression quality model: grade recovery, held-out accuracy and edge cases."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from sheetmill.llm import queries, recipe
from sheetmill.llm.linear import SampleBounds, minimize, collect_training_sample
from sheetmill.llm.quality import (
    fit_quality,
    grade_documents,
    select_documents,
    text_features,
)
from sheetmill.llm.tables import read_corpus_table
from tests.support.compare import assert_rows_equal

GRADES = (1, 2, 3, 7)


@pytest.fixture(scope="module")
def rated(spark):
    """Synthetic documents whose grade increases with the proportion of "fine" tokens."""
    rng, rows = random.Random(1), []
    for doc_id in range(800):
        rank = doc_id % len(GRADES)
        prefixes = rng.choices(["fine", "poor"], [rank + 0.3, 3.3 - rank], k=120)
        rows.append(
            (
                doc_id,
                " ".join(f"{prefix}{rng.randrange(9)}" for prefix in prefixes),
                GRADES[rank],
            )
        )
    return spark.createDataFrame(rows, "doc_id long, text string, grade int")


@pytest.fixture(scope="module")
def model(rated):
    return fit_quality(rated, rated.where("doc_id < 600"), bits=12, penalty=0.05)


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        gradient = [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(gradient)

    assert minimize(rosenbrock, np.zeros(2), steps=100) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_held_out_grades_are_recovered(rated, model):
    assert tuple(model.grades) == GRADES and np.all(np.diff(model.thresholds) > 0)
    graded = grade_documents(
        rated.where("doc_id >= 600"), model, min_grade=3
    ).toPandas()
    assert graded.groupby("grade").expected_grade.mean().tolist() == pytest.approx(
        GRADES, abs=0.3
    )
    assert (graded.keep == (graded.grade >= 3)).mean() > 0.97


def test_fit_minimizes_reference_loss(rated):
    rows = rated.collect()
    model = fit_quality(rated, rated, bits=12, penalty=0.05, steps=1000)
    sparse = text_features([row.text.encode() for row in rows], 12)
    ranks = [GRADES.index(row.grade) for row in rows]
    features = np.zeros((len(rows), 2**12))
    features[np.repeat(np.arange(len(rows)), sparse.sizes), sparse.columns] = (
        sparse.values
    )
    term_freqs = [count / 120 for count in Counter(rows[0].text.split()).values()]
    assert all(np.isclose(features[0], math.sqrt(freq)).any() for freq in term_freqs)

    def loss(params: np.ndarray) -> float:
        weights = params[: 2**12]
        thresholds = np.array([-np.inf, *params[2**12 :], np.inf])
        cdf = 1 / (1 + np.exp((features @ weights)[:, None] - thresholds))
        return (
            0.05 / 2 * weights @ weights
            - np.log(np.diff(cdf)[np.arange(len(rows)), ranks]).sum()
        )

    fitted_params = np.append(model.weights, model.thresholds)
    for index in [*np.flatnonzero(features.any(axis=0)), -3, -2, -1]:
        delta = 0.1 * np.eye(1, len(fitted_params), index % len(fitted_params))[0]
        assert loss(fitted_params) < min(
            loss(fitted_params + delta), loss(fitted_params - delta)
        )


def test_expected_grade_matches_tail_probabilities(rated, model):
    results = [
        grade_documents(rated.where("doc_id = 701"), model, grade).first()
        for grade in (*GRADES, 8)
    ]
    tail_probs = [row.tail_probability for row in results]
    assert tail_probs == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[-1],
    ) == (1, 0)
    assert results[0].expected_grade == pytest.approx(-np.diff(tail_probs) @ GRADES)


def test_training_sample_is_bounded_and_independent_of_partitioning(rated):
    labels = rated.selectExpr("doc_id", "grade AS label")
    texts, _ = collect_training_sample(rated, labels, SampleBounds(max_examples=50))
    capped, _ = collect_training_sample(
        rated.union(rated).repartition(5),
        labels.union(labels),
        SampleBounds(50, 20_000),
    )
    assert len(texts) == 50 and 19_000 < sum(map(len, capped.to_pylist())) <= 20_000
    assert capped.to_pylist() == texts.to_pylist()[: len(capped)]


def test_grading_handles_edge_case_rows(spark, model):
    fine, poor = (
        " ".join(f"{prefix}{i}" for i in range(9)) + " " for prefix in ("fine", "poor")
    )
    rows = [
        (1, None, "a"),
        (2, " \n", None),
        (None, fine, "b"),
        (None, fine, "b"),
        (3, poor * 2000 + fine * 30000, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, keep string")
    graded = grade_documents(docs, model, 3)
    assert_rows_equal(
        graded.select("doc_id", "keep"),
        [(1, False), (2, False), (None, True), (None, True), (3, True)],
    )
    assert_rows_equal(
        graded.where("doc_id < 3").select("expected_grade", "tail_probability"),
        [(1.0, 0.0)] * 2,
    )
    assert_rows_equal(select_documents(docs, model, 3), rows[2:])
    assert grade_documents(docs.limit(0), model, 3).isEmpty()


@pytest.mark.parametrize(
    ("grade", "expected"), [("int(NULL)", (None, 1.0, True)), ("2", (2.0, 1.0, True))]
)
def test_null_or_constant_ratings_keep_all_documents(rated, grade, expected):
    degenerate_model = fit_quality(
        rated, rated.selectExpr("doc_id", f"{grade} AS grade")
    )
    assert_rows_equal(
        grade_documents(rated, degenerate_model, 1).drop(*rated.columns).distinct(),
        [expected],
    )


def test_accuracy_on_held_out_sample_documents(spark, medium_folder):
    docs, labels = (
        read_corpus_table(spark, medium_folder, name)
        for name in ("documents", "labels")
    )
    fitted_model = fit_quality(
        docs, recipe.labels_to_ratings(labels.where("doc_id % 3 > 0"))
    )
    graded = grade_documents(
        docs.join(labels.where("doc_id % 3 = 0"), "doc_id"), fitted_model, 1
    ).toPandas()
    assert (
        graded.keep[graded.quality == 1].all()
        and graded.keep[graded.quality == 0].mean() < 0.2
    )


def test_query_grades_every_document(spark, medium_folder):
    graded = queries.quality_grades(spark, medium_folder).toPandas()
    assert (
        len(set(graded.doc_id))
        == len(graded)
        == read_corpus_table(spark, medium_folder, "documents").count()
    )
    assert 0.8 < graded.keep.mean() < 0.9
