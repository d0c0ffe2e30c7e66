"""Tests for the toxicity classifier: held-out accuracy and the counterfactual penalty. All sentences are synthetic."""

from __future__ import annotations

import random
import shutil
import zlib
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetmill.llm import queries
from sheetmill.llm.toxicity import (
    MIN_LOG_COUNT_RATIO,
    PASSAGE_WORDS,
    PRIOR_COUNT,
    TrainingConfig,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
    text_features,
)
from tests.support.compare import assert_rows_equal

FILLER = "my neighbour is a teacher who walks to work and reads every day".split()
IDENTITY_TERMS = ("gay", "muslim", "deaf")


@pytest.fixture(scope="module")
def biased(spark):
    """Training data where identity terms occur only in toxic examples, making them a strong spurious predictor."""
    rng, rows = random.Random(2), []
    for doc_id in range(600):
        toxic = doc_id % 3 == 0
        insult = [
            rng.choice(IDENTITY_TERMS),
            rng.choice(["idiot", "moron", "clown", "loser", "fool", "creep"]),
        ]
        rows.append(
            (
                doc_id,
                " ".join(rng.choices(FILLER, k=8 - 2 * toxic) + insult * toxic),
                toxic,
            )
        )
    return spark.createDataFrame(rows, "doc_id long, text string, toxic boolean")


@pytest.fixture(scope="module")
def fair(biased):
    return fit_toxicity(biased, biased)


def test_only_sentences_with_identity_terms_are_rewritten():
    config = TrainingConfig(identity_terms=["red blue"], swaps=1)
    pairs = generate_counterfactuals(
        "Nothing here. The Red team, bored!", config, random.Random(0)
    )
    assert list(pairs) == [
        (" the red team, bored", f" the {term} team, bored") for term in ("", "blue")
    ]


def test_fairness_penalty_removes_identity_bias_and_still_flags_insults(biased, fair):
    baseline = fit_toxicity(biased, biased, TrainingConfig(fairness=0))
    neutral = [f"my neighbour is a {term} teacher".encode() for term in IDENTITY_TERMS]
    swapped = [
        f"my neighbour is a {term} teacher".encode()
        for term in ("straight", "christian", "young")
    ]
    assert baseline.score(neutral).min() > 0.5 > 0.1 > fair.score(neutral).max()
    assert fair.score(neutral) == pytest.approx(fair.score(swapped), abs=0.01)
    assert fair.score([b"my neighbour is a moron", "“IDIOT”!".encode()]).min() > 0.5


def test_fit_matches_newtons_method_on_dense_features(biased):
    config = TrainingConfig(
        identity_terms=["gay straight", "muslim christian"], swaps=1, steps=500
    )
    rows = biased.collect()
    texts = [row.text for row in rows]
    labels = np.array([row.toxic for row in rows], float)
    pairs = [
        pair
        for text in texts
        for pair in generate_counterfactuals(text, config, random.Random())
    ]
    sparse = text_features(
        [text.encode() for text in [*texts, *chain.from_iterable(pairs)]]
    )
    columns, column_indices = np.unique(sparse.columns, return_inverse=True)
    dense = np.zeros((len(sparse.sizes), len(columns)))
    dense[np.repeat(np.arange(len(dense)), sparse.sizes), column_indices] = (
        sparse.values
    )

    prior = (sparse.sizes[: len(rows)] @ labels + 1) / (
        sparse.sizes[: len(rows)].sum() + 2
    )
    counts = [
        scale @ dense[: len(rows)] + PRIOR_COUNT
        for scale in (labels / prior, (1 - labels) / (1 - prior))
    ]
    log_ratios = np.where(columns == 0, 2, np.log(counts[0] / counts[1]))
    scaled = np.c_[
        dense * log_ratios**2 * (log_ratios > MIN_LOG_COUNT_RATIO),
        np.full(len(dense), 10),
    ]
    features = scaled[: len(rows)]
    pair_diffs = scaled[len(rows) :: 2] - scaled[len(rows) + 1 :: 2]
    regularizer = config.fairness * pair_diffs.T @ pair_diffs + config.penalty * np.eye(
        len(columns) + 1
    )
    weights = np.zeros(len(regularizer))
    sample_weights = 1 + (config.toxic_weight - 1) * labels
    for _ in range(30):
        scores = 1 / (1 + np.exp(-features @ weights))
        hessian = (
            features.T * (sample_weights * scores * (1 - scores)) @ features
            + regularizer
        )
        weights -= np.linalg.solve(
            hessian,
            features.T @ (sample_weights * (scores - labels)) + regularizer @ weights,
        )
    assert fit_toxicity(biased, biased, config).score(
        [*map(str.encode, texts)]
    ) == pytest.approx(scores, abs=1e-3)


@pytest.fixture(scope="module")
def lenient(fair):
    """A model that scores the same words lower in a longer text, as models trained on full documents do."""
    weights = fair.weights.copy()
    weights[0] = -1.5
    return replace(fair, weights=weights)


@pytest.mark.parametrize("before", [0, PASSAGE_WORDS - 1, 30_000])
def test_detects_insult_in_long_clean_text(lenient, before):
    clean_words = [b"teacher"] * 30_000
    text = b" ".join([*clean_words[:before], b"moron", *clean_words[before:]])
    assert (
        replace(lenient, passage_words=10**6).score([text])
        < 0.5
        < lenient.score([text])
    )
    assert lenient.score([b" ".join(clean_words)]) < 0.1


def test_passage_scoring_matches_sliding_window_reference(lenient):
    def logit(words: list[str]) -> float:
        return (
            text_features([" ".join(words).encode()]).dot(lenient.weights)[0]
            + lenient.bias
        )

    def max_logit(words: list[str]) -> float:
        passages = [
            words[max(start, 0) : start + 10] for start in range(-5, len(words), 5)
        ] * (len(words) > 10)
        return max(
            map(
                logit,
                [
                    words,
                    *(
                        passage + ["unseen"] * (10 - len(passage))
                        for passage in passages
                    ),
                ],
            )
        )

    rng = random.Random(4)
    texts = [
        rng.choices(FILLER * 9 + ["fool", "creep"], k=size)
        for size in [1, 9, 10, 11, 15, 16, 20, 900] * 3
    ]
    scores = replace(lenient, passage_words=10).score(
        [b"", *(" ".join(words).encode() for words in texts), b""]
    )
    assert scores == pytest.approx(
        [0, *(1 / (1 + np.exp(-max_logit(words))) for words in texts), 0], rel=1e-4
    )


def test_scoring_handles_edge_case_rows(spark, fair):
    rows = [
        (1, None),
        (2, "?!"),
        (None, "a clown"),
        (None, "a clown"),
        (3, "a teacher walks " * 100_000 + "loser"),
    ]
    docs = spark.createDataFrame(
        [(*row, "x", None) for row in rows],
        "doc_id int, text string, score string, lang int",
    )
    scored = score_toxicity(docs, fair).selectExpr("doc_id", "score = 0", "predicted")
    assert_rows_equal(
        scored,
        [(1, True, 0), (2, True, 0), (None, False, 1), (None, False, 1), (3, False, 1)],
    )
    assert score_toxicity(docs.limit(0), fair).isEmpty()


@pytest.mark.parametrize("label", ["int(NULL)", "0"])
def test_scores_are_zero_without_toxic_examples(biased, label):
    model = fit_toxicity(biased, biased.selectExpr("doc_id", f"{label} AS toxic"))
    assert_rows_equal(
        score_toxicity(biased, model).select("score").distinct(), [(0.0,)]
    )


def test_query_is_accurate_on_held_out_data_without_label_leakage(
    spark, medium_folder, tmp_path
):
    labels = pq.read_table(f"{medium_folder}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    scores = queries.toxicity_scores(spark, medium_folder).toArrow()
    predictions = scores.to_pandas().merge(labels[held_out])
    assert (
        predictions.held_out.all()
        and predictions.predicted[predictions.toxic == 1].mean() > 0.6
    )
    assert predictions.predicted[predictions.toxic == 0].mean() < 0.02

    shutil.copy(f"{medium_folder}/documents.parquet", tmp_path)
    flipped = labels.assign(toxic=labels.toxic.where(~held_out, 1 - labels.toxic))
    pq.write_table(pa.Table.from_pandas(flipped), tmp_path / "labels.parquet")
    assert_rows_equal(queries.toxicity_scores(spark, str(tmp_path)), scores)
