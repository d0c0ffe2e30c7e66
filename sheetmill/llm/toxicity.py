"""A toxicity classifier trained to avoid bias against texts that mention identity terms.

Abuse often names its target, so a naive classifier learns to treat the identity term itself as toxic. To counter this,
each labelled sentence with an identity term is paired with counterfactuals that swap the term for another in the same
category or remove it, and any change in score is penalized (counterfactual logit pairing; Garg et al., "Counterfactual
Fairness in Text Classification through Robustness").

Long texts are scored both in full and per passage, so clean text cannot dilute a toxic passage.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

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
from sheetmill.llm.words import (
    ALPHANUMERIC,
    find_words,
    mix_hash64,
    positions_in_runs,
    iter_text_slices,
)

# Terms for groups of people. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian queer straight trans transgender",
    "boy female girl male man nonbinary woman",
    "boys females gays girls lesbians males men women",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians blacks europeans immigrants indians mexicans refugees whites",
    "autistic blind deaf disabled elderly young",
)

HASH_BITS = 22
STEM_BYTES = (5, 7)

# Feature column 0 holds the text length, scaled as log1p(word count / TYPICAL_WORD_COUNT).
TYPICAL_WORD_COUNT = 200

# Passage length in words. Passages overlap by 50%, so any span of up to half this length is contained in one of them.
PASSAGE_WORDS = 2 * TYPICAL_WORD_COUNT

# Pseudocount added to both classes to smooth a feature's log-count ratio. A feature gets a weight only if that ratio
# exceeds MIN_LOG_COUNT_RATIO.
PRIOR_COUNT = 30
MIN_LOG_COUNT_RATIO = 0.4

# Matches UTF-8 encoded Latin-1 symbols and the General Punctuation block.
_WIDE_PUNCTUATION = re.compile(rb"\xc2[\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]")
_SENTENCE = re.compile(r"[^.!?\n]+")
_TERM = re.compile(r"[^\W_]+")

# Word and stem occurrences as parallel arrays: the word index across all texts, and the term hash.
Occurrences = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `fairness` weights the squared logit difference of counterfactual pairs in the loss.

    Each sentence with identity terms gets `swaps` counterfactuals with the terms swapped and one with them removed.
    `penalty` is the L2 regularization strength; features with a lower log-count ratio are regularized more heavily.
    `toxic_weight` is the class weight of toxic examples.
    """

    identity_terms: Sequence[str] = IDENTITY_TERMS
    fairness: float = 5.0
    swaps: int = 2
    penalty: float = 1.0
    toxic_weight: float = 3.0
    steps: int = 100
    bounds: SampleBounds = SampleBounds()


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over `text_features`, with one weight per feature and a bias."""

    weights: np.ndarray
    bias: float
    passage_words: int = PASSAGE_WORDS

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return each text's toxicity probability: the maximum over it and its passages, or 0 if it has no words."""
        lengths, (word_indices, hashes) = _extract_terms(texts)
        has_weight = self.weights[hashes >> (64 - HASH_BITS)] != 0
        active_terms = (word_indices[has_weight], hashes[has_weight])
        size = self.passage_words
        logits = _build_features(lengths, active_terms).dot(self.weights)
        for offset in (0, size // 2):
            text_indices, passage_lengths = _split_passages(lengths, size, offset)
            # Treat passages truncated at a text boundary as full length, so truncation does not inflate their score.
            passage_logits = _build_features(passage_lengths, active_terms, size).dot(
                self.weights
            )
            is_long = lengths[text_indices] > size
            np.maximum.at(logits, text_indices[is_long], passage_logits[is_long])
        return sigmoid(logits + self.bias) * (lengths > 0)


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, Occurrences]:
    """Return the word count of each text and the occurrences of all lowercased words and stems."""
    normalized = [
        _WIDE_PUNCTUATION.sub(b" ", text.decode(errors="replace").lower().encode())
        for text in texts
    ]
    words = find_words(normalized, ALPHANUMERIC)
    occurrences = [(np.arange(len(words.start)), words.hashes())]
    for size in STEM_BYTES:
        indices = np.flatnonzero(words.length >= size)
        occurrences.append(
            (
                indices,
                mix_hash64(
                    words._replace(
                        start=words.start[indices], length=words.length[indices]
                    ).hashes(size)
                ),
            )
        )
    return np.diff(words.bounds), tuple(map(np.concatenate, zip(*occurrences)))


def _split_passages(
    lengths: np.ndarray, size: int, offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts every `size` words, starting at position `-offset`. Return each passage's text index and length."""
    counts = -(-(lengths + offset) // size)
    text_indices = np.repeat(np.arange(len(lengths)), counts)
    starts = positions_in_runs(counts) * size - offset
    return text_indices, np.minimum(starts + size, lengths[text_indices]) - np.maximum(
        starts, 0
    )


def _build_features(
    lengths: np.ndarray, occurrences: Occurrences, min_length: int = 0
) -> SparseRows:
    """Build the `text_features` of consecutive word spans with the given `lengths`."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    nonempty_rows = np.flatnonzero(lengths)
    features = [
        (nonempty_rows, np.zeros(len(nonempty_rows), np.uint64)),
        (row_indices[occurrences[0]], occurrences[1]),
    ]
    counts = count_features(len(lengths), features, HASH_BITS)
    values = np.ones_like(counts.values)
    values[counts.columns == 0] = np.log1p(
        np.maximum(lengths[nonempty_rows], min_length) / TYPICAL_WORD_COUNT
    )
    return counts._replace(values=values)


def text_features(texts: list[bytes]) -> SparseRows:
    """Return binary features for lowercased words and stems, plus length, as long texts match more terms by chance."""
    return _build_features(*_extract_terms(texts))


def generate_counterfactuals(
    text: str, config: TrainingConfig, rng: random.Random
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs by removing or swapping the identity terms in sentences that have any."""
    term_groups = {
        term: line.split() for line in config.identity_terms for term in line.split()
    }

    def swap_term(match: re.Match) -> str:
        alternatives = [
            term for term in term_groups.get(match[0], ()) if term != match[0]
        ]
        return rng.choice(alternatives) if alternatives else match[0]

    for sentence in _SENTENCE.findall(text.lower()):
        if not term_groups.keys().isdisjoint(_TERM.findall(sentence)):
            yield sentence, _TERM.sub(
                lambda match: "" if match[0] in term_groups else match[0], sentence
            )
            yield from (
                (sentence, _TERM.sub(swap_term, sentence)) for _ in range(config.swaps)
            )


def _compute_log_count_ratios(features: SparseRows, targets: np.ndarray) -> np.ndarray:
    """Return the log ratio of each feature's smoothed frequency in toxic versus clean examples."""
    prior = np.clip(
        (features.sizes @ targets + 1) / (features.sizes.sum() + 2), 0.01, 0.99
    )
    toxic_counts, clean_counts = (
        features.column_sums(mask, 2**HASH_BITS) for mask in (targets, 1 - targets)
    )
    return np.log(
        (toxic_counts / prior + PRIOR_COUNT)
        / (clean_counts / (1 - prior) + PRIOR_COUNT)
    )


def _fit(texts: pa.Array, targets: np.ndarray, config: TrainingConfig) -> ToxicityModel:
    features, rng = featurize(texts, text_features), random.Random(config.bounds.seed)
    log_ratios = _compute_log_count_ratios(features, targets)
    log_ratios[0] = 2
    selected = np.flatnonzero(log_ratios > MIN_LOG_COUNT_RATIO)
    pairs = [
        *chain.from_iterable(
            generate_counterfactuals(text.as_py(), config, rng) for text in texts
        )
    ]
    pair_features = (
        featurize(
            pa.array([pair[i] for pair in pairs], pa.large_string()), text_features
        )
        for i in (0, 1)
    )
    features, original, counterfactual = (
        matrix.only(selected) for matrix in (features, *pair_features)
    )
    scale = np.append(log_ratios[selected] ** 2, 10.0)
    sample_weights = np.where(targets, config.toxic_weight, 1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, width = params * scale, len(selected)
        logits = features.dot(weights) + weights[-1]
        logit_diff = original.dot(weights) - counterfactual.dot(weights)
        error = sample_weights * (sigmoid(logits) - targets)
        pair_grad = config.fairness * logit_diff
        l2_grad = config.penalty * params
        loss = (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + (pair_grad @ logit_diff + l2_grad @ params) / 2
        )
        grad = (
            features.column_sums(error, width)
            + original.column_sums(pair_grad, width)
            - counterfactual.column_sums(pair_grad, width)
        )
        return loss, np.append(grad, error.sum()) * scale + l2_grad

    coefficients = minimize(objective, np.zeros_like(scale), config.steps) * scale
    weights = np.zeros(2**HASH_BITS, np.float32)
    weights[selected] = coefficients[:-1]
    return ToxicityModel(weights, coefficients[-1] if targets.any() else -np.inf)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on `docs` and their `labels` (`doc_id`, `toxic` as 0 or 1), sampled within `config.bounds`.

    See `collect_training_sample` for how irregular rows are handled. With no toxic examples, every text scores 0.
    """
    texts, targets = collect_training_sample(
        docs, labels.selectExpr("doc_id", "int(toxic) AS label"), config.bounds
    )
    return _fit(texts, (targets > 0).astype(float), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that `text` is toxic, and `predicted`, which is 1 if `score >= 0.5` and 0 otherwise.

    The score depends only on the text, and is 0 if the text is null or has no words. Long texts are never truncated
    and score at least as high as their most toxic passage. Existing `score` and `predicted` columns are overwritten
    and all others are preserved. Empty input returns no rows.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.score(chunk)
                    for _, chunk in iter_text_slices(texts)
                ]
            )
        )

    score = score_texts(col("text").cast("string"))
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})
