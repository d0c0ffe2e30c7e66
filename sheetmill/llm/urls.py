"""Filtering URLs by rules, and by character language models for those that no rule covers.

One Markov model is counted from the accepted URLs and one from the rejected. A URL's score is the difference of its
log-likelihoods per character, and URLs that were kept out of the counts turn that into a probability.

The models keep every gram. The frequent ones are broadcast and the others are fetched by a join, so the size of the
models changes the plan and never a score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    exp,
    expr,
    inline,
    length,
    lit,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from sheetmill.llm.linear import minimize, sigmoid
from sheetmill.llm.sharing import broadcast
from sheetmill.llm.words import positions_in_runs, iter_text_slices
from sheetmill.operators.joins import join_on
from sheetmill.scratch import materialize

# A gram is up to seven bytes behind a leading 1, which tells its length. The byte 255, which UTF-8 never uses, marks
# both ends of a URL.
MAX_ORDER = 7
BOUNDARY_MARKER = b"\xff"

# How many sightings each distinct follower of a context adds to its escape. With the textbook 1, chance differences
# between the two models on ids and other noise outweigh what the words of a URL say.
ESCAPE_WEIGHT = 16

CALIBRATION_FOLDS = 5
SCORE_STEP = 0.002

# Addresses fetch their rare grams in bundles of about this size. A gram that they all share is asked for once a bundle.
BUNDLE_BYTES = 2**14

CLASS_LABELS = ("accepted", "rejected")


class Rule(NamedTuple):
    """The `verdict`, allow or block, for URLs on `host` or a subdomain whose path starts with `path`."""

    verdict: str
    host: str
    path: str


def _parse_host_and_path() -> tuple[Column, Column]:
    part = [
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    ]
    return translate(part[0], ascii_uppercase, ascii_lowercase), part[1]


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each `url`'s `host` and `path`, the longest `rule` that fits it, and that rule's `verdict`; or nulls.

    The host follows the first `://` and has A to Z in lower case. Without `://` both parts are empty. Of equally long
    rules, one that blocks wins.
    """
    host, path = col("host"), col("path")
    fitting = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    winner = coalesce(*fitting, lit(None).cast("array<string>"))
    parsed = pages.withColumns(dict(zip(("host", "path"), _parse_host_and_path())))
    return parsed.withColumns({"rule": winner[0], "verdict": winner[1]})


def _extract_ngrams(addresses: list[bytes], order: int) -> Iterator[np.ndarray]:
    """For each length up to `order`, the gram that ends at every byte and end mark; 0 where there is none so long."""
    symbols = np.frombuffer(BOUNDARY_MARKER.join([*addresses, b""]), np.uint8).astype(
        np.int64
    )
    position = positions_in_runs(
        np.array([len(address) + 1 for address in addresses], np.int64)
    )
    packed = np.zeros_like(symbols)
    for back in range(order):
        packed |= np.roll(symbols, back) << 8 * back
        yield (packed | 1 << 8 * (back + 1)) * (back <= position + 1)


def _context_keys(grams: np.ndarray) -> np.ndarray:
    return -(grams >> 8)


class Weights(NamedTuple):
    """A part of both Markov models: sorted `keys`, each with a row of `values` in the order of `SIDES`.

    A positive key is a gram and has its shares. A negative key is a context and has its escapes.
    """

    keys: np.ndarray
    values: np.ndarray

    def find(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the `wanted` keys are here, and the values of those."""
        if not len(self.keys):
            return np.zeros(len(wanted), bool), self.values
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found = self.keys[at] == wanted
        return found, self.values[at[found]]


def _build_weights(columns: Sequence[pa.Array | pa.ChunkedArray]) -> Weights:
    keys, *sides = map(np.asarray, columns)
    ascending = np.argsort(keys)
    return Weights(keys[ascending], np.stack(sides, axis=1)[ascending])


def _lookup_weights(
    parts: Sequence[Weights], wanted: np.ndarray, default: float
) -> np.ndarray:
    result = np.full((len(wanted), len(CLASS_LABELS)), default)
    for part in parts:
        found, values = part.find(wanted)
        result[found] = values
    return result


def _compute_log_ratios(
    addresses: list[bytes], order: int, *parts: Weights
) -> np.ndarray:
    """For each address, the mean logarithm of the probability of its bytes and its end: rejected minus accepted.

    Witten-Bell smoothing: a byte's probability is its gram's share plus its context's escape times its probability
    after the next shorter context. An unknown context is skipped, so the order varies from byte to byte.
    """
    lengths = np.array([len(address) + 1 for address in addresses], np.int64)
    chance = np.full((lengths.sum(), len(CLASS_LABELS)), 1 / 256)
    for grams in _extract_ngrams(addresses, order):
        chance *= _lookup_weights(parts, _context_keys(grams), 1.0)
        chance += _lookup_weights(parts, grams, 0.0)
    accepted, rejected = (
        np.add.reduceat(side, np.cumsum(lengths) - lengths) / lengths
        for side in np.log(chance).T
    )
    return rejected - accepted


@dataclass(frozen=True)
class UrlModel:
    """Both Markov models, and the line that maps a score to the logit of rejection.

    Weights that are not among the `frequent` ones are in the table `rare`, which lasts until the application ends.
    """

    frequent: Weights
    rare: DataFrame | None
    order: int
    knows_both: bool
    slope: float = 0.0
    intercept: float = -np.inf


def _score_by_broadcast(rows: DataFrame, model: UrlModel, address: Column) -> DataFrame:
    frequent = broadcast(rows.sparkSession, model.frequent)
    order = model.order

    @arrow_udf("double")
    def scored(addresses: pa.Array) -> pa.Array:
        parts = (
            _compute_log_ratios(some, order, frequent.value)
            for _, some in iter_text_slices(addresses)
        )
        return pa.array(np.concatenate([*parts]))

    return rows.withColumn("score", scored(address))


def _score_by_join(rows: DataFrame, model: UrlModel, address: Column) -> DataFrame:
    """Score each distinct address once, in a bundle that has fetched the rare weights which its addresses need."""
    frequent = broadcast(rows.sparkSession, model.frequent)
    order = model.order

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle, addresses in zip(
                batch["bundle"].to_pylist(), batch["addresses"]
            ):
                grams = np.concatenate([*_extract_ngrams(addresses.as_py(), order)])
                keys = np.union1d(grams, _context_keys(grams))
                keys = keys[~frequent.value.find(keys)[0] & (keys != 0)]
                yield pa.record_batch(
                    {"bundle": np.full(len(keys), bundle), "key": keys}
                )

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for addresses, rare in zip(batch["addresses"], batch["rare"]):
                own = [_build_weights(rare.values.flatten())] if rare.is_valid else []
                ratios = _compute_log_ratios(
                    addresses.as_py(), order, frequent.value, *own
                )
                yield pa.record_batch(
                    {
                        "_address": pa.array(addresses.as_py(), pa.binary()),
                        "_score": ratios,
                    }
                )

    keyed = rows.withColumn("_address", address.cast("binary"))
    size = keyed.agg(F.sum(length("_address") + 1)).first()[0] or 0
    bundle = (
        pmod(F.hash("_address"), lit(size // BUNDLE_BYTES + 1))
        .cast("long")
        .alias("bundle")
    )
    bundles = materialize(
        keyed.groupBy(bundle).agg(collect_set("_address").alias("addresses")),
        "url-bundles",
    )
    fetched = join_on(
        bundles.mapInArrow(missing, "bundle long, key long"), model.rare, "key"
    )
    gathered = fetched.groupBy("bundle").agg(
        collect_list(struct("key", *CLASS_LABELS)).alias("rare")
    )
    scores = bundles.join(gathered.hint("merge"), "bundle", "left").mapInArrow(
        scored, "_address binary, _score double"
    )
    joined = join_on(keyed, materialize(scores, "url-scores"), "_address", "left")
    return joined.withColumn("score", col("_score")).drop("_address", "_score")


def _with_score(rows: DataFrame, model: UrlModel, address: Column) -> DataFrame:
    return (_score_by_broadcast if model.rare is None else _score_by_join)(
        rows, model, address
    )


def _smooth_counts(counts: DataFrame) -> DataFrame:
    """From each gram's count on either side to the rows of `Weights`, each with its number `n` of sightings."""
    contexts = counts.groupBy(shiftright("gram", 8).alias("context")).agg(
        collect_list(struct("gram", *CLASS_LABELS)).alias("followers"),
        *(F.sum(side).alias(side) for side in CLASS_LABELS),
        *(
            expr(
                f"greatest(sum({side}) + {ESCAPE_WEIGHT} * count_if({side} > 0), 1) {side}_mass"
            )
            for side in CLASS_LABELS
        ),
    )

    def shares(one: Column) -> Column:
        values = (
            (one[side] / col(f"{side}_mass")).alias(side) for side in CLASS_LABELS
        )
        return struct(
            one.gram.alias("key"), (one.accepted + one.rejected).alias("n"), *values
        )

    escapes = (expr(f"1 - {side} / {side}_mass AS {side}") for side in CLASS_LABELS)
    context = struct(
        expr("-context AS key"), expr("accepted + rejected AS n"), *escapes
    )
    return contexts.select(
        inline(array_append(transform("followers", shares), context))
    )


def _fit_markov_models(examples: DataFrame, order: int, max_grams: int) -> UrlModel:
    """Count the grams of all examples. At most `max_grams` weights are collected, and the rarer ones stay a table."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rejected in (False, True):
                for _, some in iter_text_slices(
                    batch["address"].filter(np.asarray(batch["rejected"]) == rejected)
                ):
                    grams, counts = np.unique(
                        np.concatenate([*_extract_ngrams(some, order)]),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        [grams, counts * (not rejected), counts * rejected],
                        ["gram", *CLASS_LABELS],
                    )

    partial = examples.mapInArrow(
        counted, "gram long, accepted long, rejected long"
    ).filter("gram > 0")
    counts = partial.groupBy("gram").agg(
        *(F.sum(side).alias(side) for side in CLASS_LABELS)
    )
    table = materialize(_smooth_counts(counts), "url-grams")
    seen = (expr(f"any(key > 0 AND {side} > 0) AS {side}") for side in CLASS_LABELS)
    bands = (
        table.groupBy(length(F.bin("n")).alias("digits"))
        .agg(count("*").alias("size"), *seen)
        .collect()
    )
    bands.sort(reverse=True)
    beyond = [
        band.digits
        for band, held in zip(bands, accumulate(band.size for band in bands))
        if held > max_grams
    ]
    is_frequent = col("n") >= 2 ** max(beyond, default=0)
    frequent, rare = (
        table.filter(chosen).select("key", *CLASS_LABELS)
        for chosen in (is_frequent, ~is_frequent)
    )
    knows_both = all(any(band[side] for band in bands) for side in CLASS_LABELS)
    return UrlModel(
        _build_weights(frequent.toArrow().columns),
        rare if beyond else None,
        order,
        knows_both,
    )


def _calibrate_model(model: UrlModel, held_out: DataFrame) -> UrlModel:
    """Platt's scaling, fitted to a histogram of all held-out scores. With too few of them, the score's sign decides."""
    scored = _with_score(held_out, model, col("address"))
    step = F.round(col("score") / SCORE_STEP).alias("step")
    histogram = (
        scored.select(step, "rejected")
        .groupBy("step")
        .agg(count_if("rejected"), count("*"))
    )
    steps, rejected, seen = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 3).T
    )
    if not 0 < rejected.sum() < seen.sum():
        return replace(model, slope=1.0, intercept=0.0)
    accepted = seen - rejected
    inputs = np.stack([steps * SCORE_STEP, np.ones_like(steps)])
    target = rejected * (rejected.sum() + 1) / (rejected.sum() + 2) + accepted / (
        accepted.sum() + 2
    )

    def objective(line: np.ndarray) -> tuple[float, np.ndarray]:
        logits = line @ inputs
        return seen @ np.logaddexp(0, logits) - target @ logits, inputs @ (
            seen * sigmoid(logits) - target
        )

    slope, intercept = minimize(objective, np.zeros(2), steps=200).tolist()
    return replace(model, slope=slope, intercept=intercept)


def fit_url_model(
    judged: DataFrame, order: int = 5, max_grams: int = 2_000_000
) -> UrlModel:
    """Learn from every row (`url`, `verdict`) whose verdict is allow or block, by its host and path.

    One address in five is held out to calibrate. Without examples of both verdicts the model allows everything.
    `max_grams` bounds how many grams and contexts are broadcast; no result depends on it.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}, not {order}")
    decided = judged.filter("verdict IN ('allow', 'block')")
    examples = decided.select(
        concat(*_parse_host_and_path()).alias("address"),
        expr("verdict = 'block' AS rejected"),
    )
    held_out = pmod(xxhash64("address"), lit(CALIBRATION_FOLDS)) == 0
    model = _fit_markov_models(examples.filter(~held_out), order, max_grams)
    return (
        _calibrate_model(model, examples.filter(held_out))
        if model.knows_both
        else model
    )


def filter_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, confidence: float = 0.5
) -> DataFrame:
    """`apply_rules`, plus the model's `score` and `block_probability`, which decide the `verdict` where no rule fits.

    Such a URL is blocked if that probability is above `confidence`. A null URL, or one without `://`, is scored as the
    empty address. Equal URLs get equal results, whatever their length. Columns of the six names are replaced and
    others kept; an empty table gives no rows.
    """
    scored = _with_score(apply_rules(pages, rules), model, concat("host", "path"))
    probability = 1 / (1 + exp(-(col("score") * model.slope + model.intercept)))
    verdict = coalesce(
        "verdict", when(probability > confidence, "block").otherwise("allow")
    )
    return scored.withColumns({"block_probability": probability, "verdict": verdict})
