"""Cross-fitted naive Bayes over tokens, with the model stored as a DataFrame.

Neither the vocabulary nor the set of labels has to fit on one machine, and all folds are fitted in one pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    posexplode,
    sort_array,
    struct,
)

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.text import term_counts
from sheetmill.operators.joins import join_on
from sheetmill.scratch import materialize


def _count_out_of_fold_terms(examples: DataFrame, num_folds: int) -> DataFrame:
    """Compute out-of-fold document frequency (`examples`) and term frequency (`tf`) per `fold`, `label` and `term`.

    Every example is also counted under a null term, which gives the number of examples per label.
    """
    labelled = examples.filter("label IS NOT NULL")
    terms = labelled.selectExpr(
        "fold",
        "label",
        "inline(array_append(terms, struct(string(NULL) AS term, 0L AS tf)))",
    )
    wide_counts = terms.groupBy("label", "term").agg(
        *(
            expr(
                f"struct(count_if(fold <> {fold}) AS examples, sum(IF(fold <> {fold}, tf, 0)) AS tf) AS for_{fold}"
            )
            for fold in range(num_folds)
        )
    )
    fold_counts = wide_counts.select(
        "label",
        "term",
        posexplode(array(*wide_counts.columns[2:])).alias("fold", "seen"),
    )
    return fold_counts.select("fold", "label", "term", "seen.*").filter("examples > 0")


def _select_informative_terms(counts: DataFrame, min_evidence: float) -> DataFrame:
    """Return the counts of terms whose label distribution has a G-test statistic of at least `min_evidence`.

    Most terms are uninformative, and their combined noise would outweigh the few predictive ones. `share` is the
    fraction of a term's examples that have the row's label.
    """
    terms = counts.filter("term IS NOT NULL")
    label_totals = terms.groupBy("fold", "label").agg(
        *sums_or_zero(label_size="examples")
    )
    marginals = join_on(
        label_totals,
        label_totals.groupBy("fold").agg(*sums_or_zero(size="label_size")),
        "fold",
    )
    term_stats = (
        join_on(terms, marginals, ["fold", "label"])
        .groupBy("fold", "term")
        .agg(
            *sums_or_zero(
                seen="examples", fit="examples * ln(examples / label_size * size)"
            )
        )
    )
    informative_terms = term_stats.filter(
        expr("round(2 * (fit - seen * ln(seen)), 6)") >= min_evidence
    )
    return join_on(terms, informative_terms, ["fold", "term"]).selectExpr(
        "fold", "label", "term", "tf", "examples / seen AS share"
    )


def _top_two_labels(examples: DataFrame) -> Column:
    """Return a scalar subquery with the `count` and `name` of the two most frequent labels as an array."""
    label_counts = (
        examples.filter("label IS NOT NULL").groupBy(col("label").alias("name")).count()
    )
    top_labels = label_counts.orderBy(desc("count"), desc("name")).limit(2)
    return top_labels.agg(collect_list(struct("count", "name"))).scalar()


def cross_predict(
    examples: DataFrame,
    id_cols: Sequence[str],
    num_folds: int,
    smoothing: float = 1.0,
    min_evidence: float = 14.0,
    wanted: str = "true",
) -> DataFrame:
    """Return the examples matching the SQL predicate `wanted`, with a `predicted` label in place of their `tokens`.

    Each example has `id_cols`, a `fold` and a `label` (null if unknown). Its prediction is the most likely of the
    labels that share an informative term with it in the other folds. Without such a term, it falls back to the most
    frequent label among all other examples, so it is null only if none of them is labelled.
    """
    with_terms = examples.withColumn("tokens", sort_array("tokens")).withColumn(
        "terms", term_counts(col("tokens"))
    )
    features = materialize(with_terms.drop("tokens"), "examples")
    counts = materialize(_count_out_of_fold_terms(features, num_folds), "term-counts")
    model = materialize(_select_informative_terms(counts, min_evidence), "model")

    priors = counts.filter("term IS NULL").select("fold", "label", "examples")
    label_totals = model.groupBy("fold", "label").agg(*sums_or_zero("share", mass="tf"))
    vocab_sizes = label_totals.groupBy("fold").agg(
        expr("round(sum(share)) AS vocabulary")
    )
    label_params = join_on(
        join_on(label_totals, vocab_sizes, "fold"), priors, ["fold", "label"]
    ).selectExpr(
        "fold",
        "label",
        "ln(examples) AS prior",
        f"ln({smoothing}D / (mass + {smoothing}D * vocabulary)) AS unseen",
    )
    term_weights = model.selectExpr(
        "fold", "term", "label", "share", f"ln(1 + tf / {smoothing}D) AS gain"
    )
    to_predict = features.filter(wanted)
    matched_terms = join_on(
        to_predict.selectExpr(*id_cols, "fold", "inline(terms)"),
        term_weights,
        ["fold", "term"],
    )
    candidates = matched_terms.groupBy(*id_cols, "fold", "label").agg(
        *sums_or_zero(gain="tf * gain", length="tf * share")
    )
    # A term's shares sum to 1 across labels, so this is the number of informative tokens in the example.
    token_count = F.sum("length").over(Window.partitionBy(*id_cols))
    scored = join_on(candidates, label_params, ["fold", "label"]).withColumn(
        "length", token_count
    )
    best_labels = scored.groupBy(*id_cols).agg(
        expr(
            "max_by(label, struct(round(prior + gain + length * unseen, 6), label)) AS best"
        )
    )
    with_labels = join_on(
        to_predict.drop("terms"), best_labels, id_cols, "left"
    ).withColumn("leaders", _top_two_labels(features))
    # Excluding the example's own label can only promote the second most frequent label, so the top two suffice.
    leave_one_out_counts = "transform(leaders, one -> struct(one.count - int(one.name <=> label) AS count, one.name AS name))"
    fallback_label = (
        f"array_max(filter({leave_one_out_counts}, one -> one.count > 0)).name"
    )
    predictions = with_labels.withColumn(
        "predicted", expr(f"coalesce(best, {fallback_label})")
    ).drop("best", "leaders")
    return materialize(predictions, "predictions")
