"""Learning to rank search hits, using callers' subsequent fetches as implicit feedback."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, desc, expr, row_number

from sheetmill.models.evaluation import EvaluationResult, assign_fold
from sheetmill.operators import access, documents, search
from sheetmill.operators.joins import join_on
from sheetmill.scratch import materialize

# A fetch is attributed to a search if the same caller makes it within this window.
FETCH_WINDOW_SECONDS = 600

# Match score, length-normalized score, reciprocal rank, and age at search time.
_FEATURES = ("ln(score)", "ln(score / tokens)", "1D / position", "ln(1 + age)")


def _epoch_seconds_sql(timestamp_col: str) -> str:
    return f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', {timestamp_col}) / 1e6"


def mark_fetched(hits: DataFrame, requests: DataFrame) -> DataFrame:
    """Flag each hit as `fetched` if its caller fetched the document within `FETCH_WINDOW_SECONDS` after the search.

    Fetches are bucketed into time slots of that length, keeping the first and last per caller, document and
    slot. Only the search's slot and the next one need checking, which allows an equi-join that returns one
    row per hit regardless of the caller's request volume.
    """
    fetches = access.deduplicate_requests(
        requests, "document", "caller_id", "doc_id", "requested_at"
    )
    fetch_times = fetches.withColumn("second", expr(_epoch_seconds_sql("requested_at")))
    slot_sql = f"floor(second / {FETCH_WINDOW_SECONDS})"
    bucketed_fetches = fetch_times.selectExpr(
        "*", f"stack(2, {slot_sql}, true, {slot_sql} - 1, false) AS (slot, own)"
    )
    fetch_bounds = bucketed_fetches.groupBy("caller_id", "doc_id", "slot").agg(
        expr("max(IF(own, second, NULL)) AS last_in_slot"),
        expr("min(IF(own, NULL, second)) AS first_in_next"),
    )
    bucketed_hits = hits.withColumn(
        "second", expr(_epoch_seconds_sql("requested_at"))
    ).withColumn("slot", expr(slot_sql))
    fetched_sql = f"nvl(last_in_slot >= second OR first_in_next <= second + {FETCH_WINDOW_SECONDS}, false) AS fetched"
    return join_on(
        bucketed_hits, fetch_bounds, ["caller_id", "doc_id", "slot"], "left"
    ).selectExpr(*hits.columns, fetched_sql)


def _score_fold(examples: DataFrame, fold: int) -> DataFrame:
    """Predict `relevance` for one fold, training on the other folds' searches that led to a fetch."""
    dataset = examples.withColumns(
        {"features": array_to_vector(col("signals")), "label": expr("double(fetched)")}
    )
    training = dataset.filter(f"fold <> {fold} AND followed")
    held_out = dataset.filter(f"fold = {fold}")
    if training.filter("NOT fetched").isEmpty():
        return held_out.select(*examples.columns, expr("1D / position AS relevance"))
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(training)
    # Round the weights so that floating-point noise from distributed sums does not affect the ranking.
    terms = "".join(
        f" + {weight:.4f}D * signals[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return held_out.select(
        *examples.columns,
        expr(f"1 / (1 + exp(-({model.intercept:.4f}D{terms}))) AS relevance"),
    )


def ranking_examples(
    requests: DataFrame, accepted_uploads: DataFrame, files: DataFrame
) -> DataFrame:
    """Return each search's point-in-time hits with their features (`signals`) and label (`fetched`).

    Features come from the version that was current at search time, so later uploads do not affect them.
    """
    searches = materialize(
        search.searches(requests, "caller_id", "requested_at"), "searches"
    )
    hits = search.rank_point_in_time_hits(
        searches,
        materialize(documents.build_version_intervals(accepted_uploads), "versions"),
        files,
    )
    labeled_hits = mark_fetched(hits, requests).withColumn(
        "age", expr("timestampdiff(DAY, created_at, requested_at)")
    )
    features_sql = f"array({', '.join(_FEATURES)}) AS signals"
    return labeled_hits.selectExpr(
        "request_id",
        "caller_id",
        "patient_id",
        "doc_id",
        "position",
        "fetched",
        features_sql,
    )


def rerank_hits(
    requests: DataFrame,
    accepted_uploads: DataFrame,
    files: DataFrame,
    num_folds: int = 2,
) -> EvaluationResult:
    """Rerank the `ranking_examples` by `relevance`, the predicted probability of being fetched.

    `position` is the new rank and `search_position` the original. Folds are split by caller, so a caller's own fetches
    never leak into its ranking. Reports the mean reciprocal rank of the first fetched hit before and after reranking.
    """
    # A request has at most ten hits, so these window partitions are small.
    search_window = Window.partitionBy("request_id")
    has_fetch = bool_or("fetched").over(search_window).alias("followed")
    examples = ranking_examples(requests, accepted_uploads, files).select(
        "*", has_fetch, assign_fold("caller_id", num_folds)
    )
    examples = materialize(examples, "ranking-examples")
    scored = reduce(
        DataFrame.union, (_score_fold(examples, fold) for fold in range(num_folds))
    )
    rank = row_number().over(
        search_window.orderBy(desc("relevance"), "search_position")
    )
    ranked = scored.withColumnRenamed("position", "search_position").select(
        "request_id",
        rank.alias("position"),
        "patient_id",
        "doc_id",
        "search_position",
        "relevance",
        "fetched",
    )
    first_fetched_ranks = (
        ranked.filter("fetched")
        .groupBy("request_id")
        .agg(F.min("search_position").alias("before"), F.min("position").alias("after"))
    )
    summary = first_fetched_ranks.agg(
        expr("count(*) AS searches"),
        expr("avg(1 / before) AS reciprocal_rank_before"),
        expr("avg(1 / after) AS reciprocal_rank_after"),
    )
    return EvaluationResult.report("Search ranking", ranked, summary)
