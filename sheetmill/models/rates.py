"""Out-of-fold estimation of hourly rates from other workbooks' rate cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.cells import label
from sheetmill.models.evaluation import EvaluationResult, assign_fold
from sheetmill.operators import pricing
from sheetmill.operators.joins import join_on
from sheetmill.operators.rate_audits import PEER_KEYS
from sheetmill.scratch import materialize

# The groupings whose mean log rates are combined into an estimate.
_GROUPS = {
    "overall": (),
    "by_level": ("level",),
    "by_role": ("role",),
    "by_grade": ("role", "level"),
    "by_market": ("market_region",),
    "by_item": PEER_KEYS,
}

# Smoothing strength: the number of rates at which a group's mean has the same weight as its prior.
PRIOR_WEIGHT = 4

# Log rates are summed as fixed-point integers so that results do not depend on summation order.
_FIXED_POINT_SCALE = 1_000_000

# Clamp the exponent to avoid double overflow and underflow, so every estimate is finite and positive.
_MAX_LOG = 700


def _smoothed_mean_sql(group: str, prior: str) -> str:
    return f"(({group}_sum / {_FIXED_POINT_SCALE}D + {PRIOR_WEIGHT} * {prior}) / ({group}_count + {PRIOR_WEIGHT}))"


def _estimate_out_of_fold(item_stats: DataFrame, num_folds: int) -> DataFrame:
    """Compute the `estimate` for each fold and item from the counts and sums of all other folds."""
    stack_args = ", ".join(
        f"'{name}', CAST(array({', '.join(keys)}) AS array<string>)"
        for name, keys in _GROUPS.items()
    )
    stacked = item_stats.selectExpr(
        "*", f"stack({len(_GROUPS)}, {stack_args}) AS (kind, member)"
    )
    out_of_fold_aggs = {
        f"other_{stat}": f"array({', '.join(f'sum(IF(fold = {fold}, 0, {stat}))' for fold in range(num_folds))})"
        for stat in ("count", "sum")
    }
    group_stats = stacked.groupBy("kind", "member").agg(
        *(F.expr(expr).alias(name) for name, expr in out_of_fold_aggs.items())
    )
    out_of_fold_stats = (
        join_on(stacked, group_stats, ["kind", "member"])
        .groupBy("fold", *PEER_KEYS)
        .agg(
            *(
                F.expr(
                    f"max(IF(kind = '{name}', other_{stat}[fold], NULL)) AS {name}_{stat}"
                )
                for name in _GROUPS
                for stat in ("count", "sum")
            )
        )
    )
    global_mean = f"(overall_sum / {_FIXED_POINT_SCALE}D / greatest(overall_count, 1))"
    grade_mean = _smoothed_mean_sql(
        "by_grade",
        _smoothed_mean_sql("by_role", _smoothed_mean_sql("by_level", global_mean)),
    )
    log_rate = _smoothed_mean_sql(
        "by_item",
        f"({grade_mean} + {_smoothed_mean_sql('by_market', global_mean)} - {global_mean})",
    )
    return out_of_fold_stats.selectExpr(
        "fold",
        *PEER_KEYS,
        f"exp(greatest(least({log_rate}, {_MAX_LOG}), -{_MAX_LOG})) AS estimate",
    )


def estimate_rates(rate_card: DataFrame, num_folds: int = 10) -> EvaluationResult:
    """Compute a rate `estimate` for each rate card row without using any data from its own workbook.

    The model uses log rates because effects are multiplicative: a market changes every role's rate by the same
    percentage. It takes the mean for the role and level, adds the market offset and uses that as the prior for the
    exact item's mean. Means of small groups shrink toward a broader mean, which also handles missing and unseen
    keys. Fitting aggregates the rows once; all later steps run on one row per fold and item.
    """
    rates = pricing.numeric_rates(rate_card).select(
        "workbook_id",
        "rate_row",
        "rate",
        assign_fold("workbook_id", num_folds),
        *(label(key).alias(key) for key in PEER_KEYS),
    )
    log_rates = rates.withColumn(
        "units", F.expr(f"CAST(ln(rate) * {_FIXED_POINT_SCALE} AS decimal(18))")
    )
    item_stats = materialize(
        log_rates.groupBy("fold", *PEER_KEYS).agg(
            F.expr("count(units) AS count"), *sums_or_zero(sum="units")
        ),
        "items",
    )
    model = materialize(_estimate_out_of_fold(item_stats, num_folds), "rate-model")
    estimates = join_on(rates, model, ["fold", *PEER_KEYS]).select(
        "workbook_id", "rate_row", "rate", "estimate"
    )
    summary = estimates.agg(
        F.expr("count(rate) AS rates"),
        F.expr("approx_percentile(abs(estimate - rate), 0.5) AS median_absolute_error"),
    )
    return EvaluationResult.report("Rate estimates", estimates, summary)
