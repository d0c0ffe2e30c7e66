"""Match quality reports for plans and their rate cards. All take cleaned plan lines and rate card rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    expr,
    lit,
    transform,
    when,
)

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.cells import counts_as_hours, decimals
from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.operators import billing, pricing
from sheetmill.operators.joins import join_on
from sheetmill.operators.ordering import top_n
from sheetmill.scratch import materialize

_SIDES = ("plan", "rate")


def find_unmatched_lines(
    lines: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the `lines` whose join key is missing from their workbook's rate card."""
    # Avoid an anti join: Spark would push it below any step that shrinks the lines and shuffle them at full size.
    card_keys = (
        rate_card.select(*layout.match_fields)
        .distinct()
        .withColumn("_on_card", lit(True))
    )
    return (
        join_on(lines, card_keys, layout.match_fields, "left")
        .filter("_on_card IS NULL")
        .drop("_on_card")
    )


def get_keys_with_hours(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return the distinct workbook and key combinations that have planned hours."""
    return lines.filter(pricing.has_hours()).select(*layout.match_fields).distinct()


def _first_week_pos() -> Column:
    """Return the position of a line's first week with planned hours, or null if there is none."""
    positions = transform(
        decimals("weeks.cell"), lambda hours, index: when(counts_as_hours(hours), index)
    )
    return array_min(positions)


def get_first_unmatched_keys(
    lines: DataFrame,
    rate_card: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    limit: int = 10,
) -> DataFrame:
    """Return the first `limit` unmatched keys of each workbook, ordered by week and then by row."""
    # Pack week and row into one number, since min() on a struct uses sort aggregation instead of hash aggregation.
    radix = expr(f"{2**64}BD")
    offset = expr(f"{2**63}BD")
    starts = lines.select(
        *layout.match_fields,
        (_first_week_pos() * radix + (col("row_idx") + offset)).alias("start"),
    )
    card_keys = rate_card.selectExpr(*layout.match_fields, "true AS on_card")
    key_stats = (
        starts.unionByName(card_keys, allowMissingColumns=True)
        .groupBy(*layout.match_fields)
        .agg(expr("min(start) AS first"), expr("count(on_card) AS card_rows"))
    )
    unmatched = key_stats.filter("first IS NOT NULL AND card_rows = 0").withColumns(
        {
            "week_pos": expr(f"int(first DIV {2**64}BD)"),
            "row_idx": (col("first") % radix - offset).cast("bigint"),
        }
    )
    ranked = top_n(unmatched, ["workbook_id"], ["week_pos", "row_idx"], limit)
    return ranked.select(
        "workbook_id", "position", *layout.key_fields, "week_pos", "row_idx"
    )


def count_by_match_indicator(
    lines: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count each workbook's priced rows by match indicator. `right_only` is included but is always zero."""
    counts = (
        billing.build_key_ledger(lines, rate_card, layout)
        .groupBy("workbook_id")
        .agg(
            *sums_or_zero(
                matched="entries * card_rows", unmatched="IF(card_rows = 0, entries, 0)"
            )
        )
    )
    return counts.selectExpr(
        "workbook_id",
        "stack(3, 'both', matched, 'left_only', unmatched, 'right_only', 0L) AS (indicator, row_count)",
    )


def count_missing_rates_by_cause(
    lines: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count each workbook's priced rows without a rate by cause: unmatched key, blank rate or non-numeric rate."""
    missing_rate_count = f"({billing.FAN_OUT} - numeric_rates)"
    return (
        billing.build_key_ledger(lines, rate_card, layout)
        .groupBy("workbook_id")
        .agg(
            *sums_or_zero(
                missing_rates=f"entries * {missing_rate_count}",
                unmatched="IF(card_rows = 0, entries, 0)",
                blank_rate="entries * (card_rows - filled_rates)",
                bad_rate="entries * (filled_rates - numeric_rates)",
                unpriced_hours=f"hours * {missing_rate_count}",
            )
        )
    )


def key_values(
    lines: DataFrame, rates: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the distinct `value`s of each key column per workbook and `side`.

    Missing keys and keys of lines without hours become null, so that no workbook is dropped from the result.
    """
    plan_keys = lines.select(
        *layout.match_fields,
        lit("plan").alias("side"),
        pricing.has_hours().alias("counts"),
    )
    rate_keys = rates.select(
        *layout.match_fields, lit("rate").alias("side"), lit(True).alias("counts")
    )
    stack_args = ", ".join(
        f"'{key}', IF(counts, {key}, NULL)" for key in layout.key_fields
    )
    stack_expr = f"stack({len(layout.keys)}, {stack_args}) AS (key_name, value)"
    return (
        plan_keys.union(rate_keys)
        .selectExpr("workbook_id", "side", stack_expr)
        .distinct()
    )


def count_distinct_key_values(
    lines: DataFrame, rates: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count the distinct values of each key column per workbook and side, including zero counts."""
    side_keys = [(side, key) for side in _SIDES for key in layout.key_fields]
    counts = (
        key_values(lines, rates, layout)
        .groupBy("workbook_id")
        .agg(
            *(
                expr(
                    f"count_if(side = '{side}' AND key_name = '{key}' AND value IS NOT NULL) AS {side}_{key}"
                )
                for side, key in side_keys
            )
        )
    )
    stack_args = ", ".join(
        f"'{side}', '{key}', {side}_{key}" for side, key in side_keys
    )
    return counts.selectExpr(
        "workbook_id",
        f"stack({len(side_keys)}, {stack_args}) AS (side, key_name, distinct_values)",
    )


def get_smallest_key_values(
    lines: DataFrame, rates: DataFrame, layout: Layout = DEFAULT_LAYOUT, limit: int = 10
) -> DataFrame:
    """Return the `limit` smallest values of each key column per side, with `truncated` set if there are more."""
    group_cols = ["workbook_id", "side", "key_name"]
    ranked = top_n(
        key_values(lines, rates, layout).filter("value IS NOT NULL"),
        group_cols,
        ["value"],
        limit + 1,
    )
    truncated = F.max("position").over(Window.partitionBy(*group_cols)) > limit
    return ranked.select(
        *group_cols, "position", "value", truncated.alias("truncated")
    ).filter(col("position") <= limit)


def count_rows_by_stage(
    lines: DataFrame, rates: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Count the input, dropped and output rows of each pricing stage per workbook.

    `rates` must still include its empty rows. `extra_rows` counts the rows added by duplicate rate card keys.
    """
    ledger = billing.build_ledger(
        billing.line_figures(lines, layout),
        rates.filter(pricing.is_card_row(layout)),
        layout,
    )
    dropped_rates = rates.filter(~pricing.is_card_row(layout)).selectExpr(
        "workbook_id", "1 AS rate_dropped"
    )
    counts = (
        ledger.unionByName(dropped_rates, allowMissingColumns=True)
        .groupBy("workbook_id")
        .agg(
            *sums_or_zero("rate_dropped", "plan_rows", "week_cells"),
            *sums_or_zero(
                rate_kept="card_rows",
                cells_kept="entries",
                priced_rows=f"entries * {billing.FAN_OUT}",
            ),
        )
    )
    return counts.selectExpr(
        "workbook_id",
        "rate_kept + rate_dropped AS rate_rows",
        "rate_dropped",
        "rate_kept",
        "plan_rows",
        "week_cells",
        "week_cells - cells_kept AS cells_dropped",
        "cells_kept",
        "priced_rows",
        "priced_rows - cells_kept AS extra_rows",
    )


def preview_stages(
    lines: DataFrame,
    rate_card: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    input_limit: int = 5,
    result_limit: int = 10,
) -> DataFrame:
    """Preview each workbook's first `input_limit` rate card and unpivoted plan rows, and `result_limit` priced rows.

    Every entry produces at least one priced row, and the first entries come from the earliest-starting lines,
    so only those lines need to be unpivoted and priced.
    """
    group_cols = ["workbook_id"]
    order_cols = ["week_pos", "row_idx"]
    rates = pricing.numeric_rates(rate_card).select(
        *layout.match_fields, "rate_row", "rate"
    )
    max_rows = max(input_limit, result_limit)
    starts = lines.select(
        *layout.match_fields, "row_idx", "weeks", _first_week_pos().alias("start")
    )
    earliest = top_n(
        starts, group_cols, [asc_nulls_last("start"), "row_idx"], max_rows
    ).drop("start")
    entries = materialize(
        top_n(pricing.unpivot_hours(earliest), group_cols, order_cols, max_rows),
        "first-entries",
    )
    priced = pricing.add_fees(
        pricing.match_rates(entries.drop("position"), rates, layout.match_fields)
    )
    stages = {
        "rate_card": top_n(rates, group_cols, ["rate_row"], input_limit),
        "plan_long": entries.filter(col("position") <= input_limit),
        "priced": top_n(priced, group_cols, [*order_cols, "rate_row"], result_limit),
    }
    previews = (rows.withColumn("stage", lit(stage)) for stage, rows in stages.items())
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), previews
    )
    output_cols = [
        "row_idx",
        "rate_row",
        *layout.key_fields,
        "week",
        "hours",
        "rate",
        "total_fees",
    ]
    return combined.select("workbook_id", "stage", "position", *output_cols)
