"""Billing totals computed without materializing the priced rows.

Each plan entry matches every rate card row with the same join key, so counts and sums over priced rows are
products of a plan aggregate and a rate card aggregate. Reports built on these aggregates never unpivot before
a shuffle and avoid join fan-out, even with duplicate keys on either side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.cells import number
from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.operators import pricing
from sheetmill.operators.joins import join_on

# Priced rows per entry: one per matching rate card row, or one if there is no match.
FAN_OUT = "greatest(card_rows, 1)"

# Rate card aggregates per join key. `first_rate` is the first numeric rate in sheet order.
_CARD_AGGREGATES = (
    "count(rate_row) AS card_rows",
    "count(rate_text) AS filled_rates",
    "count(rate) AS numeric_rates",
    "sum(rate) AS rate_sum",
    "min(rate) AS min_rate",
    "max(rate) AS max_rate",
    "min_by(rate, IF(rate IS NULL, NULL, rate_row)) AS first_rate",
)


def _parse_rates(rate_card: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return rate_card.select(
        *keys, "rate_row", col("rate").alias("rate_text"), number("rate").alias("rate")
    )


def aggregate_rate_card(rate_card: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Aggregate a rate card by key into row and rate counts and the sum, min, max and first of its numeric rates."""
    return (
        _parse_rates(rate_card, keys).groupBy(*keys).agg(*map(expr, _CARD_AGGREGATES))
    )


def line_figures(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each line's join key, its counts of `week_cells` and `entries` with planned time, and total `hours`."""
    return pricing.sum_hours(
        lines.selectExpr(
            *layout.match_fields, "weeks", "size(weeks.cell) AS week_cells"
        )
    )


def build_ledger(
    line_metrics: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return `plan_rows`, summed `line_figures` and rate card aggregates per workbook and key on either side.

    Uses a union and a single aggregation instead of a join, so partial aggregation reduces a hot key to one row
    per task before the shuffle.
    """
    combined = line_metrics.unionByName(
        _parse_rates(rate_card, layout.match_fields), allowMissingColumns=True
    )
    return combined.groupBy(*layout.match_fields).agg(
        expr("count(entries) AS plan_rows"),
        *sums_or_zero("week_cells", "entries", "hours"),
        *map(expr, _CARD_AGGREGATES),
    )


def build_key_ledger(
    lines: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build the ledger for the keys that produce priced rows."""
    return build_ledger(line_figures(lines, layout), rate_card, layout).filter(
        "entries > 0"
    )


def build_weekly_ledger(
    lines: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build a ledger like `build_key_ledger`, but with one row per entry, for reports that group by week."""
    join_keys = layout.match_fields
    joined = join_on(
        lines.select(*join_keys, "weeks"),
        aggregate_rate_card(rate_card, join_keys),
        join_keys,
        "left",
    )
    return pricing.unpivot_hours(joined).withColumn("entries", lit(1))


def billing_aggregates(hours_alias: str = "total_hours") -> list[Column]:
    """Return aggregates that compute priced-row totals from `build_key_ledger` or `build_weekly_ledger` output.

    The columns are `row_count`, `missing_rates`, the post-join hours named `hours_alias`, and `total_fees`.
    """
    metric_exprs = {
        "row_count": f"entries * {FAN_OUT}",
        "missing_rates": f"entries * ({FAN_OUT} - nvl(numeric_rates, 0))",
        hours_alias: f"hours * {FAN_OUT}",
        "total_fees": "hours * rate_sum",
    }
    return sums_or_zero(**metric_exprs)


def compute_workbook_totals(
    lines: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Compute the `billing_aggregates` for each workbook that has priced rows."""
    return (
        build_key_ledger(lines, rate_card, layout)
        .groupBy("workbook_id")
        .agg(*billing_aggregates())
    )
