"""Fee reports by workbook, week, client and market. All take cleaned plan lines and rate card rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit, row_number, when

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.cells import number
from sheetmill.functions.headers import week_sort_keys
from sheetmill.layout import WORKBOOK_KEYS
from sheetmill.operators import billing, pricing
from sheetmill.operators.joins import join_on
from sheetmill.operators.ordering import top_n

HALF_A_CENT = 0.005


def compute_batch_totals(lines: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compute rows, hours and fees per workbook and overall (null `workbook_id`), with formatted display columns."""
    metric_cols = ("row_count", "total_hours", "total_fees")
    workbook_totals = billing.compute_workbook_totals(lines, rate_card).select(
        "workbook_id", *metric_cols
    )
    combined = workbook_totals.unionByName(
        workbook_totals.agg(*sums_or_zero(*metric_cols)), allowMissingColumns=True
    )
    return combined.selectExpr(
        "*",
        "format_number(total_hours, 2) AS hours_text",
        "format_number(total_fees, 2) AS fees_text",
    )


def aggregate_by_role_week(lines: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Aggregate row counts, missing rates, hours and fees by workbook, role and week."""
    return (
        billing.build_weekly_ledger(lines, rate_card)
        .groupBy("workbook_id", "role", "week")
        .agg(*billing.billing_aggregates("hours"))
    )


def compute_burn_up(lines: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compute weekly and cumulative hours and fees for each workbook."""
    weekly_totals = (
        billing.build_weekly_ledger(lines, rate_card)
        .groupBy("workbook_id", "week")
        .agg(*billing.billing_aggregates("hours"))
    )
    # After aggregation, each window partition has one row per week column, regardless of the number of lines.
    week_window = Window.partitionBy("workbook_id").orderBy(*week_sort_keys("week"))
    cumulative_window = week_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return weekly_totals.select(
        "workbook_id",
        "week",
        row_number().over(week_window).alias("position"),
        "hours",
        "total_fees",
        F.sum("hours").over(cumulative_window).alias("hours_to_date"),
        F.sum("total_fees").over(cumulative_window).alias("fees_to_date"),
    )


def roll_up_by_client(
    lines: DataFrame, rate_card: DataFrame, current_workbooks: DataFrame
) -> DataFrame:
    """Roll up hours and fees by project, by client and overall. `current_workbooks` has one row per project."""
    projects = join_on(
        billing.compute_workbook_totals(lines, rate_card),
        current_workbooks,
        "workbook_id",
    )
    aggs = [
        expr("count(*) AS projects"),
        *sums_or_zero("total_fees", "missing_rates", hours="total_hours"),
    ]
    grouping_sets = [["client_name", "project_id"], ["client_name"]]
    grouped = projects.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        expr("IF(grouping_id() = 0, 'project', 'client') AS scope"), *aggs
    )
    # Add the grand total separately because a rollup would omit it when there are no projects.
    combined = grouped.unionByName(
        projects.agg(lit("all").alias("scope"), *aggs), allowMissingColumns=True
    )
    return combined.select(
        "scope",
        "client_name",
        "project_id",
        "projects",
        "hours",
        "total_fees",
        "missing_rates",
    )


def compute_margins(
    lines: DataFrame, rate_card: DataFrame, current_workbooks: DataFrame
) -> DataFrame:
    """Compute fees, cost and gross margin of `current_workbooks` as a cube over market, department and level.

    Includes only rows with both a rate and a cost rate. `rolled_up` is a bitmask of the rolled-up dimensions.
    """
    dimensions = ("market_region", "department", "level")
    valid_rates = rate_card.withColumns(
        {"rate": number("rate"), "cost": number("cost_rate")}
    ).dropna(subset=["rate", "cost"])
    level_rates = valid_rates.groupBy(*WORKBOOK_KEYS, "level").agg(
        *sums_or_zero("rate", "cost", card_rows="1")
    )
    plan_totals = (
        billing.line_figures(lines)
        .groupBy(*WORKBOOK_KEYS)
        .agg(*sums_or_zero("entries", "hours"))
    )
    current_rates = join_on(
        level_rates, current_workbooks.select("workbook_id"), "workbook_id"
    )
    base_totals = (
        join_on(current_rates, plan_totals.filter("entries > 0"), WORKBOOK_KEYS)
        .groupBy(*dimensions)
        .agg(
            *sums_or_zero(
                hours="hours * card_rows",
                total_fees="hours * rate",
                total_cost="hours * cost",
            )
        )
    )
    # The cube expands its input eightfold, so run it on the few rows pre-aggregated at the finest grain.
    cube = base_totals.cube(*dimensions).agg(
        expr("int(grouping_id()) AS rolled_up"),
        *sums_or_zero("hours", "total_fees", "total_cost"),
    )
    margin_sql = f"IF(abs(total_fees) > {HALF_A_CENT}, (total_fees - total_cost) / total_fees, NULL) AS margin"
    return cube.selectExpr(
        "rolled_up", *dimensions, "hours", "total_fees", "total_cost", margin_sql
    )


def get_top_clients(
    lines: DataFrame, rate_card: DataFrame, current_workbooks: DataFrame, limit: int = 5
) -> DataFrame:
    """Return the top `limit` clients by fees in each market of `current_workbooks`, with the market total."""
    rated = billing.build_key_ledger(lines, rate_card).filter("numeric_rates > 0")
    workbook_fees = rated.groupBy("workbook_id", "market_region").agg(
        *sums_or_zero(total_fees="hours * rate_sum")
    )
    grouping_sets = [["market_region", "client_name"], ["market_region"]]
    grouped = (
        join_on(workbook_fees, current_workbooks, "workbook_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            expr("grouping(client_name) = 1 AS is_total"),
            expr("count(*) AS projects"),
            *sums_or_zero("total_fees"),
        )
    )
    # Sort the market total first so that the top-n retains it, avoiding a window over all of the market's clients.
    sort_keys = [desc("is_total"), F.round("total_fees", 2).desc(), "client_name"]
    top_rows = top_n(grouped, ["market_region"], sort_keys, limit + 1).withColumn(
        "market_fees",
        expr("max(IF(is_total, total_fees, NULL)) OVER (PARTITION BY market_region)"),
    )
    return top_rows.filter("NOT is_total").selectExpr(
        "market_region",
        "position - 1 AS position",
        "client_name",
        "projects",
        "total_fees",
        "market_fees",
    )


def compute_override_impact(lines: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Compare fees at rate card rates with fees at the plan's final rates, by workbook and override `kind`."""
    override_kind = (
        when(number("bill_rate_override").isNotNull(), "rate")
        .when(number("discount_override").isNotNull(), "discount")
        .otherwise("none")
    )
    line_rates = lines.select(
        *WORKBOOK_KEYS,
        "weeks",
        override_kind.alias("kind"),
        number("final_billable_rate").alias("final_rate"),
    )
    plan_totals = (
        pricing.sum_hours(line_rates.filter("final_rate IS NOT NULL"))
        .groupBy(*WORKBOOK_KEYS, "kind")
        .agg(
            expr("count_if(entries > 0) AS lines"),
            *sums_or_zero("hours", sheet_fees="hours * final_rate"),
        )
    )
    card_rates = billing.aggregate_rate_card(rate_card, WORKBOOK_KEYS).filter(
        "numeric_rates > 0"
    )
    rated = join_on(plan_totals.filter("lines > 0"), card_rates, WORKBOOK_KEYS)
    return rated.groupBy("workbook_id", "kind").agg(
        *sums_or_zero(
            "lines",
            hours="hours * numeric_rates",
            card_fees="hours * rate_sum",
            sheet_fees="sheet_fees * numeric_rates",
        )
    )
