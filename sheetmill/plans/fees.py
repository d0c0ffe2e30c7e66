"""Fee reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import fees
from sheetmill.plans import inputs, sql


def totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute row count, hours and fees per workbook, plus a batch total with a null `workbook_id`."""
    return fees.compute_batch_totals(*inputs.read_lines_and_card(spark, folder))


TOTALS_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT *, format('{{:,.2f}}', total_hours) AS hours_text, format('{{:,.2f}}', total_fees) AS fees_text
FROM (SELECT workbook_id, count(*) AS row_count, coalesce(sum(hours), 0) AS total_hours,
             coalesce(sum(total_fees), 0) AS total_fees
      FROM priced GROUP BY ROLLUP (workbook_id))
"""


def fees_by_role_week(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate hours and fees by workbook, role and week."""
    return fees.aggregate_by_role_week(*inputs.read_lines_and_card(spark, folder))


FEES_BY_ROLE_WEEK_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT workbook_id, role, week, count(*) AS row_count, count(*) - count(rate) AS missing_rates, sum(hours) AS hours,
       coalesce(sum(total_fees), 0) AS total_fees
FROM priced GROUP BY ALL
"""


def weekly_burn(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly and cumulative hours and fees for each workbook."""
    return fees.compute_burn_up(*inputs.read_lines_and_card(spark, folder))


WEEKLY_BURN_SQL = f"""
WITH {sql.PRICED_CTE}, weekly AS (
    SELECT workbook_id, week, sum(hours) AS hours, coalesce(sum(total_fees), 0) AS total_fees FROM priced GROUP BY ALL
)
SELECT workbook_id, week, (row_number() OVER so_far)::INT AS position, hours, total_fees,
       sum(hours) OVER so_far AS hours_to_date, sum(total_fees) OVER so_far AS fees_to_date
FROM weekly WINDOW so_far AS (PARTITION BY workbook_id ORDER BY week::HUGEINT, week)
"""


def client_fee_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up hours and fees by project, by client and overall, using each project's latest revision."""
    return fees.roll_up_by_client(
        *inputs.read_lines_and_card(spark, folder),
        inputs.read_current_workbooks(spark, folder),
    )


CLIENT_FEE_ROLLUP_SQL = f"""
WITH {sql.ENRICHED_CTE}
SELECT CASE grouping(client_name, project_id) WHEN 0 THEN 'project' WHEN 1 THEN 'client' ELSE 'all' END AS scope,
       client_name, project_id, count(DISTINCT project_id) AS projects, coalesce(sum(hours), 0) AS hours,
       coalesce(sum(total_fees), 0) AS total_fees, count(*) - count(rate) AS missing_rates
FROM named WHERE is_current GROUP BY ROLLUP (client_name, project_id)
"""


def margin_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Compute current fees, cost and gross margin for every combination of market, department and level."""
    return fees.compute_margins(
        *inputs.read_lines_and_card(spark, folder),
        inputs.read_current_workbooks(spark, folder),
    )


MARGIN_CUBE_SQL = f"""
WITH {sql.ENRICHED_CTE}, costed AS (SELECT *, hours * {sql.number("cost_rate")} AS cost FROM named WHERE is_current)
SELECT *, CASE WHEN abs(total_fees) > 0.005 THEN (total_fees - total_cost) / total_fees END AS margin
FROM (SELECT grouping(market_region, department, level)::INT AS rolled_up, market_region, department, level,
             sum(hours) AS hours, sum(total_fees) AS total_fees, sum(cost) AS total_cost
      FROM costed WHERE rate IS NOT NULL AND cost IS NOT NULL
      GROUP BY CUBE (market_region, department, level) HAVING count(*) > 0)
"""


def top_clients_by_market(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five clients in each market by current planned fees."""
    return fees.get_top_clients(
        *inputs.read_lines_and_card(spark, folder),
        inputs.read_current_workbooks(spark, folder),
    )


TOP_CLIENTS_BY_MARKET_SQL = f"""
WITH {sql.ENRICHED_CTE}, clients AS (
    SELECT market_region, client_name, count(DISTINCT project_id) AS projects, sum(total_fees) AS total_fees
    FROM named WHERE is_current AND total_fees IS NOT NULL GROUP BY ALL
)
SELECT market_region,
       row_number() OVER (PARTITION BY market_region ORDER BY round(total_fees, 2) DESC, client_name)::INT AS position,
       client_name, projects, total_fees, sum(total_fees) OVER (PARTITION BY market_region) AS market_fees
FROM clients QUALIFY position <= 5
"""


def override_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Compare fees at card rates with fees at the plan's final rates to quantify the overrides that pricing ignores."""
    return fees.compute_override_impact(*inputs.read_lines_and_card(spark, folder))


OVERRIDE_IMPACT_SQL = f"""
WITH {sql.PRICED_CTE}, rated AS (SELECT *, {sql.number("final_billable_rate")} AS final_rate FROM priced
WHERE rate IS NOT NULL)
SELECT workbook_id,
       CASE WHEN {sql.number("bill_rate_override")} IS NOT NULL THEN 'rate'
            WHEN {sql.number("discount_override")} IS NOT NULL THEN 'discount' ELSE 'none' END AS kind,
       count(DISTINCT row_idx) AS lines, sum(hours) AS hours, sum(total_fees) AS card_fees,
       sum(hours * final_rate) AS sheet_fees
FROM rated WHERE final_rate IS NOT NULL GROUP BY ALL
"""
