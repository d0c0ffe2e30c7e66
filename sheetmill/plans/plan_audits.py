"""Data quality audits for plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import plan_audits
from sheetmill.plans import inputs, sql
from sheetmill.sources.tables import read_table, read_tables


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Profile numeric coercion of each distinct hours and rate string to show which values are silently dropped."""
    return plan_audits.profile_numeric_coercion(
        *read_tables(spark, folder, "plan_lines", "rate_lines")
    )


COERCE_NUMERIC_SQL = f"""
WITH {sql.PLAN_ENTRIES_CTE}, texts AS (
    SELECT 'hours' AS source, cell AS raw FROM week_cells UNION ALL SELECT 'rate', rate FROM rate_lines
)
SELECT source, raw,
       CASE WHEN {sql.null_if_missing("raw")} IS NULL THEN 'missing' WHEN value IS NULL THEN 'rejected'
            ELSE 'number' END AS outcome,
       value, cells
FROM (SELECT source, raw, {sql.number("raw")} AS value, count(*) AS cells FROM texts GROUP BY source, raw)
"""


def stated_total_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find plan lines whose stated total hours differ from the sum of their week cells."""
    return plan_audits.find_mismatched_totals(inputs.lines(spark, folder))


STATED_TOTAL_GAPS_SQL = f"""
SELECT * FROM (
    SELECT workbook_id, row_idx, {sql.number("stated_hours")} AS stated_hours,
           coalesce(list_sum(list_transform(weeks, lambda entry: {sql.number("entry.cell")})), 0) AS summed_hours,
           len(list_filter(
               weeks, lambda entry: {sql.null_if_missing("entry.cell")} IS NOT NULL AND {sql.number("entry.cell")} IS NULL
           )) AS rejected_cells
    FROM plan_lines
) WHERE abs(stated_hours - summed_hours) > 0.01
"""


def staff_overbooking(spark: SparkSession, folder: str) -> DataFrame:
    """Find staff booked for more than 40 hours in a single week of a plan."""
    return plan_audits.find_overbooked_weeks(inputs.lines(spark, folder))


STAFF_OVERBOOKING_SQL = f"""
WITH {sql.PLAN_ENTRIES_CTE}
SELECT workbook_id, {sql.label("staff_name")} AS person, week, sum(hours) AS hours, count(DISTINCT row_idx) AS lines
FROM entries WHERE person <> 'tbd' GROUP BY ALL HAVING sum(hours) > 40.001
"""


def resent_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag duplicate workbook submissions, which a plain append would bill twice."""
    return plan_audits.find_duplicate_workbooks(
        inputs.read_raw_lines(spark, folder), read_table(spark, folder, "rate_lines")
    )


RESENT_WORKBOOKS_SQL = """
WITH plans AS (
    SELECT workbook_id, list(content ORDER BY row_idx) AS plan
    FROM (SELECT workbook_id, row_idx, struct_pack(*COLUMNS(* EXCLUDE (workbook_id))) AS content FROM plan_lines)
    GROUP BY workbook_id
), cards AS (
    SELECT workbook_id, list(content ORDER BY rate_row) AS card
    FROM (SELECT workbook_id, rate_row, struct_pack(*COLUMNS(* EXCLUDE (workbook_id))) AS content FROM rate_lines)
    GROUP BY workbook_id
), copies AS (
    SELECT unnest(list(workbook_id)) AS workbook_id, min(workbook_id) AS first_copy, count(*) AS copies
    FROM plans FULL JOIN cards USING (workbook_id) GROUP BY plan, card
)
SELECT *, first_copy <> workbook_id AS resent FROM copies
"""


def approx_key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of roles, people and workbooks per market across all plans."""
    return plan_audits.estimate_market_cardinalities(
        inputs.read_clean_lines(spark, folder)
    )
