"""Layout inspection and profiling of raw sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import inspection
from sheetmill.plans import inputs, sql


def sheet_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List each workbook's sheets in order, tagging the rate card and plan sheets."""
    return inspection.list_sheets(inputs.sheet_rows(spark, folder))


SHEET_CATALOG_SQL = f"""
WITH {sql.HEADERS_CTE}
SELECT workbook_id, sheet_idx, sheet_name, sheet AS tag, count(*) OVER (PARTITION BY workbook_id)::INT AS sheet_count,
       coalesce(last_row, 0) AS last_row
FROM tabs LEFT JOIN (SELECT workbook_id, sheet_idx, max(row_idx) AS last_row FROM grid GROUP BY ALL)
     USING (workbook_id, sheet_idx)
"""


def raw_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 35 rows of each sheet without assuming a header row."""
    return inspection.preview_sheets(inputs.sheet_rows(spark, folder))


RAW_PREVIEW_SQL = f"""
WITH {sql.HEADERS_CTE}, widths AS (
    SELECT workbook_id, sheet_idx, row_idx, max(col_idx) + 1 AS width
    FROM grid WHERE value IS NOT NULL AND row_idx BETWEEN 1 AND 35 GROUP BY ALL
)
SELECT workbook_id, sheet_idx, sheet_name, row_idx,
       list_transform(cells[:width], lambda cell,
       place: if(kinds[place] = 'error', NULL, {sql.null_if_missing("cell")})) AS cells
FROM sheet_rows JOIN widths USING (workbook_id, sheet_idx, row_idx)
"""


def header_offset_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each value below the header row of a rate or plan sheet with its column name."""
    return inspection.get_named_cells(inputs.sheet_rows(spark, folder))


HEADER_OFFSET_SCAN_SQL = f"""
WITH {sql.HEADERS_CTE} SELECT workbook_id, sheet, row_idx, col_idx, name, value, kind FROM data WHERE sheet IS NOT NULL
"""


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each column of each sheet: name, non-null and distinct counts, and cell types."""
    return inspection.profile_columns(inputs.sheet_rows(spark, folder))


TABLE_PROFILE_SQL = f"""
WITH {sql.HEADERS_CTE}
SELECT *, if(len(kinds) = 1, kinds[1], 'mixed') AS inferred
FROM (SELECT workbook_id, sheet_idx, col_idx, name, count(*) AS filled, count(DISTINCT value) AS distinct_values,
             list_sort(list_distinct(list(kind))) AS kinds
      FROM data GROUP BY ALL)
"""


def header_row_finder(spark: SparkSession, folder: str) -> DataFrame:
    """Locate the actual header row of each rate and plan sheet to detect shifted templates."""
    return inspection.locate_headers(inputs.sheet_rows(spark, folder))


HEADER_ROW_FINDER_SQL = f"""
WITH {sql.HEADERS_CTE}, candidates AS (
    SELECT workbook_id, sheet, row_idx FROM (SELECT *, {sql.folded("cell")} AS name FROM grid) GROUP BY ALL
    HAVING bool_or(name = 'market_region' OR (name = 'market' AND sheet = 'plan')) AND bool_or(name = 'department')
       AND bool_or(name = 'role' OR (name = 'title' AND sheet = 'rate'))
)
SELECT workbook_id, sheet, header_row::BIGINT AS expected_row, min(row_idx) AS found_row,
       min(row_idx) - header_row AS shift
FROM tabs LEFT JOIN candidates USING (workbook_id, sheet) WHERE sheet IS NOT NULL
GROUP BY workbook_id, sheet, header_row
"""


def layout_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the plan templates in use and how often each fails validation."""
    return inspection.summarize_plan_templates(inputs.sheet_rows(spark, folder))


LAYOUT_VARIANTS_SQL = f"""
WITH {sql.VALIDATION_CTE}
SELECT dimensions AS layout, count(*) AS workbooks, count(*) - count(rule) AS valid_workbooks,
       min(len(weeks))::INT AS min_weeks, max(len(weeks))::INT AS max_weeks, min(workbook_id) AS example_id
FROM plan_checks JOIN verdicts USING (workbook_id) GROUP BY dimensions
"""


def unpriced_week_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report hours left unpriced because their column header resembles a week but is not recognized as one."""
    return inspection.find_week_like_columns(inputs.sheet_rows(spark, folder))


UNPRICED_WEEK_COLUMNS_SQL = rf"""
WITH {sql.HEADERS_CTE}, suspects AS (
    SELECT *, CASE WHEN regexp_full_match(name, '\d\d\d\d-\d\d-\d\d') THEN 'date'
                   WHEN regexp_full_match(name, '\d+\.\d+') THEN 'dotted'
                   WHEN regexp_full_match(name, '(week|wk) ?\d+') THEN 'worded' END AS reason
    FROM headers WHERE sheet = 'plan' AND reason IS NOT NULL
), numbers AS (
    SELECT workbook_id, sheet, col_idx, nullif({sql.number("value")}, 0) AS amount FROM data
)
SELECT workbook_id, col_idx, name, reason, count(amount) AS cells, coalesce(sum(amount), 0) AS hours
FROM suspects LEFT JOIN numbers USING (workbook_id, sheet, col_idx) GROUP BY ALL
"""
