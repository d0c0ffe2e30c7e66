"""Queries over raw workbook sheet rows: header normalization, validation and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetmill.functions.cells import folded
from sheetmill.layout import DEFAULT_LAYOUT
from sheetmill.operators import flatten, sheets, validation, workbooks
from sheetmill.plans import inputs, sql
from sheetmill.scratch import new_scratch_path


def _pivot_select_list(*headers: str) -> str:
    """Build a select list that pivots a row's name/value pairs into one column per header."""
    return ", ".join(
        f"max(value) FILTER (name = '{name}') AS {name.replace(' ', '_')}"
        for name in headers
    )


_METADATA = f"""metadata AS (
    SELECT t.workbook_id,
           coalesce({sql.strip_whitespace("max(value) FILTER (row_idx = 1)")}, 'Unknown Client') AS client_name,
           coalesce({sql.strip_whitespace("max(value) FILTER (row_idx = 2)")}, 'Unknown Project') AS project_title
    FROM tabs t LEFT JOIN grid g ON g.workbook_id = t.workbook_id AND g.sheet = 'plan' AND g.col_idx = 1
    WHERE t.sheet = 'plan' GROUP BY t.workbook_id
)"""

_CARD = f"""card AS (
    SELECT workbook_id, row_idx AS rate_row, {_pivot_select_list(*DEFAULT_LAYOUT.rate_columns)}
    FROM data JOIN rate_checks USING (workbook_id) WHERE sheet = 'rate' AND sound AND name IN {sql.RATE_HEADERS}
    GROUP BY workbook_id, row_idx
)"""

_LONG = f"""{_METADATA}, described AS (
    SELECT workbook_id, row_idx, {_pivot_select_list(*DEFAULT_LAYOUT.keys)},
           coalesce(list({{'name': name, 'value': value}} ORDER BY col_idx)
                    FILTER (name NOT IN ('market_region', 'department', 'role', 'client_name', 'project_title')),
                    []) AS attrs
    FROM (SELECT DISTINCT workbook_id, sheet, row_idx FROM hour_cells) JOIN headers USING (workbook_id, sheet)
    LEFT JOIN (SELECT workbook_id, sheet, row_idx, col_idx, value FROM data)
         USING (workbook_id, sheet, row_idx, col_idx)
    WHERE NOT is_week GROUP BY workbook_id, row_idx
), long AS (
    SELECT workbook_id, row_idx, col_idx, {sql.KEYS}, name AS week, hours, client_name, project_title, attrs
    FROM hour_cells JOIN described USING (workbook_id, row_idx) JOIN metadata USING (workbook_id)
    JOIN plan_checks USING (workbook_id) WHERE sound
)"""


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw header and normalized name of every column in the rate and plan sheets."""
    return sheets.get_header_columns(inputs.sheet_rows(spark, folder))


NORMALIZE_HEADERS_SQL = (
    f"WITH {sql.HEADERS_CTE} SELECT workbook_id, sheet, col_idx, raw, name FROM headers"
)


def alias_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return columns that need an alias to resolve to their canonical name and would break if it were removed."""
    headers_df = sheets.get_header_columns(inputs.sheet_rows(spark, folder)).withColumn(
        "alias", folded("raw")
    )
    canonical_names = [
        *DEFAULT_LAYOUT.rate_aliases.values(),
        *DEFAULT_LAYOUT.plan_aliases.values(),
    ]
    aliased_df = headers_df.filter(
        col("name").isin(canonical_names) & (col("alias") != col("name"))
    )
    return aliased_df.select("workbook_id", "sheet", "col_idx", "alias", "name")


ALIAS_COLUMNS_SQL = f"""
WITH {sql.HEADERS_CTE}
SELECT workbook_id, sheet, col_idx, {sql.folded("raw")} AS alias, name FROM headers
WHERE alias = if(sheet = 'rate', 'title', 'market') AND name = if(sheet = 'rate', 'role', 'market_region')
"""


def classify_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each plan's columns as weeks or dimensions."""
    plans_df = sheets.split_periods(
        sheets.build_plan_outlines(inputs.sheet_rows(spark, folder))
    )
    return plans_df.select("workbook_id", "weeks", "dimensions", "week_count")


CLASSIFY_PERIODS_SQL = f"""
WITH {sql.HEADERS_CTE} SELECT workbook_id, weeks, dimensions, len(weeks)::INT AS week_count FROM listed WHERE sheet = 'plan'
"""


def plan_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the client name and project title from the top of each plan sheet."""
    return sheets.build_plan_outlines(inputs.sheet_rows(spark, folder)).select(
        "workbook_id", "client_name", "project_title"
    )


PLAN_METADATA_SQL = f"WITH {sql.HEADERS_CTE}, {_METADATA} SELECT * FROM metadata"


def check_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Report each workbook's missing required sheets and available sheets, as feedback for submitters."""
    return validation.sheet_checks(inputs.sheet_rows(spark, folder))


CHECK_SHEETS_SQL = f"""
WITH {sql.HEADERS_CTE}, checked AS (
    SELECT *, list_filter([{sql.RATE_SHEET}, {sql.PLAN_SHEET}],
           lambda name: NOT list_contains(available, name)) AS missing
    FROM (SELECT workbook_id, list(sheet_name ORDER BY sheet_idx) AS available FROM tabs GROUP BY workbook_id)
)
SELECT workbook_id, len(missing) = 0 AS passed, missing, available FROM checked
"""


def check_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report each sheet's missing, duplicate, reserved and available column names, as feedback for submitters."""
    return validation.column_checks(inputs.sheet_rows(spark, folder))


CHECK_COLUMNS_SQL = f"""
WITH {sql.HEADERS_CTE}, repeats AS (
    SELECT workbook_id, sheet, list(name ORDER BY name) AS repeated
    FROM (SELECT workbook_id, sheet, name FROM headers WHERE sheet = 'plan' OR name IN {sql.RATE_HEADERS}
          GROUP BY ALL HAVING count(*) > 1)
    GROUP BY ALL
), checked AS (
    SELECT workbook_id, sheet, names AS available, coalesce(repeated, []) AS repeated,
           list_filter(if(sheet = 'rate', {sql.RATE_HEADERS}, {sql.KEY_HEADERS}),
                       lambda name: NOT list_contains(names, name)) AS missing,
           list_filter(['_merge', 'hours', 'rate', 'week'],
           lambda name: sheet = 'plan' AND list_contains(names, name)) AS reserved
    FROM listed LEFT JOIN repeats USING (workbook_id, sheet)
)
SELECT workbook_id, sheet, len(missing || repeated || reserved) = 0 AS passed, missing, repeated, reserved, available
FROM checked
"""


def check_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each plan has a week column and list its columns, as feedback for submitters."""
    plans_df = sheets.split_periods(
        sheets.build_plan_outlines(inputs.sheet_rows(spark, folder))
    )
    return plans_df.selectExpr(
        "workbook_id",
        "week_count > 0 AS passed",
        "week_count",
        "plan_names AS available",
    )


CHECK_PERIODS_SQL = f"""
WITH {sql.HEADERS_CTE}
SELECT workbook_id, len(weeks) > 0 AS passed, len(weeks)::INT AS week_count, names AS available FROM listed
WHERE sheet = 'plan'
"""


def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each plan has any hours and which weeks have none, as feedback for submitters."""
    return validation.check_plan_hours(inputs.sheet_rows(spark, folder))


CHECK_NOT_EMPTY_SQL = f"""
WITH {sql.VALIDATION_CTE}, idle AS (
    SELECT workbook_id, list(name ORDER BY col_idx) AS empty_weeks
    FROM headers ANTI JOIN hour_cells USING (workbook_id, col_idx) WHERE sheet = 'plan' AND is_week GROUP BY workbook_id
)
SELECT workbook_id, workbook_id IN (SELECT workbook_id FROM hour_cells) AS passed,
       coalesce(empty_weeks, []) AS empty_weeks
FROM plan_checks LEFT JOIN idle USING (workbook_id)
"""


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workbook's first failed structural check, if any, and write the violations table."""
    validation_result = workbooks.validate_sheets(inputs.sheet_rows(spark, folder))
    validation_result.write_violations(new_scratch_path(spark, "violations"))
    return validation_result.table.selectExpr(
        "workbook_id", "rule IS NULL AS valid", "rule"
    )


VALIDATE_WORKBOOKS_SQL = f"WITH {sql.VALIDATION_CTE} SELECT workbook_id, rule IS NULL AS valid, rule FROM verdicts"


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the six rate card columns from every stored data row of each valid rate sheet, including empty rows."""
    sheet_rows = inputs.sheet_rows(spark, folder)
    return sheets.rate_rows(
        sheet_rows, workbooks.validate_rate_sheets(sheet_rows).accepted
    )


PROJECT_COLUMNS_SQL = f"""
WITH {sql.VALIDATION_CTE}, {_CARD}
SELECT * FROM (SELECT workbook_id, row_idx AS rate_row FROM sheet_rows JOIN rate_checks USING (workbook_id)
               WHERE sound AND sheet_name = {sql.RATE_SHEET} AND row_idx > 4)
LEFT JOIN card USING (workbook_id, rate_row)
"""


def rate_card(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned rate card of each workbook whose rate sheet has all six required columns."""
    return workbooks.extract_rate_cards(inputs.sheet_rows(spark, folder)).rows


RATE_CARD_SQL = f"WITH {sql.VALIDATION_CTE}, {_CARD} SELECT * FROM card"


def plan_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot each valid plan to one row per allocation and week with hours, keeping extra columns in `attrs`."""
    return workbooks.extract_long_plans(inputs.sheet_rows(spark, folder)).rows


PLAN_LONG_SQL = f"WITH {sql.VALIDATION_CTE}, {_LONG} SELECT * FROM long"


def priced_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the priced weekly rows of every valid workbook directly from its raw sheets."""
    return workbooks.price_sheets(inputs.sheet_rows(spark, folder)).rows.drop("attrs")


PRICED_SHEETS_SQL = f"""
WITH {sql.VALIDATION_CTE}, {_CARD}, {_LONG}, priced AS (
    SELECT l.*, c.rate_row, c.level, {sql.number("c.rate")} AS rate, c.cost_rate,
           hours * {sql.number("c.rate")} AS total_fees
    FROM long l LEFT JOIN card c ON {sql.null_safe_equals("l", "c")}
)
SELECT workbook_id, row_idx, col_idx, {sql.PRICED_COLUMNS} FROM priced JOIN verdicts USING (workbook_id)
WHERE rule IS NULL
"""


def suffix_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each valid workbook's output columns, suffixing names that collide between its plan and rate card."""
    validation_result = workbooks.validate_sheets(inputs.sheet_rows(spark, folder))
    return flatten.get_output_columns(validation_result.accepted).select(
        "workbook_id", "position", "column_name", "source"
    )


SUFFIX_COLLISIONS_SQL = f"""
WITH {sql.VALIDATION_CTE}, outputs AS (
    SELECT workbook_id,
           list_transform(dimensions, lambda name: [
               if(name IN ('level', 'cost rate'), name || '_x', name),
               if(name IN ('client_name', 'project_title', 'total_fees'), 'derived', 'plan')])
           || [[name, 'derived'] FOR name IN ['week', 'hours', 'client_name',
           'project_title'] IF NOT list_contains(names, name)]
           || [[if(list_contains(names, name), name || '_y', name), 'card'] FOR name IN ['level', 'rate', 'cost rate']]
           || [[name, 'derived'] FOR name IN ['total_fees'] IF NOT list_contains(names, name)] AS output
    FROM plan_checks JOIN verdicts USING (workbook_id) WHERE rule IS NULL
)
SELECT workbook_id, position::INT AS position, described[1] AS column_name, described[2] AS source
FROM (SELECT workbook_id, generate_subscripts(output, 1) AS position, unnest(output) AS described FROM outputs)
"""
