"""Compare queries over .xlsx files with reference SQL over the same files, parsed by a naive reference reader."""

from __future__ import annotations

from contextlib import suppress
from functools import partial
from zipfile import BadZipFile

import pytest

from sheetmill.plans import get_named_queries, sheets, sql
from tests.support.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.support.odd_tables import BAD_FILES, WORKBOOKS, make_arrow_table
from tests.support.workbooks import (
    GOLDEN_COLUMNS,
    GOLDEN_ROWS,
    read_reference_sheet_rows,
)

QUERIES = get_named_queries()

METRICS_SQL = """
    count(hours) AS table_rows, coalesce(sum(hours), 0) AS total_hours, coalesce(sum(total_fees), 0) AS total_fees"""

# For each workbook and output column, `cells` has one row per priced row with a non-null value in that column,
# or a single row with a null `name` if there are none.
FILLED_CELLS = f"""
columns AS ({sheets.SUFFIX_COLLISIONS_SQL}), long AS ({sheets.PLAN_LONG_SQL}), filled AS (
    SELECT workbook_id, name, 'plan' AS side
    FROM (SELECT workbook_id, unnest(attrs, recursive := true)
    FROM priced JOIN long USING (workbook_id, row_idx, col_idx))
    WHERE value IS NOT NULL
    UNION ALL
    SELECT workbook_id, replace(name, 'cost_rate', 'cost rate'), 'other'
    FROM (UNPIVOT (SELECT workbook_id, COLUMNS(* EXCLUDE (workbook_id))::VARCHAR FROM priced)
         ON COLUMNS(* EXCLUDE (workbook_id)))
), cells AS (
    SELECT c.workbook_id, column_name, f.name FROM columns c
    LEFT JOIN filled f ON f.workbook_id = c.workbook_id AND f.name = regexp_replace(column_name, '_[xy]$', '')
     AND f.side = if(source = 'plan' AND column_name NOT IN {sql.KEY_HEADERS}, 'plan', 'other')
)"""

EXPECTED = {
    "workbook_scan": f"""
        WITH {sql.HEADERS_CTE}
        SELECT workbook_id, t.sheet_idx, t.sheet_name, row_idx, col_idx, kind, cell AS value, error
        FROM outcomes LEFT JOIN tabs t USING (workbook_id) LEFT JOIN grid USING (workbook_id, sheet_idx)""",
    "check_inputs": "SELECT workbook_id, path, error IS NULL AS passed, error FROM outcomes",
    "workbook_audit": f"""
        WITH {sql.HEADERS_CTE}, sized AS (
            SELECT workbook_id, sheet_idx, t.sheet_name, coalesce(max(row_idx), 0)::INT AS preview_rows,
                   coalesce(max(col_idx) + 1, 0) AS preview_cols, count(cell) AS preview_cells
            FROM tabs t LEFT JOIN (FROM grid WHERE row_idx <= 35) USING (workbook_id, sheet_idx) GROUP BY ALL)
        SELECT workbook_id, sheet_idx, sheet_name, count(sheet_idx) OVER (PARTITION BY workbook_id)::INT AS sheet_count,
               preview_rows, preview_cols, preview_cells
        FROM outcomes LEFT JOIN sized USING (workbook_id)""",
    "etl_run": "FROM priced",
    "load_diagnostics": f"""
        WITH sheet_checks AS ({sheets.CHECK_SHEETS_SQL}), column_checks AS ({sheets.CHECK_COLUMNS_SQL}), firsts AS (
            SELECT workbook_id, struct_pack({sql.KEYS}) AS triple, min((col_idx, row_idx)) AS place
            FROM priced WHERE rate_row IS NULL GROUP BY ALL
        ), loaded AS (
            SELECT workbook_id, count(*) AS rows_loaded, count(*) - count(rate_row) AS unmatched_rows
            FROM priced GROUP BY ALL
        ), listed AS (SELECT workbook_id, list(triple ORDER BY place)[:10] AS triples FROM firsts GROUP BY ALL)
        SELECT o.workbook_id, rule, s.available AS available_sheets, c.missing AS missing_columns,
               c.available AS available_columns, rows_loaded, unmatched_rows,
               if(rule IS NULL, coalesce(triples, []), NULL) AS unmatched_keys
        FROM outcomes o LEFT JOIN sheet_checks s USING (workbook_id) LEFT JOIN loaded USING (workbook_id)
        LEFT JOIN listed USING (workbook_id)
        LEFT JOIN column_checks c ON c.workbook_id = o.workbook_id
         AND c.sheet = CASE WHEN rule = 'rate_columns' THEN 'rate' WHEN rule IN ('no_weeks', 'plan_columns') THEN 'plan'
                       END""",
    "csv_export": """
        SELECT * REPLACE (nullif(client_name, '') AS client_name, nullif(project_title, '') AS project_title)
        FROM priced""",
    "etl_dry_run": """
        SELECT workbook_id, (rule IS NOT NULL)::INT AS exit_code, figures.* EXCLUDE (workbook_id)
        FROM outcomes LEFT JOIN (
            SELECT workbook_id, count(*) AS row_count, sum(hours) AS total_hours,
                   coalesce(sum(total_fees), 0) AS total_fees,
                   count(*) - count(rate) AS missing_rates
            FROM priced GROUP BY ALL) figures USING (workbook_id)""",
    "etl_strict_batches": """
        SELECT delivery_id, count(*) AS files, count(rule) AS rejected,
               min(workbook_id) FILTER (rule IS NOT NULL) AS first_rejected,
               arg_min(rule, workbook_id) FILTER (rule IS NOT NULL) AS rule,
               if(count(rule) = 0, sum(loaded), 0)::BIGINT AS rows_loaded
        FROM outcomes LEFT JOIN (SELECT workbook_id, count(*) AS loaded FROM priced GROUP BY ALL) USING (workbook_id)
        GROUP BY delivery_id""",
    "etl_resume": f"""
        SELECT workbook_id, if(rule IS NULL, 'loaded', 'rejected') AS state, {METRICS_SQL}
        FROM outcomes LEFT JOIN priced USING (workbook_id) GROUP BY ALL""",
    "stream_workbook_load": f"""
        SELECT workbook_id, rule, {METRICS_SQL} FROM outcomes LEFT JOIN priced USING (workbook_id) GROUP BY ALL""",
    "schema_evolution": f"""
        WITH {FILLED_CELLS}
        SELECT column_name, min({sql.quarter("received_at")}) AS first_load, count(name) AS filled_rows,
               (SELECT count(*) FROM priced) - count(name) AS null_rows
        FROM cells JOIN outcomes USING (workbook_id) GROUP BY ALL""",
}


def build_reference_database(folder: str):
    """Load the folder's tables in DuckDB, rebuild `sheet_rows` from the workbooks, and add `outcomes` and `priced`."""
    connection, rows = connect_duckdb(folder), []
    for workbook_id, content in connection.sql(
        "SELECT workbook_id, content FROM workbook_files"
    ).fetchall():
        with suppress(BadZipFile, KeyError):
            rows += read_reference_sheet_rows(workbook_id, content or b"")
    connection.sql("DROP VIEW sheet_rows")
    connection.register("sheet_rows", make_arrow_table("sheet_rows", rows))
    connection.sql(f"CREATE TABLE priced AS {sheets.PRICED_SHEETS_SQL}")
    connection.sql(
        f"""
        CREATE TABLE outcomes AS
        SELECT f.* EXCLUDE (content), CASE WHEN content IS NULL THEN 'file_missing'
               WHEN valid IS NULL THEN 'file_unreadable' END AS error,
               coalesce(error, rule) AS rule
        FROM workbook_files f LEFT JOIN ({sheets.VALIDATE_WORKBOOKS_SQL}) USING (workbook_id)"""
    )
    return connection


def check(spark, folder: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, folder), EXPECTED[name], build_reference_database(folder)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_matches_sql_on_edge_case_files(spark, odd_folder, side_by_side, request, name):
    side_by_side(request, partial(check, spark, odd_folder))


@pytest.mark.parametrize("name", EXPECTED)
def test_matches_sql_with_large_input_settings(
    spark, odd_folder, large_input, side_by_side, request, name
):
    side_by_side(request, partial(check, spark, odd_folder))


@pytest.mark.parametrize(
    "name",
    ["workbook_scan", "etl_run", "csv_export", "schema_evolution", "load_diagnostics"],
)
def test_matches_sql_on_sample_files(spark, medium_folder, side_by_side, request, name):
    side_by_side(request, partial(check, spark, medium_folder))


def test_quarantine_reports_first_failed_rule_and_detail_per_file(spark, odd_folder):
    validation_results = sorted(
        QUERIES["workbook_quarantine"](spark, odd_folder).collect()
    )
    assert [row.rule for row in validation_results] == [
        rule for rule, _ in WORKBOOKS + BAD_FILES
    ]
    assert all(
        row.rejected == (row.rule is not None) == bool(row.detail)
        for row in validation_results
    )
    assert any(
        'missing columns: ["market_region"]' in (row.detail or "")
        for row in validation_results
    )


def test_golden_workbook(spark, odd_folder):
    priced_df = QUERIES["etl_run"](spark, odd_folder).filter("workbook_id = 0")
    assert_rows_equal(priced_df.select(*GOLDEN_COLUMNS), GOLDEN_ROWS)
    assert_rows_equal(
        priced_df.select("client_name", "project_title").distinct(),
        [("Acme", "Unknown Project")],
    )
