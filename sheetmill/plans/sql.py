"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from sheetmill.layout import DEFAULT_LAYOUT, MISSING_MARKERS

_MISSING_MARKER_LITERALS = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_ASCII_SPACE = r"[ \t\n\v\f\r]*"
_UNICODE_SPACE = r"[\t-\r\x{85}\p{Z}]+"

KEYS = "market_region, department, role"
RATE_SHEET = f"'{DEFAULT_LAYOUT.rate_sheet}'"
PLAN_SHEET = f"'{DEFAULT_LAYOUT.plan_sheet}'"


def null_if_missing(expr: str) -> str:
    """Return SQL that converts missing-value markers to null."""
    return f"(CASE WHEN {expr} NOT IN ({_MISSING_MARKER_LITERALS}) THEN {expr} END)"


def clean_select_list(*columns: str) -> str:
    """Build a select list that converts missing-value markers to null in each column."""
    return ", ".join(f"{null_if_missing(name)} AS {name}" for name in columns)


def number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null for invalid input."""
    pattern = rf"{_ASCII_SPACE}[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{_ASCII_SPACE}"
    value = f"TRY_CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} + 0.0 END)"


def strip_whitespace(expr: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_UNICODE_SPACE}|{_UNICODE_SPACE}$', '', 'g')"


def folded(expr: str) -> str:
    """Return SQL that trims and lowercases a string."""
    return f"lower({strip_whitespace(expr)})"


def label(expr: str) -> str:
    """Return SQL that trims and lowercases a string, yielding null if the result is empty."""
    return f"nullif({folded(expr)}, '')"


def tokens(expr: str) -> str:
    """Return SQL that splits a string into a list of lowercase alphanumeric tokens."""
    return rf"list_transform(regexp_extract_all({expr}, '[\p{{L}}\p{{N}}]+'), lambda token: lower(token))"


def null_safe_equals(
    left: str, right: str, join_keys: str = f"workbook_id, {KEYS}"
) -> str:
    """Build a null-safe join condition between two tables on the comma-separated `join_keys`."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in join_keys.split(", ")
    )


def quarter(timestamp: str) -> str:
    """Return SQL that formats a timestamp as its year and quarter, e.g. `2024-Q1`."""
    return f"(year({timestamp}) || '-Q' || quarter({timestamp}))"


def rate_card_sql(table: str) -> str:
    """Build a rate card query over raw rate rows, with the parsed value in `rate` and the cell text in `rate_text`."""
    columns = ("market_region", "department", "level", "role", "rate", "cost_rate")
    return f"""
    SELECT * EXCLUDE (rate), rate AS rate_text, {number("rate")} AS rate
    FROM (SELECT * REPLACE ({clean_select_list(*columns)}) FROM {table})
    WHERE coalesce({", ".join(columns)}) IS NOT NULL"""


RATE_CARD_CTE = f"card AS ({rate_card_sql('rate_lines')})"

MASTER_RATES_CTE = f"""master AS (
    SELECT {KEYS}, arg_min(rate, rate_row) AS rate FROM ({rate_card_sql("master_rates")}) WHERE rate IS NOT NULL GROUP BY ALL
)"""

WORKBOOKS_CTE = f"""books AS (
    SELECT *,
           coalesce({strip_whitespace(null_if_missing("client_cell"))}, 'Unknown Client') AS client_name,
           coalesce({strip_whitespace(null_if_missing("title_cell"))}, 'Unknown Project') AS project_title,
           row_number() OVER (PARTITION BY project_id ORDER BY saved_at NULLS FIRST, workbook_id) AS revision,
           count(*) OVER (PARTITION BY project_id) AS revisions
    FROM plan_books
)"""

PLAN_ENTRIES_CTE = f"""lines AS (
    SELECT * REPLACE ({clean_select_list(*DEFAULT_LAYOUT.keys, "category", "team", "specialization", "staff_name")})
    FROM plan_lines
), week_cells AS (
    SELECT * EXCLUDE (weeks, notes), unnest(weeks, recursive := true),
           (generate_subscripts(weeks, 1) - 1)::INT AS week_pos
    FROM lines
), entries AS (
    SELECT * FROM (SELECT *, {number("cell")} AS hours FROM week_cells) WHERE hours <> 0
)"""

PRICED_CTE = f"""{RATE_CARD_CTE}, {PLAN_ENTRIES_CTE}, priced AS (
    SELECT e.* EXCLUDE (cost_rate), c.rate_row, c.level, c.rate_text, c.rate, c.cost_rate,
           e.hours * c.rate AS total_fees
    FROM entries e LEFT JOIN card c ON {null_safe_equals("e", "c")}
)"""

ENRICHED_CTE = f"""{PRICED_CTE}, {WORKBOOKS_CTE}, named AS (
    SELECT p.*, b.project_id, b.received_at, b.revision = b.revisions AS is_current,
           coalesce(b.client_name, 'Unknown Client') AS client_name,
           coalesce(b.project_title, 'Unknown Project') AS project_title
    FROM priced p LEFT JOIN books b USING (workbook_id)
)"""

PRICED_COLUMNS = f"rate_row, {KEYS}, week, hours, client_name, project_title, level, rate, cost_rate, total_fees"

HEADERS_CTE = f"""tabs AS (
    SELECT DISTINCT workbook_id, sheet_idx, sheet_name,
           CASE sheet_name WHEN {RATE_SHEET} THEN 'rate' WHEN {PLAN_SHEET} THEN 'plan' END AS sheet,
           CASE sheet_name WHEN {RATE_SHEET} THEN 4 WHEN {PLAN_SHEET} THEN 29 ELSE 0 END AS header_row
    FROM sheet_rows
), grid AS (
    SELECT *, CASE WHEN kind IS DISTINCT FROM 'error' THEN {null_if_missing("cell")} END AS value
    FROM (SELECT workbook_id, sheet_idx, row_idx, unnest(cells) AS cell, unnest(kinds) AS kind,
                 (generate_subscripts(cells, 1) - 1)::INT AS col_idx
          FROM sheet_rows)
    JOIN tabs USING (workbook_id, sheet_idx)
    WHERE cell <> ''
), typed AS (
    SELECT workbook_id, sheet, col_idx, cell AS raw, kind,
           row_number() OVER (PARTITION BY workbook_id, sheet, cell, kind ORDER BY col_idx) - 1 AS repeats
    FROM (SELECT workbook_id, sheet, unnest(range(max(col_idx) + 1))::INT AS col_idx
          FROM grid WHERE sheet IS NOT NULL GROUP BY workbook_id, sheet)
    LEFT JOIN (SELECT * FROM grid WHERE row_idx = header_row) USING (workbook_id, sheet, col_idx)
), headers AS (
    SELECT workbook_id, sheet, col_idx, raw,
           CASE WHEN sheet = 'rate' AND plain = 'title' THEN 'role'
                WHEN sheet = 'plan' AND plain = 'market' THEN 'market_region' ELSE plain END AS name,
           regexp_full_match(plain, '[0-9]+') AS is_week
    FROM (SELECT *, {folded("distinct_name")} AS plain
          FROM (SELECT *, CASE WHEN raw IS NULL THEN 'unnamed: ' || col_idx WHEN repeats > 0 THEN raw || '.' || repeats
                               WHEN kind = 'date' THEN split_part(raw, ' ', 1) ELSE raw END AS distinct_name
                FROM typed))
), data AS (
    SELECT g.*, h.name, h.is_week
    FROM grid g LEFT JOIN headers h USING (workbook_id, sheet, col_idx)
    WHERE row_idx > header_row AND value IS NOT NULL
), listed AS (
    SELECT workbook_id, sheet,
           coalesce(list(name ORDER BY col_idx) FILTER (name IS NOT NULL), []) AS names,
           coalesce(list(name ORDER BY col_idx) FILTER (is_week), []) AS weeks,
           coalesce(list(name ORDER BY col_idx) FILTER (NOT is_week), []) AS dimensions
    FROM tabs LEFT JOIN headers USING (workbook_id, sheet)
    WHERE sheet IS NOT NULL GROUP BY ALL
)"""

RATE_HEADERS = "['market_region', 'department', 'level', 'role', 'rate', 'cost rate']"
KEY_HEADERS = "['market_region', 'department', 'role']"

VALIDATION_CTE = f"""{HEADERS_CTE}, hour_cells AS (
    SELECT * FROM (SELECT *, {number("value")} AS hours FROM data WHERE sheet = 'plan' AND is_week) WHERE hours <> 0
), rate_checks AS (
    SELECT workbook_id, list_sort(list_filter(names, lambda name: name IN {RATE_HEADERS})) = list_sort({RATE_HEADERS})
           AS sound
    FROM listed WHERE sheet = 'rate'
), plan_checks AS (
    SELECT *, list_has_all(names, {KEY_HEADERS}) AND len(list_distinct(names)) = len(names)
              AND NOT list_has_any(names, ['week', 'hours', '_merge']) AS sound
    FROM listed WHERE sheet = 'plan'
), verdicts AS (
    SELECT workbook_id,
           CASE WHEN r.sound IS NULL THEN 'rate_sheet_missing' WHEN p.sound IS NULL THEN 'plan_sheet_missing'
                WHEN NOT r.sound THEN 'rate_columns' WHEN len(p.weeks) = 0 THEN 'no_weeks'
                WHEN NOT p.sound THEN 'plan_columns'
                WHEN workbook_id NOT IN (SELECT workbook_id FROM hour_cells) THEN 'no_hours'
                WHEN list_contains(p.names, 'rate') THEN 'rate_collision' END AS rule
    FROM (SELECT DISTINCT workbook_id FROM tabs)
    LEFT JOIN rate_checks r USING (workbook_id) LEFT JOIN plan_checks p USING (workbook_id)
)"""

UPLOADS_CTE = """uploads AS (
    SELECT u.*, f.path, octet_length(f.content) AS size_bytes,
           CASE WHEN f.media_type = 'text/plain' THEN try(decode(f.content)) END AS text,
           CASE WHEN p.patient_id IS NULL THEN 'no_patient' WHEN f.file_id IS NULL THEN 'no_file'
                ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT * FROM doc_uploads) u
    LEFT JOIN patients p ON p.patient_id = u.patient_id LEFT JOIN doc_files f ON f.file_id = u.file_id
)"""

CATALOG_CTE = f"""{UPLOADS_CTE}, catalog AS (
    SELECT *, created_at AS updated_at, min(created_at) OVER (PARTITION BY doc_id) AS first_created_at
    FROM uploads WHERE status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY created_at DESC, upload_id DESC) = 1
)"""

POSTINGS_CTE = f"""{CATALOG_CTE}, postings AS (
    SELECT term, patient_id, doc_id, count(*) AS tf
    FROM (SELECT patient_id, doc_id, unnest({tokens("text")}) AS term FROM catalog) GROUP BY ALL
)"""

REQUESTS_CTE = "requests AS (SELECT DISTINCT * FROM api_requests)"
