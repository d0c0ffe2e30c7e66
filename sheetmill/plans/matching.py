"""Diagnostics for the join between plans and their rate cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmill.layout import KEYS
from sheetmill.operators import matching, pricing
from sheetmill.plans import inputs, sql
from sheetmill.sources.tables import read_table

_WORKBOOKS = "workbooks AS (SELECT workbook_id FROM plan_lines UNION SELECT workbook_id FROM rate_lines)"

_KEY_VALUES = f"""{sql.RATE_CARD_CTE}, {sql.PLAN_ENTRIES_CTE}, key_values AS (
    SELECT DISTINCT * FROM (
        SELECT workbook_id, 'plan' AS side, {sql.KEYS} FROM entries UNION SELECT workbook_id, 'rate', {sql.KEYS}
        FROM card
    ) UNPIVOT (value FOR key_name IN ({sql.KEYS}))
)"""


def _read_lines_and_rates(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.lines(spark, folder), pricing.clean_rates(
        read_table(spark, folder, "rate_lines")
    )


def unmatched_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the planned hours with no matching row in the workbook's rate card."""
    lines = inputs.read_clean_lines(spark, folder)
    rate_card = inputs.card(spark, folder)
    unmatched = pricing.unpivot_hours(
        matching.find_unmatched_lines(
            pricing.compact_for_join(lines, rate_card), rate_card
        )
    )
    return unmatched.select(
        "workbook_id", "row_idx", "week_pos", *KEYS, "week", "hours"
    )


UNMATCHED_ROWS_SQL = f"""
WITH {sql.PRICED_CTE} SELECT workbook_id, row_idx, week_pos, {sql.KEYS}, week, hours FROM priced WHERE rate_row IS NULL
"""


def unmatched_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return each workbook's first ten join keys with no matching rate card row."""
    return matching.get_first_unmatched_keys(*inputs.read_lines_and_card(spark, folder))


UNMATCHED_KEYS_SQL = f"""
WITH {sql.PRICED_CTE}, firsts AS (
    SELECT * FROM priced WHERE rate_row IS NULL
    QUALIFY row_number() OVER (PARTITION BY workbook_id, {sql.KEYS} ORDER BY week_pos, row_idx) = 1
)
SELECT workbook_id, row_number() OVER (PARTITION BY workbook_id ORDER BY week_pos, row_idx)::INT AS position,
       {sql.KEYS}, week_pos, row_idx
FROM firsts QUALIFY position <= 10
"""


def match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each workbook's priced rows with and without a matching rate card row."""
    return matching.count_by_match_indicator(*inputs.read_lines_and_card(spark, folder))


MATCH_COUNTS_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT workbook_id, unnest(['both', 'left_only', 'right_only']) AS indicator,
       unnest([count(rate_row), count(*) - count(rate_row), 0]) AS row_count
FROM priced GROUP BY workbook_id
"""


def missing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Count each workbook's priced rows with a missing rate by cause, and sum their hours."""
    return matching.count_missing_rates_by_cause(
        *inputs.read_lines_and_card(spark, folder)
    )


MISSING_RATES_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT workbook_id, count(*) FILTER (rate IS NULL) AS missing_rates, count(*) FILTER (rate_row IS NULL) AS unmatched,
       count(rate_row) FILTER (rate_text IS NULL) AS blank_rate, count(rate_text) FILTER (rate IS NULL) AS bad_rate,
       coalesce(sum(hours) FILTER (rate IS NULL), 0) AS unpriced_hours
FROM priced GROUP BY workbook_id
"""


def key_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct values of each join key in each workbook's plan and rate card."""
    return matching.count_distinct_key_values(*_read_lines_and_rates(spark, folder))


KEY_CARDINALITY_SQL = f"""
WITH {_KEY_VALUES}, {_WORKBOOKS}, lists AS (
    SELECT *, unnest({sql.KEY_HEADERS}) AS key_name
    FROM (SELECT workbook_id, unnest(['plan', 'rate']) AS side FROM workbooks)
)
SELECT workbook_id, side, key_name, count(value) AS distinct_values
FROM lists LEFT JOIN key_values USING (workbook_id, side, key_name) GROUP BY ALL
"""


def key_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten smallest values of each join key per workbook and join side, for comparing spellings."""
    return matching.get_smallest_key_values(*_read_lines_and_rates(spark, folder))


KEY_SAMPLES_SQL = f"""
WITH {_KEY_VALUES}
SELECT workbook_id, side, key_name, row_number() OVER (one_list ORDER BY value)::INT AS position, value,
       count(*) OVER one_list > 10 AS truncated
FROM key_values WINDOW one_list AS (PARTITION BY workbook_id, side, key_name) QUALIFY position <= 10
"""


def row_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input, dropped and output rows at each pricing stage, per workbook."""
    return matching.count_rows_by_stage(*_read_lines_and_rates(spark, folder))


ROW_ACCOUNTING_SQL = f"""
WITH {sql.PRICED_CTE}, stages AS (
    SELECT workbook_id, 'rate' AS stage FROM rate_lines UNION ALL SELECT workbook_id, 'card' FROM card
    UNION ALL SELECT workbook_id, 'line' FROM lines UNION ALL SELECT workbook_id, 'cell' FROM week_cells
    UNION ALL SELECT workbook_id, 'entry' FROM entries UNION ALL SELECT workbook_id, 'priced' FROM priced
), counts AS (
    SELECT workbook_id, count(*) FILTER (stage = 'rate') AS rate_rows, count(*) FILTER (stage = 'card') AS rate_kept,
           count(*) FILTER (stage = 'line') AS plan_rows, count(*) FILTER (stage = 'cell') AS week_cells,
           count(*) FILTER (stage = 'entry') AS cells_kept, count(*) FILTER (stage = 'priced') AS priced_rows
    FROM stages GROUP BY workbook_id
)
SELECT workbook_id, rate_rows, rate_rows - rate_kept AS rate_dropped, rate_kept, plan_rows, week_cells,
       week_cells - cells_kept AS cells_dropped, cells_kept, priced_rows, priced_rows - cells_kept AS extra_rows
FROM counts
"""


def head_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first rows of each workbook's rate card, unpivoted plan and priced result."""
    return matching.preview_stages(*inputs.read_lines_and_card(spark, folder))


HEAD_SAMPLE_SQL = f"""
WITH {sql.PRICED_CTE}, stages AS (
    SELECT 'priced' AS stage, workbook_id, week_pos, row_idx, rate_row, {sql.KEYS}, week, hours, rate, total_fees
    FROM priced
    UNION ALL BY NAME SELECT 'plan_long' AS stage, workbook_id, week_pos, row_idx, {sql.KEYS}, week, hours FROM entries
    UNION ALL BY NAME SELECT 'rate_card' AS stage, workbook_id, rate_row, {sql.KEYS}, rate FROM card
)
SELECT workbook_id, stage,
       row_number() OVER (PARTITION BY workbook_id, stage ORDER BY week_pos, row_idx, rate_row)::INT AS position,
       row_idx, rate_row, {sql.KEYS}, week, hours, rate, total_fees
FROM stages QUALIFY position <= if(stage = 'priced', 10, 5)
"""
