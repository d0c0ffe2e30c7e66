"""Data quality audits for rate cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmill.operators import rate_audits
from sheetmill.plans import inputs, sql
from sheetmill.sources.tables import read_table


def duplicate_rate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate join keys within a rate card, which would cause hours to be billed more than once."""
    return rate_audits.repeated_keys(inputs.card(spark, folder))


DUPLICATE_RATE_KEYS_SQL = f"""
WITH {sql.RATE_CARD_CTE}
SELECT workbook_id, {sql.KEYS}, count(*) AS card_rows, min(rate_row) AS first_row,
       list_sort(list_distinct(list(level))) AS levels, min(rate) AS min_rate, max(rate) AS max_rate
FROM card GROUP BY ALL HAVING count(*) > 1
"""


def fanout_overbilling(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much join fan-out from duplicate rate card keys inflates each workbook's hours and fees."""
    return rate_audits.overbilling(*inputs.read_lines_and_card(spark, folder))


FANOUT_OVERBILLING_SQL = f"""
WITH {sql.PRICED_CTE}, per_entry AS (
    SELECT workbook_id, row_idx, week_pos, hours, count(*) AS matches, sum(total_fees) AS fees,
           min(rate) AS lowest, max(rate) AS highest
    FROM priced GROUP BY ALL
)
SELECT workbook_id, count(*) FILTER (matches > 1) AS repeated_entries, sum(hours) AS planned_hours,
       sum(hours * matches) AS billed_hours, coalesce(sum(fees), 0) AS billed_fees,
       coalesce(sum(hours * lowest), 0) AS fees_at_lowest, coalesce(sum(hours * highest), 0) AS fees_at_highest
FROM per_entry GROUP BY workbook_id
"""


def null_key_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Report fees that arise only from null-safe matches on missing join keys, such as market `NA` parsed as null."""
    return rate_audits.matches_on_missing_keys(
        inputs.read_raw_lines(spark, folder), read_table(spark, folder, "rate_lines")
    )


NULL_KEY_MATCHES_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT p.workbook_id, p.row_idx, p.rate_row,
       (3 - list_count([p.market_region, p.department, p.role]))::INT AS null_keys,
       {sql.null_safe_equals("l", "r", sql.KEYS)} AS same_text, sum(p.hours) AS hours, sum(p.total_fees) AS total_fees
FROM priced p
JOIN plan_lines l ON l.workbook_id = p.workbook_id AND l.row_idx = p.row_idx
JOIN rate_lines r ON r.workbook_id = p.workbook_id AND r.rate_row = p.rate_row
WHERE p.market_region IS NULL OR p.department IS NULL OR p.role IS NULL
GROUP BY ALL
"""


def unused_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Find rate card rows with no matching planned hours."""
    return rate_audits.unused_card_rows(*inputs.read_lines_and_card(spark, folder))


UNUSED_RATES_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT workbook_id, rate_row, {sql.KEYS}, level, rate FROM card ANTI JOIN priced USING (workbook_id, rate_row)
"""


def near_miss_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest rate card row for each unmatched join key using fuzzy matching."""
    return rate_audits.suggest_card_rows(*inputs.read_lines_and_card(spark, folder))


# DuckDB's Levenshtein distance counts bytes, so first map each character in a string pair to a single byte.
NEAR_MISS_KEYS_SQL = f"""
WITH {sql.PRICED_CTE}, unmatched AS (
    SELECT workbook_id, {sql.KEYS}, sum(hours) AS hours FROM priced WHERE rate_row IS NULL GROUP BY ALL
), pairs AS (
    SELECT u.*, c.rate_row, c.role AS suggested_role, {sql.folded("u.role")} AS typed, {sql.folded("c.role")} AS meant,
           array_to_string(list_distinct(regexp_extract_all(typed || meant, '(?s).')), '') AS letters,
           array_to_string(list_transform(range(1, length(letters) + 1), lambda code: chr(code::INT)), '') AS bytes
    FROM unmatched u JOIN card c ON c.workbook_id = u.workbook_id
     AND {sql.folded("c.market_region")} IS NOT DISTINCT FROM {sql.folded("u.market_region")}
     AND {sql.folded("c.department")} IS NOT DISTINCT FROM {sql.folded("u.department")}
), best AS (
    SELECT *, if(typed = meant, 0, levenshtein(translate(typed, letters, bytes), translate(meant, letters, bytes)))::INT
           AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY workbook_id, {sql.KEYS} ORDER BY distance, rate_row) = 1
)
SELECT u.*, b.rate_row, b.suggested_role, b.distance FROM unmatched u LEFT JOIN best b ON {sql.null_safe_equals("u", "b")}
"""


def rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find rates above twice or below half the median for the same key and level across all rate cards."""
    return rate_audits.outlying_rates(inputs.card(spark, folder))


RATE_OUTLIERS_SQL = f"""
WITH {sql.RATE_CARD_CTE}
SELECT workbook_id, rate_row, {sql.KEYS}, level, rate, median(rate) OVER peer AS median_rate,
       count(*) OVER peer AS peers
FROM card WHERE rate IS NOT NULL WINDOW peer AS (PARTITION BY {sql.KEYS}, level)
QUALIFY peers >= 5 AND (rate > 2 * median_rate OR rate < median_rate / 2)
"""


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each key's rate range and approximate 10th, 50th and 90th percentiles across all rate cards."""
    return rate_audits.rate_benchmarks(inputs.card(spark, folder))


def master_reprice(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each plan's fees under its own rate card with its fees under the master rate card."""
    return rate_audits.reprice(
        *inputs.read_lines_and_card(spark, folder),
        inputs.card(spark, folder, "master_rates"),
    )


MASTER_REPRICE_SQL = f"""
WITH {sql.RATE_CARD_CTE}, {sql.PLAN_ENTRIES_CTE}, {sql.MASTER_RATES_CTE}, own AS (
    SELECT workbook_id, {sql.KEYS}, arg_min(rate, rate_row) AS rate FROM card WHERE rate IS NOT NULL GROUP BY ALL
)
SELECT e.workbook_id, sum(hours) AS hours,
       coalesce(sum(hours) FILTER (o.rate IS NOT NULL AND m.rate IS NOT NULL), 0) AS comparable_hours,
       coalesce(sum(hours * o.rate) FILTER (m.rate IS NOT NULL), 0) AS own_fees,
       coalesce(sum(hours * m.rate) FILTER (o.rate IS NOT NULL), 0) AS master_fees,
       coalesce(sum(hours) FILTER (o.rate < m.rate), 0) AS hours_below_master
FROM entries e LEFT JOIN own o ON {sql.null_safe_equals("e", "o")} LEFT JOIN master m ON {sql.null_safe_equals("e", "m", sql.KEYS)}
GROUP BY e.workbook_id
"""
