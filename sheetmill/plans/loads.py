"""Loading and maintenance of priced plan tables: append, rollback, upsert and backfill."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sheetmill.errors import EmptyLoadError
from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.jobs.batches import by_quarter
from sheetmill.jobs.plan_loads import append_loads, load_plans, quarterly_loads
from sheetmill.jobs.plan_tables import CurrentPlans, RepairablePlans
from sheetmill.plans import inputs, sql
from sheetmill.plans.pricing import priced_plan
from sheetmill.scratch import new_scratch_path
from sheetmill.sinks.append import Target
from sheetmill.sources.tables import read_table

log = logging.getLogger(__name__)


def table_append(spark: SparkSession, folder: str) -> DataFrame:
    """Demonstrate append semantics: load all plans twice, attempt an empty load, then aggregate by workbook."""
    target = Target(spark, new_scratch_path(spark, "priced"))
    lines = inputs.read_clean_lines(spark, folder)
    rate_card = inputs.card(spark, folder)
    for batch in (lines, lines, lines.limit(0)):
        try:
            load_plans(batch, rate_card, inputs.metadata(spark, folder), target)
        except EmptyLoadError as exc:
            log.info("%s", exc)
    priced = target.read() if target.exists() else priced_plan(spark, folder)
    # Pack each line's week positions into 64-bit bitmaps to avoid shuffling one row per week.
    week_blocks = priced.groupBy(
        "workbook_id", "row_idx", "rate_row", expr("week_pos DIV 64")
    ).agg(
        expr("count(*) AS copies"),
        expr("bit_count(bit_or(shiftleft(1L, week_pos % 64))) AS weeks"),
        *sums_or_zero("hours", "total_fees"),
    )
    return week_blocks.groupBy("workbook_id").agg(
        *sums_or_zero(table_rows="copies", distinct_rows="nvl2(row_idx, weeks, 0)"),
        *sums_or_zero(total_hours="hours", total_fees="total_fees"),
    )


TABLE_APPEND_SQL = f"""
WITH {sql.PRICED_CTE}
SELECT workbook_id, 2 * count(*) AS table_rows, count(*) AS distinct_rows, 2 * sum(hours) AS total_hours,
       2 * coalesce(sum(total_fees), 0) AS total_fees
FROM priced GROUP BY workbook_id
"""


def load_receipt(spark: SparkSession, folder: str) -> DataFrame:
    """Load all plans by quarter and report the rows written and the resulting table row count for each load."""
    loads = quarterly_loads(
        *inputs.read_lines_and_card(spark, folder), inputs.metadata(spark, folder)
    )
    return append_loads(loads, Target(spark, new_scratch_path(spark, "priced"))).drop(
        "job_id"
    )


LOAD_RECEIPT_SQL = f"""
WITH {sql.ENRICHED_CTE}, loads AS (
    SELECT coalesce({sql.quarter("received_at")}, 'unknown') AS period, count(*) AS rows_written FROM named GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY period)::INT AS load_no, period, rows_written,
       sum(rows_written) OVER (ORDER BY period)::BIGINT AS table_rows
FROM loads
"""


def load_rollback(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate recovery: load by quarter, duplicating the first load, then roll back the duplicate twice (idempotent).

    Returns each run with its `withdrawn` flag from the load history and its remaining row count and fees.
    """
    target = Target(spark, new_scratch_path(spark, "priced"), job_column="job_id")
    loads = list(
        quarterly_loads(
            *inputs.read_lines_and_card(spark, folder), inputs.metadata(spark, folder)
        )
    )
    receipts = append_loads(loads[:1] + loads, target)
    if not loads:
        default_exprs = "false AS withdrawn", "0L AS rows_left", "0D AS fees_left"
        return receipts.selectExpr("load_no", "period", "rows_written", *default_exprs)
    duplicate_job_id = receipts.filter("load_no = 2").first().job_id
    for _ in range(2):
        target.withdraw(duplicate_job_id)
    totals = (
        target.read()
        .groupBy("job_id")
        .agg(expr("count(*) AS rows_left"), *sums_or_zero(fees_left="total_fees"))
    )
    runs = (
        receipts.select("job_id", "load_no", "period")
        .join(target.history(), "job_id")
        .join(totals, "job_id", "left")
    )
    return runs.fillna(0).select(
        "load_no", "period", "rows_written", "withdrawn", "rows_left", "fees_left"
    )


LOAD_ROLLBACK_SQL = f"""
WITH {sql.ENRICHED_CTE}, loads AS (
    SELECT coalesce({sql.quarter("received_at")}, 'unknown') AS period, count(*) AS rows_written, false AS withdrawn,
           count(*) AS rows_left, coalesce(sum(total_fees), 0) AS fees_left
    FROM named GROUP BY period
)
SELECT row_number() OVER (ORDER BY period, withdrawn)::INT AS load_no, *
FROM (FROM loads UNION ALL (SELECT period, rows_written, true, 0, 0 FROM loads ORDER BY period LIMIT 1))
"""


def revision_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert workbooks by quarter, replay the last batch, and return each project's current priced plan."""
    table = CurrentPlans(spark, new_scratch_path(spark, "current-plans"))
    lines = inputs.read_clean_lines(spark, folder)
    rate_card = inputs.card(spark, folder)
    batches = [
        workbooks
        for _, workbooks in by_quarter(read_table(spark, folder, "plan_books"))
    ]
    for workbooks in batches + batches[-1:]:
        table.merge(workbooks, lines, rate_card)
    return table.rows()


REVISION_UPSERT_SQL = f"""
WITH {sql.ENRICHED_CTE} SELECT project_id, workbook_id, row_idx, week_pos, {sql.PRICED_COLUMNS} FROM named WHERE is_current
"""


def missing_rate_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Write all priced rows, backfill missing rates from the master rate card, and return the updated table."""
    table = RepairablePlans(spark, new_scratch_path(spark, "repairable-plans"))
    table.append(priced_plan(spark, folder))
    table.backfill(inputs.card(spark, folder, "master_rates"))
    return table.rows().select(
        "workbook_id",
        "row_idx",
        "week_pos",
        "rate_row",
        "week",
        "hours",
        "rate",
        "total_fees",
        "rate_source",
    )


MISSING_RATE_BACKFILL_SQL = f"""
WITH {sql.PRICED_CTE}, {sql.MASTER_RATES_CTE}
SELECT workbook_id, row_idx, week_pos, rate_row, week, hours, coalesce(p.rate, m.rate) AS rate,
       hours * coalesce(p.rate, m.rate) AS total_fees,
       CASE WHEN p.rate IS NOT NULL THEN 'card' WHEN m.rate IS NOT NULL THEN 'master' ELSE 'none' END AS rate_source
FROM priced p LEFT JOIN master m ON {sql.null_safe_equals("p", "m", sql.KEYS)}
"""
