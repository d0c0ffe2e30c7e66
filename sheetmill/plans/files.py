"""Queries for scanning, validating, loading and exporting .xlsx workbook files."""

from __future__ import annotations

import logging
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetmill.errors import EmptyLoadError
from sheetmill.jobs.workbook_ledger import WorkbookLedger
from sheetmill.jobs.workbook_load import (
    LoadOptions,
    audit_workbooks,
    backfill_flat,
    load_deliveries,
    load_workbooks,
)
from sheetmill.operators import flatten, workbooks
from sheetmill.scratch import new_scratch_path
from sheetmill.sinks.append import Target
from sheetmill.sinks.csv import export_csv, read_export
from sheetmill.sources.tables import read_table
from sheetmill.sources.workbooks import scan_workbooks, explode_cells

log = logging.getLogger(__name__)


class _LoadInterrupted(Exception):
    """Raised to simulate a failure partway through a load."""


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbook_files")


def workbook_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per cell across all sheets and files. An unreadable file yields one row with its `error`."""
    return explode_cells(
        scan_workbooks(_files(spark, folder).select("workbook_id", "content"))
    )


def check_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each expected file exists and opens as a workbook, without validating its contents."""
    sheets = scan_workbooks(
        _files(spark, folder).select("workbook_id", "path", "content"), sheets=()
    )
    return sheets.filter("nvl(sheet_idx, 1) = 1").selectExpr(
        "workbook_id", "path", "error IS NULL AS passed", "error"
    )


def workbook_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the dimensions of each sheet's first 35 rows, and write those cells to a separate preview output."""
    return audit_workbooks(
        _files(spark, folder).select("workbook_id", "content"),
        new_scratch_path(spark, "previews"),
    )


def workbook_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Check that each file exists, is readable and is a valid planning workbook, and quarantine the failures."""
    results = workbooks.validate_files(_files(spark, folder))
    results.write_violations(new_scratch_path(spark, "quarantine"))
    return results.table.selectExpr(
        "workbook_id", "path", "rule IS NOT NULL AS rejected", "rule", "detail"
    )


def etl_run(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all files, quarantine invalid ones, append the valid files' priced rows to a table and read it back."""
    files = _files(spark, folder)
    target = Target(spark, new_scratch_path(spark, "priced"))
    try:
        load_workbooks(
            files,
            target,
            LoadOptions(quarantine_path=new_scratch_path(spark, "quarantine")),
        )
    except EmptyLoadError as exc:
        log.warning("%s", exc)
        return workbooks.price_files(files.limit(0)).rows.drop("attrs")
    return target.read().drop("attrs")


def load_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Load all files and report the sheet errors, column errors and unmatched keys that each sender needs to fix."""
    target = Target(spark, new_scratch_path(spark, "priced"))
    report_path = new_scratch_path(spark, "diagnostics")
    try:
        load_workbooks(
            _files(spark, folder), target, LoadOptions(diagnostics_path=report_path)
        )
    except EmptyLoadError as exc:
        log.warning("%s", exc)
    return spark.read.parquet(report_path).drop("detail")


def etl_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load without a target, and report for each file what would have been loaded."""
    return load_workbooks(
        _files(spark, folder), None, LoadOptions(dry_run=True)
    ).file_report()


def etl_strict_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Load each delivery as an all-or-nothing batch, and report its status and row count in the target table."""
    files = _files(spark, folder)
    target = Target(spark, new_scratch_path(spark, "priced"))
    deliveries = load_deliveries(files, target)
    file_counts = (
        (target.read() if target.exists() else files.limit(0))
        .groupBy("workbook_id")
        .count()
    )
    delivery_counts = (
        file_counts.join(files, "workbook_id")
        .groupBy("delivery_id")
        .agg(F.sum("count").alias("rows_loaded"))
    )
    return deliveries.join(delivery_counts, "delivery_id", "left").fillna(
        0, ["rows_loaded"]
    )


def etl_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Exercise failure recovery: interrupt the quarterly load after it writes rows, resume it, then rerun it.

    Returns each file's state and its totals in the table, which match those of a single uninterrupted run.
    """
    files = _files(spark, folder)
    ledger_path = new_scratch_path(spark, "ledger")

    def interrupt_after_write(period: str, written_rows: DataFrame) -> None:
        if not written_rows.isEmpty():
            raise _LoadInterrupted(period)

    with suppress(_LoadInterrupted):
        WorkbookLedger(spark, ledger_path).catch_up(
            files, inspect=interrupt_after_write
        )
    WorkbookLedger(spark, ledger_path).catch_up(files)
    ledger = WorkbookLedger(spark, ledger_path)
    ledger.catch_up(files)
    state_expr = "IF(rule IS NULL, 'loaded', 'rejected') AS state"
    return ledger.summary().selectExpr(
        "workbook_id", state_expr, "table_rows", "total_hours", "total_fees"
    )


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the priced rows of all valid files to CSV and read them back."""
    rows = workbooks.price_files(_files(spark, folder)).rows.drop("attrs")
    path = new_scratch_path(spark, "export")
    export_csv(rows, path)
    return read_export(spark, path, rows.schema)


def schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Load files into one table in quarterly batches, evolving its schema as templates introduce new columns.

    Returns each column with the quarter in which it first appeared and its non-null row count.
    """
    target = Target(spark, new_scratch_path(spark, "flat"))
    first_seen = backfill_flat(_files(spark, folder), target)
    return first_seen.join(
        flatten.profile_completeness(target.read() if target.exists() else first_seen),
        "column_name",
    )
