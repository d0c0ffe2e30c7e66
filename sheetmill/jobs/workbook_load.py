"""The workbook job: validate .xlsx files, price them and append the result to a table."""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from sheetmill.errors import InvalidWorkbookError, SheetmillError
from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.jobs.batches import quarter_label, staged_by_period
from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.operators import diagnostics, flatten, inspection, workbooks
from sheetmill.operators.flatten import SparseRows
from sheetmill.operators.joins import join_on
from sheetmill.operators.reconciliation import reconcile
from sheetmill.operators.workbooks import ValidationResults
from sheetmill.scratch import materialize
from sheetmill.sinks.append import Target
from sheetmill.sinks.csv import check_export_path, export_csv
from sheetmill.sinks.history import Receipt
from sheetmill.sources.workbooks import list_workbooks, scan_workbooks, explode_cells

log = logging.getLogger(__name__)

MAX_VIOLATIONS_IN_ERROR = 5


@dataclass(frozen=True)
class LoadOptions:
    """Options for a workbook load.

    dry_run: validate and price as usual, but do not write to the target.
    csv_path: also export the rows as CSV, once the load has succeeded.
    quarantine_path: append the rejected files, with path and reason, to this Parquet folder.
    diagnostics_path: append `build_file_diagnostics` output to this Parquet folder, even if bad files fail the load.
    reports_path: append the plan-to-rate-card match reports to subfolders of this folder.
    fail_on_invalid: raise before loading anything if a workbook is rejected, instead of skipping it.
    flat: store each extra plan column as a table column instead of in the `attrs` array.
    reuse_rows: materialize the matched lines, so that reading the result's rows does not recompute the joins.
    """

    layout: Layout = DEFAULT_LAYOUT
    dry_run: bool = False
    csv_path: str | None = None
    quarantine_path: str | None = None
    diagnostics_path: str | None = None
    reports_path: str | None = None
    fail_on_invalid: bool = False
    flat: bool = False
    reuse_rows: bool = False


@dataclass(frozen=True)
class LoadResult:
    """A load's output `rows`, validation results (`verdicts`) and write metadata. A dry run has no `receipt`.

    `unmatched_rows` counts the rows with no rate card match, and `unmatched_keys` lists their most frequent join keys.
    """

    table: SparseRows
    rated: DataFrame
    layout: Layout
    verdicts: ValidationResults
    receipt: Receipt | None
    csv_folder: str | None
    unmatched_rows: int
    unmatched_keys: list[list[str | None]]

    @property
    def rows(self) -> DataFrame:
        """The priced rows with all their columns."""
        return self.table.widened()

    def unmatched_report(self) -> DataFrame:
        """Return each workbook that has `unmatched_rows`, with its first ten `unmatched_keys` in week order."""
        report_df = diagnostics.build_file_diagnostics(
            self.verdicts.table, self.rated, self.layout
        )
        return report_df.filter("unmatched_rows > 0").select(
            "workbook_id", "unmatched_rows", "unmatched_keys"
        )

    def file_report(self) -> DataFrame:
        """Return one row per file: `exit_code` 0 with its metrics, or 1 with null metrics if it was rejected."""
        metrics_df = (
            flatten.normalize_lineage_names(self.table.filled)
            .groupBy("workbook_id")
            .agg(
                expr("count(*) AS row_count"),
                *sums_or_zero(total_hours="hours", total_fees="total_fees"),
                expr("count_if(rate IS NULL) AS missing_rates"),
            )
        )
        exit_codes_df = self.verdicts.table.selectExpr(
            "workbook_id", "int(rule IS NOT NULL) AS exit_code"
        )
        return exit_codes_df.join(metrics_df, "workbook_id", "left")


def load_workbooks(
    files_df: DataFrame, target: Target | None, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Validate all files, then append the priced rows of the valid ones to `target`.

    See `scan_workbooks` for the schema of `files_df`. Raises `EmptyLoadError` if no workbook is left to load.
    The append is not idempotent, so a rerun duplicates the rows; use `WorkbookLedger` for exactly-once loading.
    """
    if target is None and not options.dry_run:
        raise SheetmillError("Only a dry run can do without a target")
    if options.csv_path:
        check_export_path(files_df.sparkSession, options.csv_path)
    layout = options.layout
    sheet_rows = workbooks.read_sheets(files_df, layout)
    validation = workbooks.validate_sheets(sheet_rows, layout)
    rated_df = workbooks.rated_lines(sheet_rows, validation.accepted, layout)
    if options.quarantine_path:
        validation.write_violations(options.quarantine_path)
    if validation.rejected_count and options.fail_on_invalid:
        _write_diagnostics(validation, rated_df.limit(0), options)
        first_violations = validation.violations.orderBy("workbook_id").take(
            MAX_VIOLATIONS_IN_ERROR
        )
        details = "".join(f"\n  {describe_violation(row)}" for row in first_violations)
        raise InvalidWorkbookError(
            f"{validation.rejected_count} workbooks are invalid:{details}",
            validation.violations,
        )

    observation = Observation()
    should_materialize = (
        options.reuse_rows or options.csv_path or options.diagnostics_path
    )
    rated_df = rated_df.observe(observation, *diagnostics.unmatched_aggregates(layout))
    if should_materialize or options.dry_run:
        rated_df = materialize(rated_df, "rated-lines")
    _write_diagnostics(validation, rated_df, options)
    sparse_rows = workbooks.table_rows(rated_df, validation, layout, options.flat)
    # Workbooks without hours are rejected, so the output has rows if and only if a workbook was accepted.
    receipt = (
        None
        if options.dry_run
        else target.append(sparse_rows.filled, validation.accepted, sparse_rows.schema)
    )
    unmatched_metrics = log_unmatched_rows(observation)
    if options.reports_path:
        for name, report_df in workbooks.build_match_reports(
            sheet_rows, validation.accepted, layout
        ).items():
            report_df.write.mode("append").parquet(f"{options.reports_path}/{name}")
    csv_folder = options.csv_path and export_csv(
        sparse_rows.widened(), options.csv_path
    )
    return LoadResult(
        sparse_rows,
        rated_df,
        layout,
        validation,
        receipt,
        csv_folder,
        *unmatched_metrics,
    )


def describe_violation(row: Row) -> str:
    """Format a workbook's validation failure as a human-readable line."""
    return f"{row.workbook_id}: {row.rule}: {row.detail}"


def log_unmatched_rows(observation: Observation) -> tuple[int, list[list[str | None]]]:
    """Log and return the `unmatched_aggregates` metrics observed during a write."""
    row_count = observation.get.get("unmatched_rows", 0)
    keys = observation.get.get("unmatched_keys") or []
    if row_count:
        log.warning(
            "%d rows found no rate card row. Their commonest keys: %s",
            row_count,
            ", ".join(keys),
        )
    return row_count, [json.loads(key) for key in keys]


def _write_diagnostics(
    validation: ValidationResults, rated_df: DataFrame, options: LoadOptions
) -> None:
    if options.diagnostics_path:
        report_df = diagnostics.build_file_diagnostics(
            validation.table, rated_df, options.layout
        )
        report_df.write.mode("append").parquet(options.diagnostics_path)


def load_folder(
    spark: SparkSession,
    folder: str,
    target: Target | None,
    options: LoadOptions = LoadOptions(),
) -> LoadResult:
    """Run `load_workbooks` on every .xlsx file found recursively in `folder`, or on a single file path."""
    return load_workbooks(list_workbooks(spark, folder), target, options)


def reconcile_workbooks(
    files_df: DataFrame,
    target: Target,
    mismatches_path: str,
    layout: Layout = DEFAULT_LAYOUT,
    flat: bool = False,
) -> DataFrame:
    """Reconcile `target` against the priced rows of the valid files, comparing only the columns they can populate."""
    if not target.exists():
        raise SheetmillError(f"There is nothing to reconcile in {target.name}")
    sheet_rows = workbooks.read_sheets(files_df, layout)
    validation = workbooks.validate_sheets(sheet_rows, layout)
    rated_df = workbooks.rated_lines(sheet_rows, validation.accepted, layout)
    expected_df = workbooks.table_rows(rated_df, validation, layout, flat).filled
    return reconcile(
        expected_df,
        target.read(expected_df.schema),
        expected_df.columns[: len(flatten.LINEAGE_COLUMNS)],
        mismatches_path,
    )


def backfill_flat(
    files_df: DataFrame, target: Target, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Append one flat load per quarter of `received_at`, oldest first, to replay the schema evolution of `target`.

    Files are decoded and matched once for all quarters. Returns each `column_name` with its `first_load`.
    """
    sheet_rows = workbooks.read_sheets(files_df, layout)
    validation = workbooks.validate_sheets(sheet_rows, layout)
    accepted_df = validation.accepted.withColumn("period", quarter_label("received_at"))
    rated_df = workbooks.rated_lines(sheet_rows, accepted_df, layout, carry=["period"])
    for period, period_df in staged_by_period(rated_df):
        sparse_rows = flatten.build_sparse_rows(
            period_df, accepted_df.filter(col("period") == period), layout
        )
        target.append(sparse_rows.filled, period_df, sparse_rows.schema)
    return (
        flatten.get_output_columns(accepted_df, layout)
        .groupBy("column_name")
        .agg(F.min("period").alias("first_load"))
    )


def load_deliveries(
    files_df: DataFrame, target: Target, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Load each `delivery_id` only if all its files are valid, and return one status row per delivery.

    Each row has the `files` and `rejected` counts, plus the `first_rejected` workbook and its `rule`. All valid
    deliveries are written in one append, so the number of Spark jobs does not grow with the number of deliveries.
    """
    sheet_rows = workbooks.read_sheets(files_df, layout)
    validation = workbooks.validate_sheets(sheet_rows, layout)
    validated_df = validation.table.withColumn(
        "bad_id", expr("IF(rule IS NULL, NULL, workbook_id)")
    )
    status_df = validated_df.groupBy("delivery_id").agg(
        expr("count(*) AS files"),
        expr("count(rule) AS rejected"),
        expr("min(bad_id) AS first_rejected"),
        expr("min_by(rule, bad_id) AS rule"),
    )
    deliveries_df = materialize(status_df, "deliveries")
    accepted_df = join_on(
        validation.accepted, deliveries_df.filter("rejected = 0"), "delivery_id", "semi"
    )
    if accepted_df.isEmpty():
        log.warning("No delivery is free of rejected files; nothing is loaded")
    else:
        target.append(
            workbooks.priced_rows(sheet_rows, accepted_df, layout),
            witness=deliveries_df,
        )
    return deliveries_df


def audit_workbooks(
    files_df: DataFrame,
    preview_path: str | None = None,
    max_rows: int = inspection.PREVIEW_ROWS,
) -> DataFrame:
    """List each sheet with the dimensions of its first `max_rows` rows, and append their cells to `preview_path`."""
    preview_df = scan_workbooks(files_df, max_row=max_rows)
    if preview_path:
        preview_df = materialize(preview_df, "top-rows")
        explode_cells(preview_df).filter("value IS NOT NULL").drop("error").write.mode(
            "append"
        ).parquet(preview_path)
    return inspection.get_preview_sizes(preview_df)


def audit_folder(
    spark: SparkSession,
    folder: str,
    preview_path: str | None = None,
    max_rows: int = inspection.PREVIEW_ROWS,
) -> DataFrame:
    """Run `audit_workbooks` on every .xlsx file found recursively in `folder`, or on a single file path."""
    return audit_workbooks(list_workbooks(spark, folder), preview_path, max_rows)
