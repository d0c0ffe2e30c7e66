"""Workbook-level validation and extraction of rate cards, long-format plans and priced rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.operators import billing, matching, pricing, sheets, validation
from sheetmill.operators.flatten import SparseRows, build_sparse_rows
from sheetmill.scratch import materialize
from sheetmill.sources.workbooks import decode_files, densify_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResults:
    """Materialized validation results: a `table` with the outline, `rule` and `detail` of each workbook."""

    table: DataFrame
    accepted_count: int
    rejected_count: int

    @classmethod
    def record(cls, df: DataFrame) -> ValidationResults:
        """Materialize the results so the checks run only once, and log the number of rejected workbooks."""
        metrics = Observation()
        table = materialize(
            df.observe(metrics, expr("count(*) AS books"), expr("count(rule) AS bad")),
            "verdicts",
        )
        total = metrics.get.get("books", 0)
        rejected = metrics.get.get("bad", 0)
        log.log(
            logging.WARNING if rejected else logging.INFO,
            "%d of %d workbooks fail validation",
            rejected,
            total,
        )
        return cls(table, total - rejected, rejected)

    @property
    def accepted(self) -> DataFrame:
        """The workbooks that passed validation."""
        return self.table.filter("rule IS NULL")

    @property
    def violations(self) -> DataFrame:
        """The rejected workbooks, with the violated `rule`, the `detail` for the sender and the `path` if available."""
        path_cols = ["path"] if "path" in self.table.columns else []
        return self.table.filter("rule IS NOT NULL").select(
            "workbook_id", *path_cols, "rule", "detail"
        )

    def write_violations(self, path: str) -> None:
        """Append `violations` as Parquet to `path`, such as a quarantine directory."""
        self.violations.write.mode("append").parquet(path)


@dataclass(frozen=True)
class ExtractionResult:
    """The `rows` extracted from valid workbooks, with `verdicts` recording which workbooks were rejected and why."""

    rows: DataFrame
    verdicts: ValidationResults


def validate_sheets(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> ValidationResults:
    """Check that each workbook meets the template requirements for pricing."""
    return ValidationResults.record(validation.verdicts(sheet_rows, layout))


def validate_rate_sheets(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> ValidationResults:
    """Check that each rate sheet has the required columns, ignoring the plan sheet."""
    outlines = sheets.build_outlines(
        sheets.filter_by_sheet_names(sheet_rows, layout.rate_sheet), layout
    )
    return ValidationResults.record(
        validation.apply_rules(outlines, validation.rate_rules, layout)
    )


def extract_rate_cards(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> ExtractionResult:
    """Extract a cleaned rate card from each valid rate sheet."""
    results = validate_rate_sheets(sheet_rows, layout)
    return ExtractionResult(
        sheets.parse_rate_cards(sheet_rows, results.accepted, layout), results
    )


def extract_long_plans(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> ExtractionResult:
    """Unpivot each valid plan sheet to one row per line and week with hours, ignoring the rate sheet."""
    outlines = validation.with_hour_columns(
        sheets.build_plan_outlines(sheet_rows, layout), sheet_rows, layout
    )
    results = ValidationResults.record(
        validation.apply_rules(outlines, validation.plan_rules, layout)
    )
    unpivoted = pricing.unpivot_hours(
        sheets.parse_plan_lines(sheet_rows, results.accepted, layout)
    )
    columns = [
        "workbook_id",
        "row_idx",
        "col_idx",
        *layout.key_fields,
        "week",
        "hours",
        *pricing.METADATA_COLUMNS,
        "attrs",
    ]
    return ExtractionResult(unpivoted.select(columns), results)


def rated_lines(
    sheet_rows: DataFrame,
    outlines: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Join each accepted workbook's sparse `parse_plan_lines` output to all matching rows of its rate card."""
    lines = sheets.parse_plan_lines(sheet_rows, outlines, layout, carry, sparse=True)
    filtered = lines.withColumn(
        "weeks", expr("filter(weeks, entry -> entry.cell IS NOT NULL)")
    )
    return pricing.rated_lines(
        filtered, sheets.parse_rate_cards(sheet_rows, outlines, layout), layout
    )


def build_nested_rows(lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Convert `rated_lines` output to priced rows with a fixed schema, keeping extra plan columns in `attrs`."""
    return pricing.compute_weekly_fees(lines).select(
        *pricing.priced_columns("col_idx", layout), "attrs"
    )


def table_rows(
    lines: DataFrame,
    results: ValidationResults,
    layout: Layout = DEFAULT_LAYOUT,
    flat: bool = False,
) -> SparseRows:
    """Convert `rated_lines` output to flat sparse rows or nested rows. Always nested if no workbook was accepted."""
    if flat and results.accepted_count:
        return build_sparse_rows(lines, results.accepted, layout)
    rows = build_nested_rows(lines, layout)
    return SparseRows(rows, rows.schema)


def priced_rows(
    sheet_rows: DataFrame, outlines: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Price each accepted workbook in `outlines` against its own rate card, using the `build_nested_rows` schema."""
    return build_nested_rows(rated_lines(sheet_rows, outlines, layout), layout)


def build_match_reports(
    sheet_rows: DataFrame, outlines: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> dict[str, DataFrame]:
    """Build pricing diagnostics for the accepted workbooks in `outlines`, keyed by report name."""
    lines = materialize(
        sheets.parse_plan_lines(sheet_rows, outlines, layout).drop("attrs"),
        "plan-lines",
    )
    rates = materialize(sheets.rate_rows(sheet_rows, outlines, layout), "rate-rows")
    card = rates.filter(pricing.is_card_row(layout))
    return {
        "totals": billing.compute_workbook_totals(lines, card, layout),
        "row_accounting": matching.count_rows_by_stage(lines, rates, layout),
        "match_counts": matching.count_by_match_indicator(lines, card, layout),
        "missing_rates": matching.count_missing_rates_by_cause(lines, card, layout),
        "unmatched_keys": matching.get_first_unmatched_keys(lines, card, layout),
        "key_cardinality": matching.count_distinct_key_values(lines, rates, layout),
        "key_samples": matching.get_smallest_key_values(lines, rates, layout),
        "head_sample": matching.preview_stages(lines, card, layout),
    }


def price_sheets(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> ExtractionResult:
    """Validate the workbooks in `sheet_rows` and price the valid ones."""
    results = validate_sheets(sheet_rows, layout)
    return ExtractionResult(priced_rows(sheet_rows, results.accepted, layout), results)


def read_sheets(files: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Read the rate and plan sheets of .xlsx files, materializing them so each file is decoded only once."""
    return densify_rows(
        materialize(
            decode_files(files, sheets=(layout.rate_sheet, layout.plan_sheet)),
            "sheet-rows",
        )
    )


def validate_files(
    files: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> ValidationResults:
    """Check that each expected file exists, is readable and follows the template."""
    return validate_sheets(read_sheets(files, layout), layout)


def price_files(files: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> ExtractionResult:
    """Validate .xlsx files and price the valid ones. See `scan_workbooks` for the schema of `files`."""
    return price_sheets(read_sheets(files, layout), layout)
