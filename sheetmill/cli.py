"""Command-line interface. Run with `python -m sheetmill` or `spark-submit sheetmill/__main__.py`."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sheetmill.errors import InvalidWorkbookError, SheetmillError
from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.jobs.workbook_ledger import WorkbookLedger
from sheetmill.jobs.workbook_load import (
    LoadOptions,
    audit_folder,
    describe_violation,
    load_folder,
    reconcile_workbooks,
)
from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.operators.inspection import PREVIEW_ROWS
from sheetmill.plans import get_named_queries
from sheetmill.session import build_session
from sheetmill.sinks.append import Target
from sheetmill.sources.workbooks import list_workbooks

MAX_DISPLAY_ROWS = 50


def _layout(path: str) -> Layout:
    try:
        return Layout(**json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"cannot use {path} as a layout: {error}"
        ) from error


def _parse_option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text}")
    return key, value


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=80)


def _build_target(
    spark: SparkSession, arguments: argparse.Namespace, **settings: object
) -> Target:
    return Target(
        spark, arguments.target, arguments.format, dict(arguments.option), **settings
    )


def _print_unmatched(report: DataFrame) -> None:
    for workbook_id, row_count, keys in report.orderBy("workbook_id").toLocalIterator():
        print(
            f"  {workbook_id}: {row_count} rows without a rate card row, first {json.dumps(keys)}",
            file=sys.stderr,
        )


def _print_violations(violations: DataFrame) -> None:
    for row in violations.orderBy("workbook_id").toLocalIterator():
        print(f"  {describe_violation(row)}", file=sys.stderr)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = LoadOptions(
        layout=arguments.layout,
        dry_run=arguments.dry_run,
        csv_path=arguments.output_csv,
        quarantine_path=arguments.quarantine,
        diagnostics_path=arguments.diagnostics,
        reports_path=arguments.reports,
        fail_on_invalid=not arguments.quarantine,
        flat=not arguments.nested,
        reuse_rows=not arguments.dry_run,
    )
    settings = {
        "partition_by": arguments.partition_by,
        "job_column": arguments.job_column,
    }
    target = (
        _build_target(spark, arguments, **settings)
        if arguments.target or arguments.option
        else None
    )
    result = load_folder(spark, arguments.workbooks, target, options)
    if result.unmatched_rows:
        _print_unmatched(result.unmatched_report())
    totals = (
        result.file_report()
        .agg(*sums_or_zero("row_count", "total_hours", "total_fees", "missing_rates"))
        .first()
    )
    counts = {
        "accepted": result.verdicts.accepted_count,
        "rejected": result.verdicts.rejected_count,
    }
    receipt = asdict(result.receipt) if result.receipt else {}
    unmatched = {
        "unmatched_rows": result.unmatched_rows,
        "unmatched_keys": result.unmatched_keys,
    }
    print(
        json.dumps(
            {
                **counts,
                **totals.asDict(),
                **unmatched,
                **receipt,
                "csv": result.csv_folder,
            }
        )
    )


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> None:
    ledger = WorkbookLedger(
        spark,
        arguments.ledger,
        arguments.layout,
        id_type="string",
        flat=not arguments.nested,
    )
    validation = ledger.sync(arguments.workbooks)
    if validation.accepted_count:
        _print_unmatched(ledger.unmatched(validation.accepted))
    if validation.rejected_count:
        _print_violations(validation.violations)
    print(
        json.dumps(
            {
                "accepted": validation.accepted_count,
                "rejected": validation.rejected_count,
            }
        )
    )


def _withdraw(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _build_target(spark, arguments).withdraw(arguments.job_id)


def _history(spark: SparkSession, arguments: argparse.Namespace) -> None:
    target = _build_target(spark, arguments)
    loads = (
        target.stopped_loads()
        if arguments.stopped
        else target.history().orderBy("number", ascending=False)
    )
    _write_or_show(loads, arguments.output)


def _reconcile(spark: SparkSession, arguments: argparse.Namespace) -> None:
    files = list_workbooks(spark, arguments.workbooks)
    target = _build_target(spark, arguments)
    report = reconcile_workbooks(
        files, target, arguments.faults, arguments.layout, flat=not arguments.nested
    )
    print(json.dumps(report.agg(*sums_or_zero(*report.columns[1:])).first().asDict()))


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    sheets = audit_folder(
        spark, arguments.workbooks, arguments.previews, arguments.rows
    )
    _write_or_show(
        sheets if arguments.output else sheets.orderBy("workbook_id", "sheet_idx"),
        arguments.output,
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    _write_or_show(
        get_named_queries()[arguments.name](spark, arguments.tables), arguments.output
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `run` to its handler."""
    parser = argparse.ArgumentParser(
        prog="sheetmill", description="Price staffing-plan workbooks on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; by default that of spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    load = commands.add_parser(
        "load", help="validate and price workbooks, and append them to a table"
    )
    sync = commands.add_parser(
        "sync", help="load new and corrected workbooks into a ledger, each exactly once"
    )
    withdraw = commands.add_parser(
        "withdraw", help="take the rows of a mistaken load out of its table again"
    )
    history = commands.add_parser(
        "history", help="list the loads of a table with their receipts, newest first"
    )
    reconcile = commands.add_parser(
        "reconcile", help="find the rows in which a table differs from its workbooks"
    )
    audit = commands.add_parser(
        "audit", help="list the sheets of workbooks and preview their top rows"
    )
    query = commands.add_parser(
        "query", help="run a named query over a folder of the standard tables"
    )
    handlers = _load, _sync, _withdraw, _history, _reconcile, _audit, _query
    for command, handler in zip(
        (load, sync, withdraw, history, reconcile, audit, query), handlers
    ):
        command.set_defaults(run=handler)
    for command in (load, sync, reconcile, audit):
        command.add_argument(
            "workbooks", help="an .xlsx file, or a folder that is searched for them"
        )
    for command in (load, sync, reconcile):
        command.add_argument(
            "--layout",
            type=_layout,
            default=DEFAULT_LAYOUT,
            help="JSON file of Layout fields",
        )
        command.add_argument(
            "--nested",
            action="store_true",
            help="keep the plan's other columns in one array column",
        )
    for command in (load, withdraw, history, reconcile):
        command.add_argument(
            "--format", default="parquet", help="data source of the target"
        )
        command.add_argument(
            "--option",
            type=_parse_option,
            action="append",
            default=[],
            help="KEY=VALUE for that source",
        )
    for command in (history, audit, query):
        command.add_argument(
            "--output",
            help=f"new Parquet folder for the result; else {MAX_DISPLAY_ROWS} rows are shown",
        )

    load.add_argument(
        "target",
        nargs="?",
        help="a table, or a folder if it has a slash; options may name it instead",
    )
    load.add_argument(
        "--dry-run", action="store_true", help="do everything but the append"
    )
    load.add_argument(
        "--output-csv", metavar="FOLDER", help="also export the rows as CSV"
    )
    load.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="list bad workbooks here and go on, instead of failing",
    )
    load.add_argument(
        "--reports",
        metavar="FOLDER",
        help="also write the reports on how plans and cards matched",
    )
    load.add_argument(
        "--diagnostics",
        metavar="FOLDER",
        help="also write for every file what its sender should mend",
    )
    load.add_argument(
        "--partition-by",
        metavar="COLUMN",
        action="append",
        default=[],
        help="for a target that is new",
    )
    load.add_argument(
        "--job-column",
        help="put the job id into this column, so that withdrawals outlast rewrites",
    )
    for command in (withdraw, history, reconcile):
        command.add_argument(
            "target", help="the table or folder that the loads went to"
        )
    reconcile.add_argument(
        "faults", help="new Parquet folder for the missing, changed and surplus rows"
    )
    withdraw.add_argument(
        "job_id", help="from the load's receipt, or from the list of stopped loads"
    )
    history.add_argument(
        "--stopped",
        action="store_true",
        help="list the loads that left rows but no receipt",
    )
    sync.add_argument(
        "ledger",
        help="the folder that holds the loaded rows and the record of workbooks",
    )
    audit.add_argument(
        "--previews",
        metavar="FOLDER",
        help="append the previewed cells to this Parquet folder",
    )
    audit.add_argument(
        "--rows",
        type=int,
        default=PREVIEW_ROWS,
        help="how many rows of each sheet to preview",
    )
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("tables", help="the folder that holds the standard tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, or print a message to stderr and return 1 on invalid input."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("sheetmill").setLevel(logging.INFO)
    try:
        arguments.run(build_session(master=arguments.master), arguments)
    except InvalidWorkbookError as error:
        print(
            "Nothing was loaded, because these workbooks are invalid:", file=sys.stderr
        )
        _print_violations(error.violations)
        return 1
    except (SheetmillError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
