"""Tests for loading and auditing workbook folders through the library API and the CLI."""

from __future__ import annotations

import csv
import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sheetmill.cli import main
from sheetmill.errors import ConcurrentWriteError
from sheetmill.jobs.workbook_ledger import WorkbookLedger
from sheetmill.operators import workbooks
from sheetmill.sources.tables import read_table
from sheetmill.sources.workbooks import list_workbooks, scan_workbooks
from tests.support.compare import assert_rows_equal
from tests.support.workbooks import (
    GOLDEN_ROWS,
    PLAN,
    RATES,
    archive,
    to_xlsx_bytes,
    make_golden_workbook,
)

VALID_WORKBOOK_PATHS = [
    "plain.xlsx",
    "_underscore.xlsx",
    "_sub/deep/Équipe 100% [1] #2.XLSX",
]


def write_input_files(folder: Path, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


@pytest.fixture
def inbox(tmp_path) -> str:
    return write_input_files(
        tmp_path / "inbox",
        {
            **dict.fromkeys(
                VALID_WORKBOOK_PATHS, to_xlsx_bytes(make_golden_workbook())
            ),
            "empty.xlsx": b"",
            "readme.txt": b"x",
        },
    )


def read_json_output(capsys) -> dict:
    return json.loads(capsys.readouterr().out.splitlines()[-1])


def test_listing_includes_files_spark_treats_as_hidden(spark, inbox):
    assert_rows_equal(
        list_workbooks(spark, inbox).select("path"),
        [(f"{inbox}/{name}",) for name in [*VALID_WORKBOOK_PATHS, "empty.xlsx"]],
    )


def test_scan_reports_missing_file_listed_in_manifest(spark, inbox):
    manifest_df = spark.createDataFrame(
        [(1, f"file://{inbox}/plain.xlsx"), (2, f"{inbox}/gone.xlsx")],
        "workbook_id int, path string",
    )
    assert_rows_equal(
        scan_workbooks(manifest_df).select("workbook_id", "error").distinct(),
        [(1, None), (2, "file_missing")],
    )


def test_load_quarantines_appends_and_exports(spark, inbox, tmp_path, capsys):
    table_path = f"{tmp_path}/table"
    quarantine_path = f"{tmp_path}/quarantine"
    assert (
        main(
            [
                "load",
                inbox,
                table_path,
                "--quarantine",
                quarantine_path,
                "--output-csv",
                f"{tmp_path}/csv",
            ]
        )
        == 0
    )
    report = read_json_output(capsys)
    assert (
        report.items()
        >= {
            "accepted": 3,
            "rejected": 1,
            "total_hours": 133.5,
            "total_fees": 15210.0,
            "rows_written": 24,
        }.items()
    )
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("path", "rule"),
        [(f"{inbox}/empty.xlsx", "file_unreadable")],
    )
    assert spark.read.parquet(table_path).columns[4:] == [
        "role",
        "market_region",
        "department",
        "cost rate_x",
        "total hours",
        "week",
        "hours",
        "client_name",
        "project_title",
        "level",
        "rate",
        "cost rate_y",
        "total_fees",
    ]
    exported_rows = [
        row
        for part in Path(report["csv"]).glob("*.csv")
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(exported_rows) == 24

    assert main(["load", f"{inbox}/plain.xlsx", table_path]) == 0
    rerun_report = read_json_output(capsys)
    assert (rerun_report["table_rows"], rerun_report["unmatched_rows"]) == (32, 1)
    assert rerun_report["unmatched_keys"] == [["US", "Design", "designer"]]
    assert main(["reconcile", inbox, table_path, f"{tmp_path}/faults"]) == 0
    discrepancies = {
        "missing_rows": 0,
        "changed_rows": 0,
        "surplus_rows": 8,
        "expected_fees": 15210.0,
        "table_fees": 20280.0,
    }
    assert read_json_output(capsys).items() >= discrepancies.items()
    assert main(["withdraw", table_path, rerun_report["job_id"]]) == 0
    assert spark.read.parquet(table_path).count() == 24
    assert main(["history", table_path, "--output", f"{tmp_path}/history"]) == 0
    history_df = spark.read.parquet(f"{tmp_path}/history").select(
        "rows_written", "withdrawn"
    )
    assert_rows_equal(history_df, [(24, False), (8, True)])


def test_cli_reports_unmatched_keys_per_workbook(spark, inbox, capsys):
    assert main(["load", f"{inbox}/plain.xlsx", "--dry-run"]) == 0
    assert (
        'plain.xlsx: 1 rows without a rate card row, first [["US", "Design", "designer"]]'
        in capsys.readouterr().err
    )


@pytest.mark.parametrize(("command", "table"), [("load", "."), ("sync", "rows")])
def test_plan_with_stray_cell_in_last_column_loads_with_flat_schema(
    spark, tmp_path, command, table
):
    wide_workbook = make_golden_workbook(
        plan={row: ["Planner", "UK", "Strategy", 70, 5, 5] for row in range(40, 10_040)}
    )
    wide_workbook[PLAN][30] += [None] * (16_383 - len(wide_workbook[PLAN][30])) + [
        "stray"
    ]
    inbox = write_input_files(
        tmp_path / "inbox",
        {
            "stray.xlsx": to_xlsx_bytes(wide_workbook),
            "plain.xlsx": to_xlsx_bytes(make_golden_workbook()),
        },
    )
    assert main([command, inbox, f"{tmp_path}/table"]) == 0
    loaded_df = spark.read.parquet(f"{tmp_path}/table/{table}")
    assert {f"unnamed: {position}" for position in range(8, 16_384)} < set(
        loaded_df.columns
    )
    assert_rows_equal(
        loaded_df.groupBy("unnamed: 9000", "unnamed: 16383").count(),
        [(None, "stray", 2), (None, None, 10_014)],
    )
    assert (
        max(
            len(pq.read_schema(part))
            for part in (tmp_path / "table").rglob("*.parquet")
        )
        < 20
    )


def test_failed_load_reports_and_persists_diagnostics_for_all_invalid_files(
    spark, tmp_path, capsys
):
    misnamed_sheet_xlsx = to_xlsx_bytes(
        {
            RATES: make_golden_workbook()[RATES],
            "Plan (Allocation)": make_golden_workbook()[PLAN],
        }
    )
    inbox = write_input_files(
        tmp_path / "inbox", {f"{i}.xlsx": misnamed_sheet_xlsx for i in range(9)}
    )
    assert (
        main(
            ["load", inbox, f"{tmp_path}/table", "--diagnostics", f"{tmp_path}/report"]
        )
        == 1
    )
    assert (
        capsys.readouterr().err.count(
            f'available sheets: ["{RATES}","Plan (Allocation)"]'
        )
        == 9
    )
    diagnostics_df = spark.read.parquet(f"{tmp_path}/report").select(
        "rule", "available_sheets", "rows_loaded"
    )
    assert_rows_equal(
        diagnostics_df, [("plan_sheet_missing", [RATES, "Plan (Allocation)"], None)] * 9
    )


def test_reports_match_expected_values_for_golden_workbook(spark, inbox, tmp_path):
    assert (
        main(["load", f"{inbox}/plain.xlsx", "--dry-run", "--reports", str(tmp_path)])
        == 0
    )

    def read_report(name: str):
        return spark.read.parquet(f"{tmp_path}/{name}").drop("workbook_id")

    assert_rows_equal(read_report("totals"), [(8, 2, 44.5, 5070.0)])
    assert_rows_equal(read_report("row_accounting"), [(6, 1, 5, 5, 15, 8, 7, 8, 1)])
    assert_rows_equal(
        read_report("match_counts"), [("both", 7), ("left_only", 1), ("right_only", 0)]
    )
    assert_rows_equal(read_report("missing_rates"), [(2, 1, 0, 1, 8.0)])
    assert_rows_equal(
        read_report("unmatched_keys"), [(1, "US", "Design", "designer", 0, 34)]
    )


def test_invalid_file_fails_load_before_any_write_by_default(
    spark, inbox, tmp_path, capsys
):
    assert (
        main(["load", inbox, f"{tmp_path}/table", "--output-csv", f"{tmp_path}/csv"])
        == 1
    )
    assert "empty.xlsx: file_unreadable" in capsys.readouterr().err
    assert [path.name for path in tmp_path.iterdir()] == ["inbox"]


def test_invalid_arguments_exit_with_error_message(spark, inbox, tmp_path, capsys):
    assert main(["load", f"{tmp_path}/nowhere", "--dry-run"]) == 1
    assert main(["load", inbox]) == 1
    stderr = capsys.readouterr().err
    assert "No such file or folder" in stderr and "without a target" in stderr


def test_dry_run_with_only_invalid_files_reports_zero_totals(
    spark, inbox, tmp_path, capsys
):
    assert (
        main(
            [
                "load",
                f"{inbox}/empty.xlsx",
                "--dry-run",
                "--quarantine",
                f"{tmp_path}/rejected",
            ]
        )
        == 0
    )
    assert (
        read_json_output(capsys).items()
        >= {"accepted": 0, "rejected": 1, "row_count": 0, "total_fees": 0.0}.items()
    )


def test_dry_run_with_custom_layout_exports_csv_without_writing_table(
    spark, tmp_path, capsys
):
    workbook = {
        "Rates": {
            1: ["Job", "Pay Grade", "Rate"],
            2: ["NA", "A", 10],
            3: ["NA", "B", 20],
        },
        "Work": {
            1: [None, "Acme"],
            3: ["Pay Grade", "Role", 1, 2],
            4: ["B", "NA", 3, 4],
        },
    }
    layout = {
        "rate_sheet": "Rates",
        "plan_sheet": "Work",
        "rate_header_row": 1,
        "plan_header_row": 3,
        "rate_aliases": {"job": "role"},
        "keys": ["role", "pay grade"],
        "rate_columns": ["role", "pay grade", "rate"],
        "missing_markers": [],
    }
    write_input_files(
        tmp_path,
        {
            "in/a.xlsx": to_xlsx_bytes(workbook),
            "layout.json": json.dumps(layout).encode(),
        },
    )
    args = [
        "--dry-run",
        "--layout",
        f"{tmp_path}/layout.json",
        "--output-csv",
        f"{tmp_path}/csv",
    ]
    assert (
        main(
            [
                "load",
                f"{tmp_path}/in",
                f"{tmp_path}/table",
                *args,
                "--reports",
                f"{tmp_path}/reports",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/reports/totals").first().total_fees == 140.0
    report = read_json_output(capsys)
    assert (report["row_count"], report["total_fees"]) == (2, 140.0)
    assert_rows_equal(
        spark.read.csv(report["csv"], header=True).select("pay grade", "role", "week"),
        [("B", "NA", "1"), ("B", "NA", "2")],
    )
    assert not (tmp_path / "table").exists()


def test_sync_loads_only_new_files(spark, inbox, tmp_path, capsys):
    reports = []
    for new_files in ({}, {}, {"late.xlsx": to_xlsx_bytes(make_golden_workbook())}):
        main(["sync", write_input_files(Path(inbox), new_files), f"{tmp_path}/ledger"])
        reports.append(tuple(read_json_output(capsys).values()))
    assert reports == [(3, 1), (0, 0), (1, 0)]
    ledger = WorkbookLedger(spark, f"{tmp_path}/ledger", id_type="string")
    assert (ledger.rows().count(), ledger.quarantine().count()) == (
        4 * len(GOLDEN_ROWS),
        1,
    )


@pytest.mark.parametrize("shape", [[], ["--nested"]])
def test_sync_reports_diagnostics_for_current_run_only(spark, tmp_path, capsys, shape):
    # Twelve roles with no rate card match; only the last has hours in the first week.
    lines = {
        40 + i: [f"Role {i}", "UK", "Strategy", 70, 9, 5 * (i == 11), 5]
        for i in range(12)
    }
    stderr_by_run = []
    for new_files in (
        {"a.xlsx": to_xlsx_bytes(make_golden_workbook()), "empty.xlsx": b""},
        {"b.xlsx": to_xlsx_bytes(make_golden_workbook(plan=lines))},
    ):
        main(
            [
                "sync",
                write_input_files(tmp_path / "inbox", new_files),
                f"{tmp_path}/ledger",
                *shape,
            ]
        )
        stderr_by_run.append(capsys.readouterr().err)
    assert (
        'a.xlsx: 1 rows without a rate card row, first [["US", "Design", "designer"]]'
        in stderr_by_run[0]
    )
    assert "empty.xlsx: file_unreadable" in stderr_by_run[0]
    assert (
        "b.xlsx: 14 rows" in stderr_by_run[1]
        and "a.xlsx" not in stderr_by_run[1]
        and "empty.xlsx" not in stderr_by_run[1]
    )
    _, summary = (
        spark.read.parquet(f"{tmp_path}/ledger/unmatched")
        .orderBy("workbook_id")
        .collect()
    )
    roles = [key.role for key in summary.unmatched_keys if key.role != "designer"]
    assert len(summary.unmatched_keys) == 10 and roles[:9] == [
        f"Role {i}" for i in (11, *range(8))
    ]


def test_corrected_file_loads_once_and_evolves_schema(spark, tmp_path):
    def sync(new_files: dict[str, bytes]) -> tuple[int, int]:
        result = open_ledger().sync(write_input_files(tmp_path / "inbox", new_files))
        return result.accepted_count, result.rejected_count

    def open_ledger() -> WorkbookLedger:
        return WorkbookLedger(spark, f"{tmp_path}/ledger", id_type="string", flat=True)

    valid_xlsx = to_xlsx_bytes(make_golden_workbook(extra=[("Commit", "yes")]))
    batches = [
        {"a.xlsx": to_xlsx_bytes(make_golden_workbook()), "b.xlsx": valid_xlsx[:500]},
        {"b.xlsx": valid_xlsx},
        {"b.xlsx": valid_xlsx + b" "},
    ]
    assert [sync(batch) for batch in batches] == [(1, 1), (1, 0), (0, 0)]
    assert_rows_equal(
        open_ledger().records().select("attempts", "rule"), [(1, None), (2, None)]
    )
    assert_rows_equal(
        open_ledger().rows().groupBy("commit").count(), [(None, 8), ("yes", 8)]
    )


def test_concurrent_sync_raises_write_conflict(spark, inbox, tmp_path):
    first, second = (
        WorkbookLedger(spark, f"{tmp_path}/ledger", id_type="string") for _ in range(2)
    )
    with pytest.raises(ConcurrentWriteError):
        first.load(list_workbooks(spark, inbox), inspect=lambda *_: second.sync(inbox))
    assert first.rows().count() == 3 * len(GOLDEN_ROWS)


def test_interrupted_load_is_not_visible_and_completes_on_restart(
    spark, odd_folder, tmp_path
):
    files_df = read_table(spark, odd_folder, "workbook_files")

    def interrupt_second_load(period, written_df):
        if period == "2024-Q3":
            assert written_df.count() > 0
            raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        WorkbookLedger(spark, str(tmp_path)).catch_up(files_df, interrupt_second_load)
    restarted_ledger = WorkbookLedger(spark, str(tmp_path))
    assert restarted_ledger.rows().filter("workbook_id % 2 = 1").isEmpty()
    assert restarted_ledger.catch_up(files_df) == ["2024-Q3"]
    assert restarted_ledger.catch_up(files_df) == []
    assert_rows_equal(restarted_ledger.rows(), workbooks.price_files(files_df).rows)


def test_audit_lists_sheets_and_writes_previews(spark, inbox, tmp_path):
    assert (
        main(
            [
                "audit",
                f"{inbox}/plain.xlsx",
                "--rows",
                "4",
                "--previews",
                f"{tmp_path}/cells",
                "--output",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out").drop("workbook_id"),
        [(1, RATES, 2, 4, 7, 8), (2, PLAN, 2, 2, 2, 3)],
    )
    assert spark.read.parquet(f"{tmp_path}/cells").count() == 11


def test_named_query(spark, odd_folder, capsys):
    assert main(["query", "check_sheets", odd_folder]) == 0
    assert "available" in capsys.readouterr().out
