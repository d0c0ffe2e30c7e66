"""Load each workbook into a table exactly once, even if the job is interrupted or rerun."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr, lit

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.jobs.batches import distinct_periods, in_quarter, quarter_label
from sheetmill.jobs.workbook_load import log_unmatched_rows
from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.operators import diagnostics, flatten, pricing, workbooks
from sheetmill.operators.joins import broadcast_if_small, join_on
from sheetmill.operators.ordering import last_by
from sheetmill.operators.partitioning import fits_broadcast
from sheetmill.sinks.store import TableStore, TableSpec
from sheetmill.sources.workbooks import list_workbooks

_NUMBER_TYPES = {
    "row_idx": "bigint",
    "col_idx": "int",
    "rate_row": "bigint",
    "hours": "double",
    "rate": "double",
    "total_fees": "double",
}

# Pre-commit hook, called with a load's label and its written rows. Raising aborts the job before the commit.
Inspector = Callable[[str, DataFrame], None]


def _ensure_version_column(files_df: DataFrame) -> DataFrame:
    return (
        files_df
        if "version" in files_df.columns
        else files_df.withColumn("version", expr("string(NULL)"))
    )


class WorkbookLedger:
    """Manage the Parquet tables of priced rows (`root/rows`) and workbook load attempts (`root/attempts`).

    `root/unmatched` shows each sender which hours had no matching rate. A load's rows and audit records are
    committed atomically, so neither is ever visible without the other.
    `id_type` is the type of `workbook_id`; use `string` for files identified by path.
    With `flat`, each plan column is stored as a table column instead of an element of the `attrs` array.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = DEFAULT_LAYOUT,
        id_type: str = "bigint",
        flat: bool = False,
    ) -> None:
        column_types = {**_NUMBER_TYPES, "workbook_id": id_type}
        columns_ddl = ", ".join(
            f"`{name}` {column_types.get(name, 'string')}"
            for name in pricing.priced_columns("col_idx", layout)
        )
        rows_ddl = f"{columns_ddl}, attrs array<struct<name string, value string>>"
        self._rows = TableSpec("rows", rows_ddl, widens=True)
        self._attempts = TableSpec(
            "attempts",
            f"workbook_id {id_type}, path string, version string, run bigint, rule string, detail string",
        )
        key_ddl = ", ".join(f"`{name}` string" for name in layout.key_fields)
        self._unmatched = TableSpec(
            "unmatched",
            f"workbook_id {id_type}, unmatched_rows bigint, unmatched_keys array<struct<{key_ddl}>>",
        )
        self.layout, self.flat = layout, flat
        self.store = TableStore(spark, root)

    def rows(self) -> DataFrame:
        """Return the priced rows of all committed loads."""
        return self.store.read(self._rows)

    def attempts(self) -> DataFrame:
        """Return every load attempt with its `path`, `version` and `run`, plus `rule` and `detail` if it failed."""
        return self.store.read(self._attempts)

    def records(self) -> DataFrame:
        """Return the latest attempt for each workbook, with its total number of `attempts`."""
        return last_by(
            self.attempts(), ["workbook_id"], ["run"], attempts=count("*").cast("int")
        )

    def quarantine(self) -> DataFrame:
        """Return the records of workbooks whose latest attempt was rejected."""
        return self.records().filter("rule IS NOT NULL")

    def unmatched(self, workbooks_df: DataFrame | None = None) -> DataFrame:
        """Return workbooks with `unmatched_rows` and their first ten keys, optionally limited to `workbooks_df`."""
        return self.store.read(
            self._unmatched,
            only=None if workbooks_df is None else workbooks_df.select("workbook_id"),
        )

    def unfinished(self, files_df: DataFrame) -> DataFrame:
        """Return the pending files: those neither already loaded nor rejected at their current `version`, if any."""
        is_large = not fits_broadcast(self.attempts())
        attempts_df = self.store.read(
            self._attempts, only=files_df.select("workbook_id") if is_large else None
        )
        attempts_df = attempts_df.selectExpr(
            "workbook_id", "rule IS NULL AS loaded", "version AS tried_version"
        )
        # Few files in a batch have previous attempts. Broadcasting those avoids shuffling the file contents.
        attempts_df = broadcast_if_small(attempts_df) if is_large else attempts_df
        return join_on(
            _ensure_version_column(files_df),
            attempts_df,
            "workbook_id",
            "anti",
            where="loaded OR version <=> tried_version",
        )

    def load(
        self, files_df: DataFrame, label: str = "load", inspect: Inspector | None = None
    ) -> workbooks.ValidationResults:
        """Load the pending files in one commit and return their validation results. Other files are not read.

        Raises `ConcurrentWriteError` and commits nothing if another writer commits in the meantime.
        """
        with self.store.commit(label) as commit:
            sheet_rows = workbooks.read_sheets(self.unfinished(files_df), self.layout)
            validation = workbooks.validate_sheets(sheet_rows, self.layout)
            if validation.accepted_count:
                rated_df = workbooks.rated_lines(
                    sheet_rows, validation.accepted, self.layout
                )
                rated_df = rated_df.observe(
                    observation := Observation(),
                    *diagnostics.unmatched_aggregates(self.layout),
                )
                sparse_rows = workbooks.table_rows(
                    rated_df, validation, self.layout, self.flat
                )
                written_df = commit.write(
                    self._rows, sparse_rows.filled, columns=sparse_rows.schema
                )
                unmatched_count, _ = log_unmatched_rows(observation)
                if unmatched_count:
                    commit.write(
                        self._unmatched,
                        diagnostics.summarize_unmatched_by_workbook(
                            written_df, self.layout
                        ),
                    )
                if inspect:
                    inspect(label, written_df)
            if validation.accepted_count or validation.rejected_count:
                commit.write(
                    self._attempts,
                    validation.table.withColumn("run", lit(commit.number)),
                )
        return validation

    def sync(self, folder: str) -> workbooks.ValidationResults:
        """Recursively load new workbooks from `folder`, and retry rejected ones that have since changed."""
        return self.load(list_workbooks(self.store.spark, folder))

    def catch_up(
        self, files_df: DataFrame, inspect: Inspector | None = None
    ) -> list[str]:
        """Backfill pending files in one load per quarter of `received_at`, oldest first, and return those quarters.

        Quarters with no pending files are skipped based on IDs and dates alone, without reading file contents.
        """
        periods = distinct_periods(
            self.unfinished(files_df), quarter_label("received_at")
        )
        for period in periods:
            self.load(in_quarter(files_df, period), period, inspect)
        return periods

    def summary(self) -> DataFrame:
        """Return one row per processed workbook with its `rule` and its loaded row count, hours and fees."""
        totals_df = (
            flatten.normalize_lineage_names(self.rows())
            .groupBy("workbook_id")
            .agg(
                expr("count(*) AS table_rows"),
                *sums_or_zero(total_hours="hours", total_fees="total_fees"),
            )
        )
        summary_df = (
            self.records()
            .select("workbook_id", "rule")
            .join(totals_df, "workbook_id", "left")
        )
        return summary_df.fillna(0, totals_df.columns[1:])
