"""Stored tables of priced plans and rates that change after they are loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sheetmill.operators import pricing
from sheetmill.operators.joins import filter_by_ids
from sheetmill.operators.ordering import filter_newer_records
from sheetmill.operators.partitioning import spread
from sheetmill.operators.rate_audits import with_master_rates
from sheetmill.operators.revisions import (
    REVISION_ORDER,
    latest_revisions,
    build_rate_history,
)
from sheetmill.scratch import materialize
from sheetmill.sinks.store import TableStore, TableSpec

_PRICED_SCHEMA = (
    "workbook_id bigint, row_idx bigint, week_pos int, rate_row bigint, market_region string, department string, "
    "role string, week string, hours double, client_name string, project_title string, level string, rate double, "
    "cost_rate string, total_fees double"
)


class CurrentPlans:
    """Priced rows of each project's latest revision, stored as Parquet in `root/rows`, partitioned by project group."""

    _REVISIONS = TableSpec(
        "revisions",
        "project_id bigint, workbook_id bigint, saved_at timestamp_ntz, client_name string, project_title string",
        key=("project_id",),
        grouped_by="project_id",
    )
    _ROWS = TableSpec(
        "rows",
        f"project_id bigint, {_PRICED_SCHEMA}",
        key=("project_id",),
        grouped_by="project_id",
    )

    def __init__(
        self, spark: SparkSession, root: str, project_groups: int | None = None
    ) -> None:
        self.store = TableStore(spark, root, project_groups)

    def rows(self) -> DataFrame:
        """Return the current priced rows of all projects."""
        return self.store.read(self._ROWS)

    def merge(self, plan_books: DataFrame, lines: DataFrame, card: DataFrame) -> None:
        """Upsert a batch of workbook revisions, given their cleaned plan `lines` and rate `card` rows.

        A newer revision replaces all rows of its project, even if it is empty. Only newer revisions are priced and
        written, so the merge is idempotent and independent of batch order.
        """
        incoming = latest_revisions(plan_books)
        with self.store.commit() as commit:
            existing = self.store.read(
                self._REVISIONS, only=plan_books.select("project_id")
            )
            updates = materialize(
                filter_newer_records(
                    incoming, existing, ["project_id"], REVISION_ORDER
                ),
                "new-revisions",
            )
            if updates.isEmpty():
                return
            ids = updates.select("workbook_id")
            superseded = updates.filter("supersedes")
            new_lines = spread(filter_by_ids(lines, ids), "workbook_id", "row_idx")
            metadata = updates.select(
                "workbook_id", "project_id", *pricing.METADATA_COLUMNS
            )
            rated = pricing.compact_weeks(
                pricing.rate_lines_with_metadata(
                    new_lines, filter_by_ids(card, ids), metadata
                )
            )
            commit.replace(self._REVISIONS, superseded, updates)
            # Repartition the lines before unpivoting to avoid shuffling or sorting the priced rows.
            priced = pricing.compute_weekly_fees(commit.arrange(self._ROWS, rated))
            commit.replace(self._ROWS, superseded, priced, arranged=True)


class RepairablePlans:
    """Priced rows whose missing rates can be backfilled, stored as Parquet in `root/rows`.

    The table is partitioned by `rate_source`, so a backfill reads and rewrites only the rows without a rate.
    """

    _ROWS = TableSpec(
        "rows", f"{_PRICED_SCHEMA}, rate_source string", split_by="rate_source"
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def rows(self) -> DataFrame:
        """Return all rows, with a `rate_source` of `card`, `master` or `none`."""
        return self.store.read(self._ROWS)

    def append(self, priced: DataFrame) -> None:
        """Append rows that were priced against their own workbook's rate card."""
        with self.store.commit("load") as commit:
            commit.write(
                self._ROWS,
                priced.withColumn("rate_source", expr("nvl2(rate, 'card', 'none')")),
            )

    def backfill(self, master_card: DataFrame) -> None:
        """Backfill missing rates from the master rate card and reprice those rows in one atomic commit."""
        with self.store.commit("backfill") as commit:
            if "none" in self.store.partitions(self._ROWS):
                backfilled = with_master_rates(
                    self.rows().filter("rate_source = 'none'"), master_card
                )
                with_rate_source = backfilled.withColumn(
                    "rate_source", expr("nvl2(rate, 'master', 'none')")
                )
                commit.write(self._ROWS, with_rate_source, replacing=["none"])


class RateHistory:
    """Validity periods (SCD Type 2) of every project's rates, stored as Parquet in `root/periods`."""

    _PERIODS = TableSpec(
        "periods",
        "project_id bigint, market_region string, department string, role string, level string, first_revision int, "
        "last_revision int, rate double, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.store = TableStore(spark, root)

    def periods(self) -> DataFrame:
        """Return the rate history as of the last rebuild."""
        return self.store.read(self._PERIODS)

    def rebuild(self, plan_books: DataFrame, card: DataFrame) -> None:
        """Overwrite the full history, since a late-arriving revision renumbers all revisions saved after it."""
        with self.store.commit("rebuild") as commit:
            all_partitions = self.store.partitions(self._PERIODS)
            commit.write(
                self._PERIODS,
                build_rate_history(plan_books, card),
                replacing=all_partitions,
            )
