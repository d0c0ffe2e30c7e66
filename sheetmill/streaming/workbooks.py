"""Streaming jobs for workbook files, plan lines and workbook register entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.jobs.workbook_ledger import WorkbookLedger
from sheetmill.layout import DEFAULT_LAYOUT, WORKBOOK_KEYS, Layout
from sheetmill.operators import billing, matching, pricing
from sheetmill.operators.joins import join_on, filter_by_ids
from sheetmill.operators.revisions import latest_revisions
from sheetmill.scratch import materialize
from sheetmill.sinks.store import TableStore, TableSpec
from sheetmill.streaming.runner import StreamJob


def _filter_to_batch_workbooks(df: DataFrame, batch: DataFrame) -> DataFrame:
    return filter_by_ids(df, batch.select("workbook_id"))


class WorkbookIngestionJob(StreamJob):
    """Prices incoming .xlsx files. Each file is recorded in `ledger` exactly once, either loaded or quarantined."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        layout: Layout = DEFAULT_LAYOUT,
        id_type: str = "bigint",
    ) -> None:
        super().__init__(root)
        self.ledger = WorkbookLedger(spark, self.root, layout, id_type)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.ledger.load(batch, label)


class ClientTotalsJob(StreamJob):
    """Maintains running totals of rows, hours and fees per client from a stream of raw plan lines."""

    _FIGURES = ("row_count", "missing_rates", "total_hours", "total_fees")
    _TOTALS = TableSpec(
        "totals",
        "client_name string, row_count bigint, missing_rates bigint, total_hours double, total_fees double",
        key=("client_name",),
        grouped_by="client_name",
    )

    def __init__(self, root: str, rate_lines: DataFrame, plan_books: DataFrame) -> None:
        super().__init__(root)
        self._card = pricing.card_rows(rate_lines)
        self._metadata = pricing.extract_workbook_metadata(plan_books)
        self.store = TableStore(rate_lines.sparkSession, self.root)

    def totals(self) -> DataFrame:
        """Return the cumulative totals, one row per client."""
        return self.store.read(self._TOTALS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return billing.line_figures(pricing.clean_lines(stream))

    def apply(self, batch: DataFrame, label: str) -> None:
        # Incrementing totals is not idempotent, so skip a batch that was committed just before a crash.
        if self.store.last_label() == label:
            return
        line_metrics = materialize(batch, "line-figures")
        ledger = billing.build_ledger(
            line_metrics, _filter_to_batch_workbooks(self._card, line_metrics)
        ).filter("entries > 0")
        workbook_totals = ledger.groupBy("workbook_id").agg(
            *billing.billing_aggregates()
        )
        by_client = pricing.attach_metadata(
            workbook_totals, _filter_to_batch_workbooks(self._metadata, line_metrics)
        ).groupBy("client_name")
        batch_totals = materialize(
            by_client.agg(*sums_or_zero(*self._FIGURES)), "client-figures"
        )
        with self.store.commit(label) as commit:
            combined_totals = batch_totals.unionByName(
                self.store.read(self._TOTALS, only=batch_totals.select("client_name"))
            )
            commit.upsert(
                self._TOTALS,
                combined_totals.groupBy("client_name").agg(
                    *sums_or_zero(*self._FIGURES)
                ),
            )


class UnmatchedAlertsJob(StreamJob):
    """Emits one alert per workbook and key with hours but no rate card match, in the batch where it first appears.

    Stored alerts are the only state, so state size grows with the number of unmatched keys, not input lines.
    """

    _ALERTS = TableSpec(
        "alerts",
        "workbook_id bigint, market_region string, department string, role string",
    )

    def __init__(self, root: str, rate_lines: DataFrame) -> None:
        super().__init__(root)
        self._card = pricing.card_rows(rate_lines)
        self.store = TableStore(rate_lines.sparkSession, self.root)

    def alerts(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self.store.read(self._ALERTS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            pricing.clean_lines(stream)
            .filter(pricing.has_hours())
            .select(*WORKBOOK_KEYS)
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        keys = materialize(batch.distinct(), "keys")
        unmatched = matching.find_unmatched_lines(
            keys, _filter_to_batch_workbooks(self._card, keys)
        )
        with self.store.commit(label) as commit:
            commit.write(
                self._ALERTS,
                join_on(
                    unmatched,
                    _filter_to_batch_workbooks(self.alerts(), keys),
                    WORKBOOK_KEYS,
                    "anti",
                ),
            )


class LatestRevisionsJob(StreamJob):
    """Tracks each project's latest workbook and upserts the projects changed by each batch.

    No watermark is set because revisions can arrive arbitrarily late. The state is one row per project.
    """

    output_mode = "update"

    _PROJECTS = TableSpec(
        "projects",
        "project_id bigint, workbook_id bigint, saved_at timestamp_ntz, client_name string, project_title string, "
        "revisions bigint",
        key=("project_id",),
        grouped_by="project_id",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(root)
        self.store = TableStore(spark, self.root)

    def projects(self) -> DataFrame:
        """Return one row per project, with its running revision count in `revisions`."""
        return self.store.read(self._PROJECTS)

    def transform(self, stream: DataFrame) -> DataFrame:
        return latest_revisions(stream, revisions=count("*"))

    def apply(self, batch: DataFrame, label: str) -> None:
        with self.store.commit(label) as commit:
            commit.upsert(self._PROJECTS, batch)
