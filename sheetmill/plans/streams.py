"""Streaming jobs, each backfilled from its source table in several batches with a restart between them."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sheetmill.layout import WORKBOOK_KEYS
from sheetmill.plans import inputs, sql
from sheetmill.scratch import new_scratch_path
from sheetmill.sources.tables import read_table, read_tables
from sheetmill.streaming.documents import (
    DocumentIngestionJob,
    UploadMetricsJob,
    LinkAuditJob,
)
from sheetmill.streaming.runner import replay
from sheetmill.streaming.workbooks import (
    ClientTotalsJob,
    LatestRevisionsJob,
    UnmatchedAlertsJob,
    WorkbookIngestionJob,
)


def _read_plan_lines(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.read_raw_lines(spark, folder).select(*WORKBOOK_KEYS, "weeks")


def stream_workbook_load(spark: SparkSession, folder: str) -> DataFrame:
    """Price workbook files as they arrive and return each file's rejection rule or a summary of its loaded rows."""
    job_factory = partial(
        WorkbookIngestionJob, spark, new_scratch_path(spark, "workbook-intake")
    )
    return replay(
        read_table(spark, folder, "workbook_files"), job_factory
    ).ledger.summary()


def stream_client_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all plan lines and return the final row count, hours and fees per client."""
    job_factory = partial(
        ClientTotalsJob,
        new_scratch_path(spark, "client-totals"),
        *read_tables(spark, folder, "rate_lines", "plan_books"),
    )
    return replay(_read_plan_lines(spark, folder), job_factory).totals()


STREAM_CLIENT_TOTALS_SQL = f"""
WITH {sql.ENRICHED_CTE}
SELECT client_name, count(*) AS row_count, count(*) - count(rate) AS missing_rates, sum(hours) AS total_hours,
       coalesce(sum(total_fees), 0) AS total_fees
FROM named GROUP BY client_name
"""


def stream_unmatched_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Stream plan lines and return one alert per workbook and join key with no rate card match."""
    job_factory = partial(
        UnmatchedAlertsJob,
        new_scratch_path(spark, "alerts"),
        read_table(spark, folder, "rate_lines"),
    )
    return replay(_read_plan_lines(spark, folder), job_factory).alerts()


STREAM_UNMATCHED_ALERTS_SQL = f"""
WITH {sql.PRICED_CTE} SELECT DISTINCT workbook_id, {sql.KEYS} FROM priced WHERE rate_row IS NULL
"""


def stream_latest_revision(spark: SparkSession, folder: str) -> DataFrame:
    """Track each project's latest workbook, handling late and out-of-order revisions."""
    job_factory = partial(
        LatestRevisionsJob, spark, new_scratch_path(spark, "latest-revisions")
    )
    return replay(read_table(spark, folder, "plan_books"), job_factory).projects()


STREAM_LATEST_REVISION_SQL = f"""
WITH {sql.WORKBOOKS_CTE}
SELECT project_id, workbook_id, saved_at, client_name, project_title, revisions FROM books WHERE revision = revisions
"""


def stream_document_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the upload stream and return each document's current version and indexed term and token counts."""
    uploads, files, patients = inputs.read_upload_tables(spark, folder)
    return replay(
        uploads,
        partial(
            DocumentIngestionJob,
            new_scratch_path(spark, "document-intake"),
            files,
            patients,
        ),
    ).summary()


STREAM_DOCUMENT_INTAKE_SQL = f"""
WITH {sql.POSTINGS_CTE}
SELECT doc_id, upload_id, c.patient_id, updated_at, count(term) AS terms, coalesce(sum(tf), 0)::BIGINT AS tokens
FROM catalog c LEFT JOIN postings USING (doc_id) GROUP BY ALL
"""


def stream_intake_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily upload volume and lateness per channel from a stream with duplicate and late-arriving rows."""
    job_factory = partial(
        UploadMetricsJob, spark, new_scratch_path(spark, "intake-windows")
    )
    return replay(read_table(spark, folder, "doc_uploads"), job_factory).days()


STREAM_INTAKE_WINDOWS_SQL = """
SELECT created_at::DATE::TIMESTAMP AS window_start, channel, count(*) AS uploads,
       count(*) FILTER (received_at > created_at + INTERVAL 1 HOUR) AS late_uploads,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM doc_uploads) GROUP BY ALL
"""


def stream_link_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Join each download in the request log to the request that issued its link, which is valid for ten minutes."""
    return replay(
        read_table(spark, folder, "api_requests"),
        partial(LinkAuditJob, spark, new_scratch_path(spark, "link-audit")),
    ).audit()


STREAM_LINK_AUDIT_SQL = f"""
WITH {sql.REQUESTS_CTE}
SELECT d.request_id, d.link_id, i.doc_id, i.requested_at AS issued_at,
       CASE WHEN i.request_id IS NULL THEN 'unknown_link' WHEN d.requested_at < i.requested_at THEN 'early'
            WHEN d.requested_at > i.requested_at + INTERVAL 10 MINUTES THEN 'expired' ELSE 'valid' END AS status
FROM requests d LEFT JOIN requests i ON i.request_id = d.link_id AND i.route = 'document' WHERE d.route = 'download'
"""
