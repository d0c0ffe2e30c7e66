"""Incremental updates read only the data their batch needs and avoid full table scans."""

from __future__ import annotations

import re
from functools import partialmethod

import pytest
from pyspark.sql.functions import col

from sheetmill.jobs.document_tables import TextIndex
from sheetmill.jobs.plan_tables import CurrentPlans
from sheetmill.operators import documents, joins
from sheetmill.plans import inputs
from sheetmill.scratch import materialize
from sheetmill.sinks.store import Commit
from sheetmill.sources.tables import read_table, read_tables
from sheetmill.streaming.workbooks import ClientTotalsJob
from tests.support.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("large_input")


@pytest.fixture
def scans(monkeypatch):
    """Return a function that lists the filters pushed down to each scan of a table during the test's commits."""
    plans = []

    def record_plan_and_write(commit, write, table, df, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(commit, table, df, **options)

    for name in ("write", "upsert"):
        monkeypatch.setattr(
            Commit, name, partialmethod(record_plan_and_write, getattr(Commit, name))
        )
    return lambda table: re.findall(
        rf"FileScan.*/{table}.*(PartitionFilters: .*), ReadSchema", "\n".join(plans)
    )


@pytest.mark.parametrize("most", [1_000, 2])
@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_filter_by_ids_is_exact_below_and_above_broadcast_limit(
    spark, monkeypatch, most, kind
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_IDS", most)
    df = materialize(
        spark.range(500).selectExpr(f"{kind}(nullif(id, 3)) AS key", "id"), "table"
    )
    for predicate in ("id % 7 = 3", "id IN (8, 9, 400)", "id = 3", "false"):
        assert_rows_equal(
            joins.filter_by_ids(df, df.filter(predicate).select("key")),
            df.filter(predicate),
        )


def test_pushed_range_filters_skip_only_large_id_gaps(spark):
    df = materialize(spark.range(5000), "table")
    filtered_df = joins.filter_by_ids(df, df.filter("id % 2 = 0 AND id % 4000 < 1000"))
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("GreaterThanOrEqual(id")
        == 2
    )
    assert filtered_df.count() == 1000


def test_index_update_pushes_down_file_id_filter(spark, odd_folder, tmp_path, scans):
    uploads, files, patients = inputs.read_upload_tables(spark, odd_folder)
    batch = documents.get_accepted_uploads(
        uploads.filter("file_id IN (5, 6)"), files, patients
    )
    TextIndex(spark, str(tmp_path)).update(materialize(batch, "batch"), files)
    (filters,) = scans("doc_files")
    assert (
        "GreaterThanOrEqual(file_id,5)" in filters
        and "LessThanOrEqual(file_id,6)" in filters
    )


def test_revision_merge_pushes_down_workbook_id_filter(
    spark, odd_folder, tmp_path, scans
):
    books = read_table(spark, odd_folder, "plan_books").filter("workbook_id = 2")
    CurrentPlans(spark, str(tmp_path)).merge(
        books, *inputs.read_lines_and_card(spark, odd_folder)
    )
    for table in ("plan_lines", "rate_lines"):
        assert scans(table) and all(
            "LessThanOrEqual(workbook_id,2)" in filters for filters in scans(table)
        )


def test_running_totals_read_only_clients_in_batch(spark, odd_folder, tmp_path, scans):
    lines, *lookup_tables = read_tables(
        spark, odd_folder, "plan_lines", "rate_lines", "plan_books"
    )
    job = ClientTotalsJob(str(tmp_path), *lookup_tables)
    for parity in (0, 1):
        job.apply(
            job.transform(lines.filter(col("row_idx") % 2 == parity)), f"batch-{parity}"
        )
    lookup_filters, rewrite_filters = scans("totals")
    assert "GreaterThanOrEqual(client_name" in lookup_filters
    assert all(
        "client_name_group" in filters for filters in (lookup_filters, rewrite_filters)
    )
