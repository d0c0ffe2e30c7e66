"""Test stored plan tables under out-of-order, duplicate and interrupted updates."""

from __future__ import annotations

import re

import pytest
from sheetmill.jobs.plan_tables import CurrentPlans
from sheetmill.plans import inputs
from sheetmill.plans.loads import MISSING_RATE_BACKFILL_SQL, REVISION_UPSERT_SQL
from sheetmill.sources.tables import read_table
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import write_tables
from tests.support.plans import executed_plans
from tests.support.rows import book, line


def test_merge_does_not_shuffle_or_sort_priced_rows(spark, tmp_path, large_input):
    lines = [line(workbook, 1, "dev", {"1": "8", "2": "4"}) for workbook in (1, 2, 3)]
    folder = write_tables(
        tmp_path,
        plan_books=[book(1, 1), book(2, 2), book(3, 1, saved=2)],
        plan_lines=lines,
    )
    table = CurrentPlans(spark, f"{tmp_path}/current", 1)
    books = read_table(spark, folder, "plan_books")
    table.merge(
        books.filter("workbook_id < 3"), *inputs.read_lines_and_card(spark, folder)
    )
    with executed_plans(spark) as plans:
        table.merge(books, *inputs.read_lines_and_card(spark, folder))
    shuffle_and_sort_inputs = re.findall(
        r"\) (?:Exchange|Sort)(?: \[.*)?\nInput .*", "".join(plans)
    )
    assert shuffle_and_sort_inputs and not any(
        "week_pos" in columns for columns in shuffle_and_sort_inputs
    )
    assert_rows_equal(
        table.rows().groupBy("project_id", "workbook_id").sum("hours"),
        [(1, 3, 12.0), (2, 2, 12.0)],
    )
