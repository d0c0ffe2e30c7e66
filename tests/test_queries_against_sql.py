"""Every query with a reference SQL statement returns exactly the same results as that statement."""

from __future__ import annotations

import sys
from functools import partial

import pytest

from sheetmill.plans import get_named_queries
from tests.support.compare import assert_matches_sql, connect_duckdb

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def check(spark, folder: str, name: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, folder), STATEMENTS[name], connect_duckdb(folder)
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, odd_folder, side_by_side, request, name):
    assert (
        connect_duckdb(odd_folder).sql(STATEMENTS[name]).fetchall()
    ), "the odd tables should give every query some rows"
    side_by_side(request, partial(check, spark, odd_folder))


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_with_large_input_settings(
    spark, odd_folder, large_input, settings, side_by_side, request, name
):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    side_by_side(request, partial(check, spark, odd_folder))


@pytest.mark.parametrize(
    "name",
    [
        "totals",
        "client_fee_rollup",
        "workbook_lineage",
        "load_receipt",
        "stream_link_audit",
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_folder, side_by_side, request, name):
    side_by_side(request, partial(check, spark, empty_folder))


@pytest.mark.parametrize(
    "name", ["totals", "near_miss_keys", "priced_sheets", "document_search"]
)
def test_matches_sql_on_sample_tables(spark, small_folder, side_by_side, request, name):
    side_by_side(request, partial(check, spark, small_folder))
