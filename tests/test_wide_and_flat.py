"""Tests for pricing wide tables and flattening extra plan columns into output columns."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from sheetmill.errors import ColumnError, SheetmillError
from sheetmill.layout import Layout
from sheetmill.operators import flatten, pricing, workbooks
from sheetmill.operators.wide import price_wide
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import make_arrow_table
from tests.support.workbooks import (
    GOLDEN_COLUMNS,
    GOLDEN_ROWS,
    PLAN,
    RATES,
    to_sheet_rows,
    to_text_and_kind,
    make_golden_workbook,
)


def sheet_to_df(spark, sheet: dict, header_row: int):
    columns = [str(name) for name in sheet[header_row]]
    rows = [
        [
            to_text_and_kind(value)[0]
            for value in (row + [None] * len(columns))[: len(columns)]
        ]
        for row_idx, row in sheet.items()
        if row_idx > header_row
    ]
    return spark.createDataFrame(
        rows, ", ".join(f"c{col_idx} string" for col_idx in range(len(columns)))
    ).toDF(*columns)


def price_workbook_wide(spark, workbook: dict, **options):
    return price_wide(
        sheet_to_df(spark, workbook[PLAN], 29),
        sheet_to_df(spark, workbook[RATES], 4),
        **options,
    )


def test_wide_table_pricing_matches_golden_rows(spark):
    priced_df = price_workbook_wide(
        spark,
        make_golden_workbook(
            extra=[("2025-01-06 00:00:00", 4), ("Client_Name", "old"), ("Weeks", 3)]
        ),
        client_name="Acme",
    )
    assert priced_df.columns == [
        "role",
        "market_region",
        "department",
        "cost rate_x",
        "total hours",
        "2025-01-06",
        "client_name",
        "weeks",
        "week",
        "hours",
        "project_title",
        "level",
        "rate",
        "cost rate_y",
        "total_fees",
    ]
    assert_rows_equal(
        priced_df.withColumnRenamed("cost rate_y", "cost_rate").select(*GOLDEN_COLUMNS),
        GOLDEN_ROWS,
    )
    assert_rows_equal(
        priced_df.select("client_name", "project_title").distinct(),
        [("Acme", "Unknown Project")],
    )


def test_week_columns_and_join_keys_accept_any_type(spark):
    plan_df = spark.sql(
        "SELECT 'x' AS Role, 7 AS Market, 'd' AS Department, "
        "8 AS `1`, 1e7D AS `2`, double('NaN') AS `3`, true AS `4`, 0.5 AS `5`"
    )
    rate_card_df = spark.sql(
        "SELECT '7' AS market_region, 'd' AS department, 1 AS level, 'x' AS title, 2.5 AS rate, 1 AS `cost rate`"
    )
    assert_rows_equal(
        price_wide(plan_df, rate_card_df).select("week", "total_fees"),
        [("1", 20.0), ("2", 2.5e7), ("5", 1.25)],
    )


@pytest.mark.parametrize(
    ("book", "message"),
    [
        (make_golden_workbook(extra=[("Rate", 1)]), "reserved"),
        (make_golden_workbook(extra=[("market_region", "US")]), "repeats"),
        (
            make_golden_workbook(
                plan={
                    29: ["Role", "Market", "Department", "a", "b", "c", "d", "Week 1"]
                }
            ),
            "no week column",
        ),
        (
            make_golden_workbook(
                plan={29: ["Title", "Market", "Department", "a", "b", 1, 2, 3]}
            ),
            r"lacks \['role'\]",
        ),
        (
            make_golden_workbook(
                rates={
                    4: ["Market", "Department", "Level", "Title", "Rate", "Cost Rate"]
                }
            ),
            "rate card lacks",
        ),
    ],
)
def test_price_wide_rejects_invalid_columns(spark, book, message):
    with pytest.raises(ColumnError, match=message):
        price_workbook_wide(spark, book)


def test_plan_lines_and_rate_cards_require_join_keys(spark):
    for clean_fn in (pricing.clean_lines, pricing.card_rows):
        with pytest.raises(ColumnError, match="market_region"):
            clean_fn(spark.range(1))
    with pytest.raises(SheetmillError):
        Layout(keys=("team",))


def flat(spark, input_workbooks: list[dict], **options):
    sheet_rows_df = spark.createDataFrame(
        make_arrow_table(
            "sheet_rows",
            [
                row
                for workbook_id, workbook in enumerate(input_workbooks)
                for row in to_sheet_rows(workbook_id, workbook)
            ],
        )
    )
    accepted_df = workbooks.price_sheets(sheet_rows_df).verdicts.accepted
    flat_df = flatten.build_flat_rows(
        workbooks.rated_lines(sheet_rows_df, accepted_df), accepted_df, **options
    )
    return flat_df.filter("_row_idx = 30 AND week = '1'")


def test_column_names_are_resolved_per_workbook(spark):
    flat_df = flat(
        spark,
        [
            make_golden_workbook(),
            make_golden_workbook(extra=[("Level", "own")]),
            make_golden_workbook(extra=[("Level_Y", "mine")]),
        ],
    )
    assert_rows_equal(
        flat_df.select("_workbook_id", "level", "level_x", "level_y"),
        [(0, "Mid", None, None), (1, None, "own", "Mid"), (2, "Mid", None, "mine")],
    )
    assert flatten.OVERFLOW_COLUMN not in flat_df.columns


def test_passthrough_columns_are_cast_to_layout_types(spark):
    layout = Layout(
        column_types={
            "total hours": "double",
            "cost rate_y": "int",
            "start": "date",
            "days": "double",
        }
    )
    flat_df = flat(
        spark,
        [make_golden_workbook(extra=[("Start", datetime(2025, 1, 6)), ("Days", "8d")])],
        layout=layout,
    )
    assert_rows_equal(
        flat_df.select(*layout.column_types), [(12.5, 60, date(2025, 1, 6), None)]
    )


def test_overflow_contains_only_columns_with_name_collisions(spark):
    extra_columns = [
        ("Level", "a"),
        ("level_x", "b"),
        ("  ", "c"),
        ("_row_idx", "d"),
        ("${x}", "e"),
    ]
    row = flat(spark, [make_golden_workbook(extra=extra_columns)]).first()
    assert (row["level_x"], row[""], row["${x}"]) == ("a", "c", "e")
    assert row[flatten.OVERFLOW_COLUMN] == {"level_x": "b", "_row_idx": "d"}
