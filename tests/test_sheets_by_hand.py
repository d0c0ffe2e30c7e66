"""Test inspection and validation queries on synthetic sheets and lines against manually calculated results."""

from __future__ import annotations

from datetime import datetime

import pytest

from sheetmill.plans import get_named_queries
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import write_tables
from tests.support.rows import book, line, rate
from tests.support.workbooks import PLAN, RATES, CellError, to_sheet_rows

QUERIES = get_named_queries()

# Workbook 1 has dirty data throughout. Workbook 2 has no rate sheet, no week columns and two aliases for one column.
WORKBOOKS = {
    1: {
        "Notes": {35: ["NA", " x ", "N/A"], 36: [1]},
        RATES: {
            4: [" Title ", "Rate", "RATE"],
            5: ["dev", 10],
            6: ["dev", "TBD", CellError("#REF!")],
        },
        PLAN: {
            1: ["Client", "\N{NO-BREAK SPACE}Acme Ltd\t"],
            2: [None, "N/A"],
            29: ["Role", "Market", "Department", 1, 1, "02", datetime(2025, 1, 6)],
            31: ["dev", "NA", None, 8, None, 0, None, "far"],
        },
    },
    2: {
        f"{RATES} ": {},
        PLAN: {2: [None, "  "], 29: ["Market", "market_region", "Hours"]},
    },
}
COLUMN_NAMES = [
    "role",
    "market_region",
    "department",
    "1",
    "1.1",
    "02",
    "2025-01-06",
    "unnamed: 7",
]
HEADERS = ["Role", "Market", "Department", "1", "1", "02", "2025-01-06 00:00:00"]
CONFLICTING_COLUMNS = ["market_region", "market_region", "hours"]

# Workbook 2 has eleven roles on its rate card and no plan lines.
ROLES = ["Z", *"abcdefghij"]
PLAN_TABLES = {
    "plan_books": [book(1, 1)],
    "plan_lines": [
        line(1, 30, "dev", {"1": "$5", "2": " 2. "}),
        line(1, 31, "Dev", {"1": "-.5e1", "2": "NaN"}, market="NA"),
        line(1, 32, "idle", {"1": "-0", "2": "$5"}),
    ],
    "rate_lines": [
        rate(1, 5, "dev", "10"),
        rate(1, 6, "dev", "1,000"),
        *(rate(2, row, role, "10", market=None) for row, role in enumerate(ROLES)),
    ],
}
KEYS = ("market_region", "department", "role")
DEV = ("US", "Tech", "dev")
OTHER_DEV = (None, "Tech", "Dev")

EXPECTED = {
    "sheet_catalog": [
        (1, 1, "Notes", None, 3, 36),
        (1, 2, RATES, "rate", 3, 6),
        (1, 3, PLAN, "plan", 3, 31),
        (2, 1, f"{RATES} ", None, 2, 0),
        (2, 2, PLAN, "plan", 2, 29),
    ],
    "header_offset_scan": [
        (1, "rate", 5, 0, "role", "dev", "string"),
        (1, "rate", 5, 1, "rate", "10", "number"),
        (1, "rate", 6, 0, "role", "dev", "string"),
        (1, "rate", 6, 1, "rate", "TBD", "string"),
        (1, "plan", 31, 0, "role", "dev", "string"),
        (1, "plan", 31, 3, "1", "8", "number"),
        (1, "plan", 31, 5, "02", "0", "number"),
        (1, "plan", 31, 7, "unnamed: 7", "far", "string"),
    ],
    "raw_preview": [
        (1, 1, "Notes", 35, [None, " x "]),
        (1, 2, RATES, 4, [" Title ", "Rate", "RATE"]),
        (1, 2, RATES, 5, ["dev", "10"]),
        (1, 2, RATES, 6, ["dev", "TBD"]),
        (1, 3, PLAN, 1, ["Client", "\N{NO-BREAK SPACE}Acme Ltd\t"]),
        (1, 3, PLAN, 29, HEADERS),
        (1, 3, PLAN, 31, ["dev", None, None, "8", None, "0", None, "far"]),
        (2, 2, PLAN, 2, [None, "  "]),
        (2, 2, PLAN, 29, ["Market", "market_region", "Hours"]),
    ],
    "table_profile": [
        (1, 1, 0, None, 1, 1, ["number"], "number"),
        (1, 1, 1, None, 1, 1, ["string"], "string"),
        (1, 2, 0, "role", 2, 1, ["string"], "string"),
        (1, 2, 1, "rate", 2, 2, ["number", "string"], "mixed"),
        (1, 3, 0, "role", 1, 1, ["string"], "string"),
        (1, 3, 3, "1", 1, 1, ["number"], "number"),
        (1, 3, 5, "02", 1, 1, ["number"], "number"),
        (1, 3, 7, "unnamed: 7", 1, 1, ["string"], "string"),
    ],
    "plan_metadata": [(1, "Acme Ltd", "Unknown Project"), (2, "Unknown Client", "")],
    "normalize_headers": [
        (1, "rate", 0, " Title ", "role"),
        (1, "rate", 1, "Rate", "rate"),
        (1, "rate", 2, "RATE", "rate"),
        *(
            (1, "plan", i, *column)
            for i, column in enumerate(zip([*HEADERS, None], COLUMN_NAMES))
        ),
        *(
            (2, "plan", i, *column)
            for i, column in enumerate(
                zip(["Market", "market_region", "Hours"], CONFLICTING_COLUMNS)
            )
        ),
    ],
    "classify_periods": [
        (1, ["1", "02"], [*COLUMN_NAMES[:3], "1.1", "2025-01-06", "unnamed: 7"], 2),
        (2, [], CONFLICTING_COLUMNS, 0),
    ],
    "check_columns": [
        (
            1,
            "rate",
            False,
            [*KEYS[:2], "level", "cost rate"],
            ["rate"],
            [],
            ["role", "rate", "rate"],
        ),
        (1, "plan", True, [], [], [], COLUMN_NAMES),
        (
            2,
            "plan",
            False,
            ["department", "role"],
            ["market_region"],
            ["hours"],
            CONFLICTING_COLUMNS,
        ),
    ],
    "check_periods": [(1, True, 2, COLUMN_NAMES), (2, False, 0, CONFLICTING_COLUMNS)],
    "check_not_empty": [(1, True, ["02"]), (2, False, [])],
    "coerce_numeric": [
        ("hours", "$5", "rejected", None, 2),
        ("hours", " 2. ", "number", 2.0, 1),
        ("hours", "-.5e1", "number", -5.0, 1),
        ("hours", "NaN", "missing", None, 1),
        ("hours", "-0", "number", 0.0, 1),
        ("rate", "10", "number", 10.0, 12),
        ("rate", "1,000", "rejected", None, 1),
    ],
    "key_cardinality": [
        *((1, "plan", *count) for count in zip(KEYS, (1, 1, 2))),
        *((1, "rate", *count) for count in zip(KEYS, (1, 1, 1))),
        *((2, "plan", *count) for count in zip(KEYS, (0, 0, 0))),
        *((2, "rate", *count) for count in zip(KEYS, (0, 1, 11))),
    ],
    "key_samples": [
        *((1, side, "market_region", 1, "US", False) for side in ("plan", "rate")),
        *(
            (*workbook_side, "department", 1, "Tech", False)
            for workbook_side in [(1, "plan"), (1, "rate"), (2, "rate")]
        ),
        (1, "plan", "role", 1, "Dev", False),
        (1, "plan", "role", 2, "dev", False),
        (1, "rate", "role", 1, "dev", False),
        *(
            (2, "rate", "role", position, role, True)
            for position, role in enumerate(ROLES[:10], start=1)
        ),
    ],
    "head_sample": [
        (1, "rate_card", 1, None, 5, *DEV, None, None, 10.0, None),
        (1, "rate_card", 2, None, 6, *DEV, None, None, None, None),
        (1, "plan_long", 1, 31, None, *OTHER_DEV, "1", -5.0, None, None),
        (1, "plan_long", 2, 30, None, *DEV, "2", 2.0, None, None),
        (1, "priced", 1, 31, None, *OTHER_DEV, "1", -5.0, None, None),
        (1, "priced", 2, 30, 5, *DEV, "2", 2.0, 10.0, 20.0),
        (1, "priced", 3, 30, 6, *DEV, "2", 2.0, None, None),
        *(
            (
                2,
                "rate_card",
                row + 1,
                None,
                row,
                None,
                "Tech",
                ROLES[row],
                None,
                None,
                10.0,
                None,
            )
            for row in range(5)
        ),
    ],
    "unmatched_keys": [(1, 1, *OTHER_DEV, 0, 31)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    sheet_rows = [
        row for workbook in WORKBOOKS.items() for row in to_sheet_rows(*workbook)
    ]
    return write_tables(
        tmp_path_factory.mktemp("by-hand"), sheet_rows=sheet_rows, **PLAN_TABLES
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, side_by_side, request, name):
    side_by_side(
        request,
        lambda query: assert_rows_equal(QUERIES[query](spark, folder), EXPECTED[query]),
    )
