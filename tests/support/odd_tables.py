"""Small versions of the standard tables, filled with edge-case rows.

All data is synthetic, including the clients, staff, patients, patient documents and corrupt files.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from sheetmill.sources.tables import SCHEMAS
from tests.support.workbooks import (
    PLAN,
    RATES,
    CellError,
    archive,
    to_xlsx_bytes,
    to_sheet_rows,
    make_golden_workbook,
)

NEW_YEAR = datetime(2024, 1, 1)
NBSP = "\N{NO-BREAK SPACE}"

MARKETS = ["US", "US", "US", "us", " US", "NA", "#N/A", None, "", "Québec"]
DEPARTMENTS = ["Design", "Design", "Design", f"design{NBSP}", None]
ROLES = [
    "Analyst",
    "Analyst",
    "Analyst",
    "analyst",
    " Analyst\t",
    "Analist",
    "Anlyst",
    "Analysts",
    "Aanlyst",
    "Analyste",
    "Éditeur",
    "Editeur",
    "Éditéur",
    "a",
    "b",
    "ab",
    "😀",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    " ",
    "None",
    None,
    None,
]
HOURS = [
    "8",
    "8",
    "37.5",
    "40",
    "0",
    "-0",
    "-8",
    " 8 ",
    "\t4\n",
    "5.",
    ".5",
    "+6",
    "1e1",
    "1E-400",
    "1e999",
    "8d",
    "0x1p3",
    "inf",
    "NaN",
    "1,000",
    "$5",
    "-",
    ".",
    "1.2.3",
    "1-2",
    f"8{NBSP}",
    "\x018",
    "٨",
    "N/A",
    "",
    " ",
    None,
    None,
]
RATE_TEXTS = [
    "100",
    "100",
    "100",
    "110",
    "120.5",
    " 90 ",
    "1000",
    "0",
    "-5",
    "TBD",
    "$150",
    "1e999",
    "NaN",
    "",
    None,
]
CLIENTS = [
    "Acme",
    " acme ",
    "ACME",
    f"Acme{NBSP}",
    "Bolt",
    'Cog, "Inc"\nLtd',
    "Dyn",
    "Ébène",
    "  ",
    "N/A",
    " N/A",
    None,
]
WORDS = [
    "fever",
    "Fever",
    "X-ray",
    "b12",
    "2.5",
    "naïve",
    "NAÏVE",
    "осмотр",
    "検査",
    "🩺",
    "the",
    "the",
    "feverish",
    "_",
]

_HEADER = ["Role", "Market", "Department", "Cost Rate", "Total Hours", 1, 2, 3]

# Pairs of (first validation rule that fails, workbook). The rule is None for valid workbooks.
WORKBOOKS = [
    (None, make_golden_workbook()),
    (None, make_golden_workbook()),
    (
        None,
        {
            PLAN: make_golden_workbook()[PLAN],
            "Notes": {},
            RATES: make_golden_workbook(
                rates={5: ["US", "Design", None, "Designer", 7, None]}
            )[RATES],
        },
    ),
    (
        None,
        {
            PLAN: make_golden_workbook()[PLAN],
            RATES: {4: make_golden_workbook()[RATES][4]},
        },
    ),
    (
        None,
        make_golden_workbook(
            plan={
                1: [None, "   "],
                2: [None, 123],
                36: [None, None, None, None, None, 99],
                37: [None, "NA"],
            }
        ),
    ),
    (
        None,
        make_golden_workbook(
            plan={
                1: [None, CellError("#REF!")],
                2: [None, ' a, "b"\r\nc\\ '],
                35: ["x", None, None, 1, 1, CellError("5")],
            }
        ),
    ),
    (
        None,
        make_golden_workbook(
            extra=[
                (1, 7),
                (1, 7),
                ("04", 2),
                (2025, " 3 "),
                (1.5, 1),
                (-1, 1),
                ("Week 4", -6),
                ("wk5", "x"),
            ]
        ),
    ),
    (
        None,
        make_golden_workbook(
            extra=[
                (datetime(2025, 1, 6), 4),
                (datetime(2025, 1, 6), 4),
                (None, "stray"),
                ("NA", True),
            ]
        ),
    ),
    (
        None,
        make_golden_workbook(
            extra=[
                ("Level", "L1"),
                ("Client_Name", "other"),
                ("total_fees", 1),
                ("Total Fees", 2),
            ]
        ),
    ),
    (
        None,
        make_golden_workbook(
            extra=[
                ("Disc. % Override", 0.1),
                ("Name\n(optional)", "N/A"),
                ("a`b", "c"),
                ("Workbook_ID", "w"),
            ]
        ),
    ),
    (
        None,
        make_golden_workbook(
            plan={
                29: [
                    f" ROLE{NBSP}",
                    "Market_Region",
                    "department\n",
                    "Team",
                    None,
                    3,
                    2,
                    1,
                ]
            }
        ),
    ),
    (
        "rate_sheet_missing",
        {
            RATES.lower(): make_golden_workbook()[RATES],
            f"{PLAN} ": make_golden_workbook()[PLAN],
        },
    ),
    ("plan_sheet_missing", {RATES: {}, "Other": {2: [None, "NA", "x", None], 36: [1]}}),
    ("rate_columns", {RATES: {}, PLAN: {}}),
    (
        "rate_columns",
        make_golden_workbook(
            rates={4: ["Market", "Department", "Level", "Title", "Rate", "Cost Rate"]}
        ),
    ),
    (
        "rate_columns",
        make_golden_workbook(
            rates={
                4: [
                    "Market_Region",
                    "Department",
                    "Level",
                    "Title",
                    "Rate",
                    "Cost Rate",
                    "Role",
                ]
            }
        ),
    ),
    ("no_weeks", {RATES: make_golden_workbook()[RATES], PLAN: {}}),
    ("no_weeks", make_golden_workbook(plan={29: [], 30: _HEADER})),
    (
        "no_weeks",
        make_golden_workbook(
            plan={29: [*_HEADER[:5], datetime(2025, 1, 6), "Week 2", "٣"]}
        ),
    ),
    ("plan_columns", make_golden_workbook(plan={29: ["Title", *_HEADER[1:]]})),
    ("plan_columns", make_golden_workbook(extra=[("1", 5)])),
    (
        "plan_columns",
        make_golden_workbook(
            extra=[("Hours", 5), ("Rate", 5), ("_merge", 5), ("market_region", "US")]
        ),
    ),
    ("plan_columns", make_golden_workbook(extra=[("Unnamed: 9", 5), (None, 5)])),
    (
        "no_hours",
        make_golden_workbook(
            plan={
                row: ["x", "US", "Tech", 5, 5, 0, "8d", CellError("7")]
                for row in range(30, 35)
            }
        ),
    ),
    ("rate_collision", make_golden_workbook(extra=[("Rate", 5)])),
]

BAD_FILES = [
    ("file_missing", None),
    ("file_unreadable", b""),
    ("file_unreadable", to_xlsx_bytes(make_golden_workbook())[:400]),
    ("file_unreadable", b"Role;Market;1\r\n"),
    ("file_unreadable", archive({"notes.xml": "<note/>"})),
]


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the declared schema of the named standard table."""
    columns = SCHEMAS[name].replace(
        "array<struct<week string, cell string>>", "struct(week string, cell string)[]"
    )
    connection = duckdb.connect()
    connection.sql(
        f"CREATE TABLE shape ({columns.replace('array<string>', 'string[]').replace('_ntz', '')})"
    )
    schema = connection.table("shape").to_arrow_table().schema
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all standard tables to `folder` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _make_plan_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice

    def make_join_key() -> tuple:
        return choice(MARKETS), choice(DEPARTMENTS), choice(ROLES)

    def make_rate_card_row() -> tuple:
        market, department, role = make_join_key()
        populated_row = (
            market,
            department,
            choice(["Mid", "Mid", "Mid", "Lead", "n/a"]),
            role,
            choice(RATE_TEXTS),
            choice(RATE_TEXTS),
        )
        return choice(
            [populated_row] * 12
            + [
                (None, "", "NA", None, None, "nan"),
                (None, None, None, None, "75", "30"),
            ]
        )

    def make_plan_line(workbook_id: int, row_number: int) -> tuple:
        labels = choice(
            [
                ["1", "2", "3"],
                ["9", "10", "09", "202407"],
                ["1", "1", "2", "1"],
                ["9" * 25, "0"],
                [],
            ]
        )
        weeks = [{"week": label, "cell": choice(HOURS)} for label in labels]
        staff_name = choice(["Sam Oak", " sam oak", "Lee", "TBD", " ", None])
        rates = [choice(["0.1", "95", None, None, "x"]) for _ in range(5)]
        join_key = choice([make_join_key()] * 9 + [(None, None, None)])
        return (
            workbook_id,
            row_number,
            *join_key,
            choice(["Build", "null"]),
            None,
            "",
            staff_name,
            *rates,
            choice(HOURS),
            None,
            "n" * 3000,
            weeks,
        )

    def pick_date() -> datetime:
        return NEW_YEAR + timedelta(days=choice([0, 50, 91, 91, 200, 366]))

    lines = [
        make_plan_line(workbook_id, 30 + i)
        for workbook_id in range(1, 21)
        for i in range(250 if workbook_id == 1 else 22)
    ]
    rates = [
        (workbook_id, 5 + i, *make_rate_card_row())
        for workbook_id in [1, *range(3, 23)]
        for i in range(45)
    ]
    # Workbook 30 duplicates workbook 5. Workbook 31 is the same, except that one value is shifted to the adjacent column.
    lines += [(30, *row[1:]) for row in lines if row[0] == 5]
    lines += [(31, *row[1:6], row[7], row[6], *row[8:]) for row in lines if row[0] == 5]
    rates += [
        (duplicate_id, *row[1:])
        for duplicate_id in (30, 31)
        for row in rates
        if row[0] == 5
    ]
    parent_ids = {1: None, 2: 999, 20: 21, 21: 22, 22: 20, 23: 22, 24: 24}
    workbooks = [
        (
            workbook_id,
            choice([1, 1, 1, 2, 3, workbook_id, workbook_id]),
            parent_ids.get(workbook_id, workbook_id - 1),
            choice(CLIENTS),
            choice(CLIENTS),
            choice([pick_date(), pick_date(), None]),
            pick_date(),
        )
        for workbook_id in range(1, 31)
        if workbook_id != 17
    ]
    master_rates = [(i, *make_rate_card_row()) for i in range(80)]
    return {
        "plan_lines": lines,
        "rate_lines": rates,
        "plan_books": workbooks,
        "master_rates": master_rates,
    }


def _make_document_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    texts = [
        " ".join(rng.choices(WORDS, k=choice([1, 3, 8, 70]))).encode()
        for _ in range(30)
    ]
    contents = [
        *texts,
        b"",
        b" ?! ",
        b"caf\xe9 fever",
        b"\xed\xa0\x80",
        ("word " * 20_000 + "needle").encode(),
    ]
    files = [
        (
            file_id,
            f"in/{file_id}",
            choice(["text/plain"] * 9 + [None, "TEXT/PLAIN"]),
            content,
        )
        for file_id, content in enumerate(contents)
    ]
    patient_ids = [1, 1, 1, 1, 2, 3, 4, 99, None]

    def make_upload(upload_id: int) -> tuple:
        created_at = NEW_YEAR + timedelta(
            days=choice([0, 1, 90, 91, 200]), microseconds=choice([0, 0, -1])
        )
        tags = choice(
            [None, [], [None], ["Signed", " signed", ""], ["urgent", "signed", None]]
        )
        return (
            upload_id,
            choice(range(70)),
            choice(patient_ids),
            choice([1, 2, 3, 99, None]),
            choice([*range(len(files)), 99, None]),
            choice(["lab", "LAB ", "referral", "", None]),
            tags,
            choice(["scanner", "Scanner", None]),
            created_at,
            created_at
            + choice(
                [
                    timedelta(0),
                    timedelta(hours=1),
                    timedelta(hours=1, microseconds=1),
                    timedelta(days=200),
                ]
            ),
        )

    def make_request(request_id: int) -> tuple:
        timestamp = NEW_YEAR + timedelta(
            minutes=choice([0, 5, 10, 20]), microseconds=choice([0, 0, 1])
        )
        search_query = choice(
            [", ".join(rng.choices(WORDS, k=choice([1, 1, 2, 3])))] * 6
            + ["needle", "unheard fever", "?!", "", None]
        )
        route = choice(["search", "search", "document", "download", "health"])
        return (
            request_id,
            choice([1, 1, 2, 3]),
            route,
            choice(patient_ids),
            search_query,
            choice([*range(75), None]),
            choice([*range(60), None]),
            timestamp,
            timestamp,
        )

    uploads = [make_upload(i) for i in range(160)]
    requests = [make_request(i) for i in range(400)]
    return {
        "patients": [
            (1, "north", None),
            (2, "north", NEW_YEAR),
            (3, "south", None),
            (4, "south", None),
            (5, "west", None),
        ],
        "encounters": [(1, 1, None), (2, 2, NEW_YEAR), (3, 99, None)],
        "doc_files": files,
        "doc_uploads": uploads + rng.choices(uploads, k=40),
        "api_requests": requests + rng.choices(requests, k=100),
    }


def _make_workbook_tables() -> dict[str, list[tuple]]:
    contents = [to_xlsx_bytes(workbook) for _, workbook in WORKBOOKS] + [
        content for _, content in BAD_FILES
    ]
    files = [
        (
            i,
            i // 2,
            f"inbox/_{i}.xlsx",
            NEW_YEAR + timedelta(days=200 * (i % 2)),
            content,
        )
        for i, content in enumerate(contents)
    ]
    rows = [
        row
        for i, (_, workbook) in enumerate(WORKBOOKS)
        for row in to_sheet_rows(i, workbook)
    ]
    rows += [
        (0, 2, PLAN, 40, ["", "x", None, "", "", "7", "", "", "", ""], [None] * 10),
        (0, 3, "Loose", 1, ["y"], [None]),
    ]
    return {"workbook_files": files, "sheet_rows": rows}


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write all standard tables to `folder`, with the data skewed towards one workbook, project, patient and caller."""
    rng = random.Random(seed)
    return write_tables(
        folder,
        **_make_plan_tables(rng),
        **_make_document_tables(rng),
        **_make_workbook_tables(),
    )
