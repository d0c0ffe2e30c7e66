"""Test reports on small synthetic boundary cases against manually calculated results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from sheetmill.plans import get_named_queries
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import write_tables
from tests.support.rows import (
    DAY,
    book,
    line,
    rate,
    make_request_row,
    make_text_file_row,
    make_upload_row,
)

QUERIES = get_named_queries()

DEV = ("US", "Tech", "dev")

# Document 1 is reassigned from patient 1 to patient 2, and the only upload of document 3 references an unknown patient.
CLINIC_TABLES = {
    "patients": [(1, "north", None), (2, "north", None)],
    "doc_files": [
        make_text_file_row(file_id, text)
        for file_id, text in enumerate(
            ["old", "Fever, cough", "fever", "rash", "fever", "", ""], 1
        )
    ],
    "doc_uploads": [
        make_upload_row(1, 1, 1, 1, day=1, tags=["gone"]),
        *[make_upload_row(2, 1, 2, 2, day=2, tags=["Urgent ", "urgent", "", None])] * 2,
        make_upload_row(3, 2, 1, 3, day=3, tags=[" "]),
        make_upload_row(4, 3, 9, 4),
        make_upload_row(5, 4, 2, 5, day=4),
        make_upload_row(6, 4, 2, 99, day=5),
    ],
}

CASES = {
    "margin_cube": (
        {
            "plan_books": [book(1, 1), book(2, 1), book(3, 1, saved=None)],
            "plan_lines": [
                *(line(workbook, 1, "dev", {"1": "2"}) for workbook in (1, 2, 3)),
                line(2, 2, "dev", {"1": "3", "2": "-3"}, market="NA"),
                line(2, 3, "ops", {"1": "9"}),
            ],
            "rate_lines": [
                *(rate(workbook, 1, "dev", "100", "75") for workbook in (1, 2, 3)),
                rate(2, 2, "dev", "10", "5", market=None),
                rate(2, 3, "ops", "10", "TBD"),
            ],
        },
        [
            row
            for grouping_id, dimensions in enumerate(
                [("Tech", "Mid"), ("Tech", None), (None, "Mid"), (None, None)]
            )
            for row in [
                (grouping_id, "US", *dimensions, 2.0, 200.0, 150.0, 0.25),
                (grouping_id, None, *dimensions, 0.0, 0.0, 0.0, None),
                (grouping_id + 4, None, *dimensions, 2.0, 200.0, 150.0, 0.25),
            ]
        ],
    ),
    "override_impact": (
        {
            "plan_lines": [
                line(
                    1,
                    1,
                    "dev",
                    {"1": "2", "2": "1"},
                    final="90",
                    override="0",
                    discount="0.1",
                ),
                line(1, 2, "ops", {"1": "4"}, final="9", override="$9", discount="0"),
                line(1, 3, "ops", {"1": "5"}, final="10", discount="10%"),
                line(1, 4, "ops", {"1": "6"}, final="TBD"),
                line(1, 5, "ops", {"1": "0"}, final="10"),
                line(1, 6, "unknown", {"1": "7"}, final="10"),
            ],
            "rate_lines": [
                rate(1, 1, "dev", "100"),
                rate(1, 2, "dev", "200"),
                rate(1, 3, "ops", "10"),
                rate(1, 4, "ops", "TBD"),
            ],
        },
        [
            (1, "rate", 1, 6.0, 900.0, 540.0),
            (1, "discount", 1, 4.0, 40.0, 36.0),
            (1, "none", 1, 5.0, 50.0, 50.0),
        ],
    ),
    "master_reprice": (
        {
            "plan_lines": [
                line(1, 1, "dev", {"1": "2"}),
                line(1, 2, "ops", {"1": "3"}),
                line(1, 3, "qa", {"1": "5"}),
                line(2, 1, "dev", {"1": "7"}),
            ],
            "rate_lines": [
                rate(1, row, *cells)
                for row, cells in enumerate(
                    [
                        ("dev", "TBD"),
                        ("dev", "90"),
                        ("dev", "50"),
                        ("ops", "20"),
                        ("qa", "1"),
                    ]
                )
            ],
            "master_rates": [
                rate(0, 1, "dev", "100")[1:],
                rate(0, 2, "dev", "1")[1:],
                rate(0, 3, "ops", "20")[1:],
            ],
        },
        [(1, 10.0, 5.0, 240.0, 260.0, 2.0), (2, 7.0, 0.0, 0.0, 0.0, 0.0)],
    ),
    "weekly_burn": (
        {
            "plan_lines": [
                line(1, 1, "dev", {"10": "-1", "9": "2", "8": "0"}),
                line(1, 2, "ops", {"09": "4"}),
            ],
            "rate_lines": [rate(1, 1, "dev", "10"), rate(1, 2, "dev", "20")],
        },
        [
            (1, "09", 1, 4.0, 0.0, 4.0, 0.0),
            (1, "9", 2, 4.0, 60.0, 8.0, 60.0),
            (1, "10", 3, -2.0, -30.0, 6.0, 30.0),
        ],
    ),
    "revision_diff": (
        {
            "plan_books": [book(9, 1, saved=None), book(2, 1), book(3, 1), book(4, 2)],
            "plan_lines": [
                line(9, 1, "dev", {"1": "8", "2": "8", "3": "8", "4": "8"}),
                line(2, 5, "dev", {"1": "5", "2": "8.0005", "3": "8.002", "04": "8"}),
                line(2, 6, "dev", {"1": "3"}),
                line(4, 1, "dev", {"1": "1"}),
            ],
        },
        [
            (1, 2, 9, *DEV, "3", "changed", 8.0, 8.002),
            (1, 2, 9, *DEV, "4", "removed", 8.0, None),
            (1, 2, 9, *DEV, "04", "added", None, 8.0),
            (1, 3, 2, *DEV, "1", "removed", 8.0, None),
            (1, 3, 2, *DEV, "2", "removed", 8.0005, None),
            (1, 3, 2, *DEV, "3", "removed", 8.002, None),
            (1, 3, 2, *DEV, "04", "removed", 8.0, None),
        ],
    ),
    "rate_outliers": (
        {
            "rate_lines": [
                *(
                    rate(i, 1, "dev", text)
                    for i, text in enumerate(
                        ["0", "50", "90", "110", "200", "201", "TBD"]
                    )
                ),
                *(
                    rate(i, 2, "ops", text)
                    for i, text in enumerate(["10", "10", "10", "999", "TBD"])
                ),
            ]
        },
        [(0, 1, *DEV, "Mid", 0.0, 100.0, 6), (5, 1, *DEV, "Mid", 201.0, 100.0, 6)],
    ),
    "client_fee_rollup": (
        {
            "plan_books": [
                book(1, 1),
                book(2, 2, " Acme\n"),
                book(3, 3, "N/A"),
                book(4, 3, "Old", saved=None),
            ],
            "plan_lines": [
                line(workbook, 1, "dev", {"1": str(workbook)})
                for workbook in range(1, 6)
            ],
            "rate_lines": [rate(workbook, 1, "dev", "10") for workbook in (1, 2, 4, 5)],
        },
        [
            ("project", "Acme", 1, 1, 1.0, 10.0, 0),
            ("project", "Acme", 2, 1, 2.0, 20.0, 0),
            ("project", "Unknown Client", 3, 1, 3.0, 0.0, 1),
            ("client", "Acme", None, 2, 3.0, 30.0, 0),
            ("client", "Unknown Client", None, 1, 3.0, 0.0, 1),
            ("all", None, None, 3, 6.0, 30.0, 1),
        ],
    ),
    "top_clients_by_market": (
        {
            "plan_books": [book(i, i, client) for i, client in enumerate("aBcdef")],
            "plan_lines": [
                line(i, 1, "dev", {"1": text})
                for i, text in enumerate("9.004 9 8 7 6 6".split())
            ],
            "rate_lines": [rate(i, 1, "dev", "1") for i in range(6)],
        },
        [
            ("US", rank, client, 1, fees, 45.004)
            for rank, (client, fees) in enumerate(
                zip("Bacde", (9.0, 9.004, 8.0, 7.0, 6.0)), start=1
            )
        ],
    ),
    "fanout_overbilling": (
        {
            "plan_lines": [
                line(1, 1, "dev", {"1": "3", "2": "-1"}),
                line(1, 2, "ops", {"1": "5"}),
            ],
            "rate_lines": [
                rate(1, row, "dev", text)
                for row, text in enumerate(["10", "30", "TBD"])
            ],
        },
        [(1, 2, 7.0, 11.0, 80.0, 20.0, 60.0)],
    ),
    "null_key_matches": (
        {
            "plan_lines": [
                line(1, row, "dev", {"1": "3", "2": "1"}, market)
                for row, market in enumerate(["NA", None, "US"])
            ],
            "rate_lines": [
                rate(1, 1, "dev", "10", market="NA"),
                rate(1, 2, "dev", "TBD", market="#N/A"),
            ],
        },
        [
            (1, 0, 1, 1, True, 4.0, 40.0),
            (1, 0, 2, 1, False, 4.0, None),
            (1, 1, 1, 1, False, 4.0, 40.0),
            (1, 1, 2, 1, False, 4.0, None),
        ],
    ),
    "staff_overbooking": (
        {
            "plan_lines": [
                line(1, 1, "dev", {"1": "20", "2": "20", "3": "50"}, staff=" Kim"),
                line(
                    1, 2, "ops", {"1": "20.0005", "2": "20.5", "3": "-10"}, staff="KIM"
                ),
                line(1, 3, "dev", {"1": "99"}, staff="TBD"),
                line(2, 1, "dev", {"1": "30"}, staff="Kim"),
            ]
        },
        [(1, "kim", "2", 40.5, 2)],
    ),
    "stated_total_gaps": (
        {
            "plan_lines": [
                line(1, 1, "dev", {"1": "10", "2": "-2"}, stated="8.005"),
                line(1, 2, "dev", {"1": "10", "2": "-2"}, stated="7.98"),
                line(1, 3, "dev", {"1": "8d", "2": "N/A"}, stated="8"),
                line(1, 4, "dev", {"1": "8"}, stated="TBD"),
            ]
        },
        [(1, 2, 7.98, 8.0, 0), (1, 3, 8.0, 0.0, 1)],
    ),
    "rate_history": (
        {
            "plan_books": [book(day, 1, saved=day) for day in range(1, 6)],
            "rate_lines": [
                rate(i, 1, "dev", text)
                for i, text in enumerate(["10", "10.0", "TBD", "10", "12"], 1)
            ],
        },
        [
            (1, *DEV, "Mid", 1, 2, 10.0, DAY[1], DAY[3], False),
            (1, *DEV, "Mid", 4, 4, 10.0, DAY[4], DAY[5], False),
            (1, *DEV, "Mid", 5, 5, 12.0, DAY[5], None, True),
        ],
    ),
    "unused_rates": (
        {
            "plan_lines": [
                line(1, 1, "dev", {"1": "0", "2": "x"}),
                line(1, 2, "ops", {"1": "-1"}),
            ],
            "rate_lines": [
                rate(1, 1, "dev", "10"),
                rate(1, 2, "ops", "10"),
                rate(2, 1, "dev", "?"),
                (1, 3, *[""] * 6),
            ],
        },
        [(1, 1, *DEV, "Mid", 10.0), (2, 1, *DEV, "Mid", None)],
    ),
    "patient_access_audit": (
        {
            **CLINIC_TABLES,
            "api_requests": [
                *[make_request_row(1, 7, "search", day=3, patient=2)] * 2,
                make_request_row(2, 7, "document", day=1, doc=1),
                make_request_row(3, 7, "download", day=2, link=2),
                make_request_row(4, 8, "download", day=30, link=2),
                make_request_row(5, 8, "download", link=1),
                make_request_row(6, 8, "document", doc=3),
                make_request_row(7, 8, "search", patient=9),
                make_request_row(8, 8, "health", patient=1),
            ],
        },
        [(2, 7, 1, 1, 1, 1, DAY[1], DAY[3]), (2, 8, 0, 0, 1, 1, DAY[30], DAY[30])],
    ),
    "search_misses": (
        {
            **CLINIC_TABLES,
            "api_requests": [
                make_request_row(request_id, 7, "search", patient=patient, q=query)
                for request_id, (patient, query) in enumerate(
                    [
                        (2, "fever cough"),
                        (1, "COUGH-fever"),
                        (1, "fever, cough cough"),
                        (1, "fever"),
                        (1, "old"),
                    ]
                    + [(2, "old"), (9, "rash"), (1, "?!"), (1, None)]
                )
            ],
        },
        [("cough fever", 3, 2, 1, False), ("old", 2, 2, 2, True)],
    ),
    "document_tag_counts": (
        CLINIC_TABLES,
        [
            ("north", "lab", "urgent", 1, 1, DAY[2]),
            ("north", "lab", None, 2, 2, DAY[4]),
        ],
    ),
    "document_lookup": (
        {
            **CLINIC_TABLES,
            "api_requests": [
                make_request_row(i, 7, "document", doc=doc)
                for i, doc in enumerate([4, 3, None])
            ],
        },
        [
            (
                0,
                4,
                True,
                2,
                " Lab",
                None,
                "files/5.txt",
                DAY[4],
                DAY[1] + timedelta(minutes=10),
            ),
            (1, 3, False, *[None] * 6),
            (2, None, False, *[None] * 6),
        ],
    ),
    "stored_file_audit": (
        CLINIC_TABLES,
        [
            (1, "superseded", 1, 3, 1, 0),
            (2, "current", 1, 12, 2, 1),
            (3, "current", 1, 5, 3, 2),
            (4, "rejected", 1, 4, 4, 0),
            (5, "current", 1, 5, 3, 2),
            (6, "orphan", 0, 0, 6, 0),
            (7, "orphan", 0, 0, 7, 0),
            (99, "lost", 1, None, None, None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(
    spark, tmp_path_factory, side_by_side, request, name
):
    def check_report(report: str) -> None:
        tables, expected = CASES[report]
        assert_rows_equal(
            QUERIES[report](
                spark, write_tables(tmp_path_factory.mktemp(report), **tables)
            ),
            expected,
        )

    side_by_side(request, check_report)
