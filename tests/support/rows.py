"""Factories for synthetic rows of the standard tables, so tests only specify the fields they need."""

from __future__ import annotations

from datetime import datetime

DAY = {day: datetime(2024, 1, day) for day in range(1, 32)}


def book(
    workbook_id: int,
    project_id: int,
    client: str | None = "Acme",
    saved: int | None = 1,
) -> tuple:
    return workbook_id, project_id, None, client, "Title", DAY.get(saved), DAY[1]


def line(
    workbook_id: int,
    row_number: int,
    role: str,
    weeks: dict[str, str],
    market: str | None = "US",
    **cells: str,
) -> tuple:
    optional_cells = (
        cells.get(name)
        for name in "- - - staff - discount override final - stated - -".split()
    )
    return (
        workbook_id,
        row_number,
        market,
        "Tech",
        role,
        *optional_cells,
        [{"week": week, "cell": cell} for week, cell in weeks.items()],
    )


def rate(
    workbook_id: int,
    row_number: int,
    role: str,
    amount: str,
    cost: str | None = None,
    market: str | None = "US",
) -> tuple:
    return workbook_id, row_number, market, "Tech", "Mid", role, amount, cost


def make_text_file_row(file_id: int, text: str) -> tuple:
    return file_id, f"files/{file_id}.txt", "text/plain", text.encode()


def make_upload_row(
    upload_id: int,
    doc_id: int,
    patient_id: int | None,
    file_id: int | None,
    day: int = 1,
    tags: list | None = None,
):
    return (
        upload_id,
        doc_id,
        patient_id,
        None,
        file_id,
        " Lab",
        tags,
        "fax",
        DAY[day],
        DAY[day],
    )


def make_request_row(
    request_id: int, caller_id: int, route: str, day: int = 1, **params: object
) -> tuple:
    return (
        request_id,
        caller_id,
        route,
        *map(params.get, ("patient", "q", "doc", "link")),
        DAY[day],
        DAY[day],
    )
