"""Synthetic workbooks, an .xlsx writer, and a naive reference reader that shares no code with the library.

A workbook is represented as a nested dict: sheet name -> row number -> cell values.
"""

from __future__ import annotations

import copy
import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.sax.saxutils import escape, quoteattr

import numpy as np

from sheetmill.layout import DEFAULT_LAYOUT

RATES = DEFAULT_LAYOUT.rate_sheet
PLAN = DEFAULT_LAYOUT.plan_sheet
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


class CellError(str):
    """The value of an Excel error cell."""


_GOLDEN = {
    RATES: {
        1: ["Master rates"],
        4: [
            " Market_Region ",
            "Department",
            "Level",
            "Title",
            "Rate",
            "Cost Rate",
            "Notes",
        ],
        5: ["US", "Design", "Mid", "Designer", 100, 60],
        6: ["US", "Tech", "Mid", "Engineer", 150, 90],
        7: ["US", "Tech", "Senior", "Engineer", 200, 120],
        8: [None, None, None, None, None, None, "see appendix"],
        9: ["UK", "Strategy", "Mid", "Planner", "TBD", 70],
        10: ["NA", "Media", "Mid", "Buyer", 80, 50],
    },
    PLAN: {
        1: ["Client", "  Acme  "],
        2: ["Project"],
        29: ["Role", "Market", "Department", "Cost Rate", "Total Hours", 1, 2, 3],
        30: ["Designer", "US", "Design", 55, 12.5, 8, 0, 4.5],
        31: ["Engineer", "US", "Tech", 95, 10, 10, None, "x"],
        32: ["Planner", "UK", "Strategy", 70, 5, None, 5, None],
        33: ["Buyer", "NA", "Media", 50, 4, 6, -2, None],
        34: ["designer", "US", "Design", 55, 3, 3, None, None],
    },
}

# Expected priced rows for the golden workbook, calculated by hand.
GOLDEN_COLUMNS = (
    "role",
    "market_region",
    "department",
    "week",
    "hours",
    "level",
    "rate",
    "cost_rate",
    "total_fees",
)
GOLDEN_ROWS = [
    ("Designer", "US", "Design", "1", 8.0, "Mid", 100.0, "60", 800.0),
    ("Designer", "US", "Design", "3", 4.5, "Mid", 100.0, "60", 450.0),
    ("Engineer", "US", "Tech", "1", 10.0, "Mid", 150.0, "90", 1500.0),
    ("Engineer", "US", "Tech", "1", 10.0, "Senior", 200.0, "120", 2000.0),
    ("Planner", "UK", "Strategy", "2", 5.0, "Mid", None, "70", None),
    ("Buyer", None, "Media", "1", 6.0, "Mid", 80.0, "50", 480.0),
    ("Buyer", None, "Media", "2", -2.0, "Mid", 80.0, "50", -160.0),
    ("designer", "US", "Design", "1", 3.0, None, None, None, None),
]


def make_golden_workbook(
    rates: dict | None = None, plan: dict | None = None, extra: list[tuple] = ()
) -> dict:
    """Copy the golden workbook, applying row overrides and adding `extra` plan columns from (header, value) pairs."""
    workbook = copy.deepcopy(_GOLDEN)
    for header, value in extra:
        for row_idx, row in workbook[PLAN].items():
            if row_idx >= 29:
                row.append(header if row_idx == 29 else value)
    workbook[RATES].update(rates or {})
    workbook[PLAN].update(plan or {})
    return workbook


def to_text_and_kind(value: object) -> tuple[str | None, str]:
    """Return the cell text and kind that a scan produces for a value."""
    if value is None:
        return None, "blank"
    kinds = {
        CellError: "error",
        str: "string",
        bool: "bool",
        int: "number",
        float: "number",
        datetime: "date",
    }
    return str(value), kinds[type(value)]


def to_sheet_rows(workbook_id: int, workbook: dict) -> list[tuple]:
    """Convert a workbook to rows of the `sheet_rows` table."""
    rows = []
    for sheet_idx, (name, sheet) in enumerate(workbook.items(), start=1):
        for row_idx, values in sheet.items() or [(None, [])]:
            cells = [to_text_and_kind(value) for value in values]
            rows.append(
                (
                    workbook_id,
                    sheet_idx,
                    name,
                    row_idx,
                    [text for text, _ in cells],
                    [kind for _, kind in cells],
                )
            )
    return rows


def archive(parts: dict[str, str]) -> bytes:
    """Return the bytes of a zip archive containing the given parts."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, text in parts.items():
            zip_file.writestr(name, text)
    return buffer.getvalue()


def build_relationships_xml(*relationships: tuple[str, str]) -> str:
    """Build a relationships part from (type, target) pairs, assigning the IDs `r1`, `r2` and so on."""
    elements = "".join(
        f'<Relationship Id="r{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(relationships, start=1)
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{elements}</Relationships>'


def build_workbook_parts(
    sheets: dict[str, str],
    shared_strings: str = "",
    styles: str = "",
    settings: str = "",
) -> dict[str, str]:
    """Build the package parts of a workbook from each sheet's row XML."""
    numbered_sheets = list(enumerate(sheets, start=1))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="r{n}"/>'
        for n, name in numbered_sheets
    )
    sheet_rels = [("worksheet", f"sheets/{n}.xml") for n, _ in numbered_sheets]
    return {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}">{settings}<sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            *sheet_rels,
            ("sharedStrings", "sharedStrings.xml"),
            ("styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{SPREADSHEET_NS}">{styles}</styleSheet>',
        **{
            f"xl/sheets/{n}.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheets[name]}</sheetData></worksheet>'
            for n, name in numbered_sheets
        },
    }


def _cell_xml(address: str, value: object) -> str:
    if isinstance(value, CellError):
        return f'<c r="{address}" t="e"><v>{value}</v></c>'
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value, {chr(13): "&#13;"})}</t></is></c>'
    if isinstance(value, bool):
        return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
    if isinstance(value, datetime):
        return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
    return f'<c r="{address}"><v>{value}</v></c>'


def _column_letters(col_idx: int) -> str:
    return (_column_letters(col_idx // 26 - 1) if col_idx >= 26 else "") + chr(
        ord("A") + col_idx % 26
    )


def to_xlsx_bytes(workbook: dict) -> bytes:
    """Serialize a workbook to .xlsx bytes."""

    def build_row_xml(row_idx: int, values: list) -> str:
        cells = (
            _cell_xml(f"{_column_letters(col_idx)}{row_idx}", value)
            for col_idx, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_idx}">{"".join(cells)}</row>'

    sheets = {
        name: "".join(build_row_xml(*row) for row in sorted(sheet.items()))
        for name, sheet in workbook.items()
    }
    return archive(
        build_workbook_parts(
            sheets, styles='<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'
        )
    )


def read_reference_sheet_rows(workbook_id: int, content: bytes) -> list[tuple]:
    """Parse a file into `sheet_rows` rows with a naive reference reader. Raises if it is not a valid workbook."""
    zip_file = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return minidom.parseString(
            zip_file.read("xl/" + part.removeprefix("/xl/"))
        ).getElementsByTagName(tag)

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target")
        for rel in find_elements("_rels/workbook.xml.rels", "Relationship")
    }
    has_shared_strings = "xl/sharedStrings.xml" in zip_file.namelist()
    shared_strings = (
        [get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    format_codes = {
        fmt.getAttribute("numFmtId"): fmt.getAttribute("formatCode")
        for fmt in find_elements("styles.xml", "numFmt")
    }
    format_ids = [
        style.getAttribute("numFmtId")
        for style in find_elements("styles.xml", "cellXfs")[0].childNodes
    ]
    uses_1904_epoch = any(
        props.getAttribute("date1904") == "1"
        for props in find_elements("workbook.xml", "workbookPr")
    )

    def parse_cell(cell) -> tuple[str, str]:
        cell_type = cell.getAttribute("t")
        raw = get_text(cell, "v")
        if cell_type in ("s", "inlineStr", "str"):
            return (
                shared_strings[int(raw)]
                if cell_type == "s"
                else raw or get_text(cell, "t")
            ), "string"
        if cell_type == "b":
            return str(raw == "1"), "bool"
        if cell_type == "e" or not raw:
            return raw, "error"
        format_id = format_ids[int(cell.getAttribute("s") or 0)]
        if format_id in ("14", "22") or "yy" in format_codes.get(format_id, ""):
            epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
            return (
                f"{epoch + timedelta(days=float(raw), seconds=0.5):%Y-%m-%d %H:%M:%S}",
                "date",
            )
        return np.format_float_positional(float(raw), trim="-"), "number"

    rows = []
    for sheet_idx, sheet in enumerate(find_elements("workbook.xml", "sheet"), start=1):
        grid: dict[int, dict[int, tuple]] = {}
        for cell in find_elements(targets[sheet.getAttribute("r:id")], "c"):
            letters, row_idx = re.fullmatch(
                r"([A-Z]+)(\d+)", cell.getAttribute("r")
            ).groups()
            col_idx = (
                sum(
                    (ord(letter) - 64) * 26**power
                    for power, letter in enumerate(reversed(letters))
                )
                - 1
            )
            if parse_cell(cell)[0]:
                grid.setdefault(int(row_idx), {})[col_idx] = parse_cell(cell)
        for row_idx, cells_by_col in grid.items() or [(None, {})]:
            cells = [
                cells_by_col.get(i, (None, "blank"))
                for i in range(max(cells_by_col, default=-1) + 1)
            ]
            rows.append(
                (
                    workbook_id,
                    sheet_idx,
                    sheet.getAttribute("name"),
                    row_idx,
                    [c[0] for c in cells],
                    [c[1] for c in cells],
                )
            )
    return rows
