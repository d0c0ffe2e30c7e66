"""Tests for decoding individual .xlsx files. The XML is handwritten so a writer bug cannot mask a reader bug."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sheetmill.sources import file_tasks, xlsx
from tests.support.workbooks import (
    DOCUMENT_RELS_NS,
    SPREADSHEET_NS,
    archive,
    build_workbook_parts,
    build_relationships_xml,
)

STYLES = """
<numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/><numFmt numFmtId="165" formatCode='0.00" hrs"'/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
"""
STRINGS = """
<si><t xml:space="preserve"> plain </t></si>
<si><r><rPr><b/></rPr><t>rich </t></r><r><t>text</t></r><rPh><t>hint</t></rPh></si>
<si><t>line_x000D_break _x005F_x0041_</t></si>
"""


@pytest.fixture(params=["whole", "streamed"], autouse=True)
def reading(request, monkeypatch):
    """Run every test against both the in-memory (small file) and streaming (large file) code paths."""
    if request.param == "streamed":
        monkeypatch.setattr(xlsx, "SMALL_PART_BYTES", 0)
        monkeypatch.setattr(file_tasks, "BUFFERED_BYTES", 0)


def read(parts: dict[str, str], sheets=None, max_row=None) -> list[tuple]:
    """Decode a workbook with no large column gaps, asserting that every row is returned in dense form."""
    rows = list(file_tasks.decode_workbook(archive(parts), sheets, max_row))
    assert all(row[3] is None for row in rows)
    return [(*row[:3], list(row[4]), list(row[5]), *row[6:]) for row in rows]


@pytest.mark.parametrize(
    ("cell", "text", "kind"),
    [
        ('<c t="s"><v>0</v></c>', " plain ", "string"),
        ('<c t="s"><v>1</v></c>', "rich text", "string"),
        ('<c t="s"><v>2</v></c>', "line\rbreak _x0041_", "string"),
        (
            '<c t="inlineStr"><is><r><t>N</t></r><r><t>A</t></r></is></c>',
            "NA",
            "string",
        ),
        ('<c t="str"><f>A1&amp;"x"</f><v>a&amp;b</v></c>', "a&b", "string"),
        ("<c><f>1+1</f><v>2</v></c>", "2", "number"),
        ("<c><v>007</v></c>", "7", "number"),
        ("<c><v>40.0</v></c>", "40", "number"),
        ("<c><v>-0</v></c>", "0", "number"),
        ("<c><v>0.32000000000000001</v></c>", "0.32", "number"),
        ("<c><v>2.5E-7</v></c>", "0.00000025", "number"),
        ("<c><v>1E+21</v></c>", "1" + "0" * 21, "number"),
        ('<c s="3"><v>8.5</v></c>', "8.5", "number"),
        ('<c s="1"><v>45663</v></c>', "2025-01-06 00:00:00", "date"),
        ('<c s="2"><v>45663.99999999</v></c>', "2025-01-07 00:00:00", "date"),
        ('<c s="1"><v>1</v></c>', "1900-01-01 00:00:00", "date"),
        ('<c s="1"><v>61</v></c>', "1900-03-01 00:00:00", "date"),
        ('<c s="1"><v>1E+12</v></c>', "#VALUE!", "error"),
        ('<c t="d"><v>2025-01-06T08:30:00.700Z</v></c>', "2025-01-06 08:30:01", "date"),
        ('<c t="b"><v>0</v></c>', "False", "bool"),
        ('<c t="e"><v>#REF!</v></c>', "#REF!", "error"),
    ],
)
def test_decodes_cell_text_and_kind(cell, text, kind):
    assert read(build_workbook_parts({"S": f"<row>{cell}</row>"}, STRINGS, STYLES)) == [
        (1, "S", 1, [text], [kind], None, None)
    ]


def test_dates_follow_the_1904_epoch():
    parts = build_workbook_parts(
        {"S": '<row><c s="1"><v>44201.5</v></c></row>'},
        styles=STYLES,
        settings='<workbookPr date1904="true"/>',
    )
    assert read(parts)[0][3] == ["2025-01-06 12:00:00"]


def test_cell_position_uses_reference_or_defaults_to_next_position():
    rows_xml = """
    <row r="3"><c r="C3"><v>1</v></c><c><v>2</v></c><c r="F3" s="1"/><c r="G3"><f>A1</f></c></row>
    <row><c r="AA4"><v>3</v></c></row><row r="9"><c r="A9" t="inlineStr"><is><t/></is></c></row>
    """
    assert [row[2:4] for row in read(build_workbook_parts({"S": rows_xml}))] == [
        (3, [None, None, "1", "2"]),
        (4, [None] * 26 + ["3"]),
    ]


@pytest.mark.parametrize("cell", ['<c r="XFD1"><v>1</v></c>', '<c t="s"><v>0</v></c>'])
def test_memory_is_bounded_for_sparse_rows_and_long_shared_strings(cell):
    content = archive(
        build_workbook_parts(
            {"S": f"<row>{cell}</row>" * 20_000}, f"<si><t>{'x' * 30_000}</t></si>"
        )
    )
    tracemalloc.start()
    batches = file_tasks.decode_workbooks(
        iter([pa.record_batch({"id": [1], "content": [content]})]), None, None
    )
    batch_sizes = [(batch.num_rows, batch.nbytes) for batch in batches]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        sum(num_rows for num_rows, _ in batch_sizes) == 20_000
        and max(peak_bytes, *(num_bytes for _, num_bytes in batch_sizes)) < 32 * 2**20
    )


def test_sheets_are_read_in_tab_order_regardless_of_part_paths():
    row_xml = "<x:row><x:c><x:v>5</x:v></x:c></x:row>"
    sheet_xml = f'<x:worksheet xmlns:x="{SPREADSHEET_NS}"><x:sheetData>{row_xml}</x:sheetData></x:worksheet>'
    tabs_xml = '<sheet name="Hidden " state="hidden" r:id="r2"/><sheet name="Chart" r:id="r1"/>'
    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "/book/main.xml")),
        "book/main.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{tabs_xml}</sheets></workbook>',
        "book/_rels/main.xml.rels": build_relationships_xml(
            ("chartsheet", "../chart.xml"), ("worksheet", "/data/one.xml")
        ),
        "chart.xml": f'<chartsheet xmlns="{SPREADSHEET_NS}"/>',
        "data/one.xml": sheet_xml,
    }
    assert [row[:4] for row in read(parts)] == [
        (1, "Hidden ", 1, ["5"]),
        (2, "Chart", None, []),
    ]


def test_sheet_and_row_filters_drop_rows_but_list_every_sheet():
    rows_xml = '<row r="1"><c><v>1</v></c></row><row r="9"><c><v>9</v></c></row>'
    decoded_rows = read(
        build_workbook_parts({"A": rows_xml, "B": rows_xml}), sheets=["B"], max_row=5
    )
    assert [row[:4] for row in decoded_rows] == [(1, "A", None, []), (2, "B", 1, ["1"])]


# These sheets are intentionally corrupt.
@pytest.mark.parametrize(
    "damaged",
    [
        "<row><c>",
        '<row><c t="s"><v>99</v></c></row>',
        '<row><c r="ZZZZZZ1"><v>1</v></c></row>',
        f'<row r="{10**30}"><c><v>1</v></c></row>',
    ],
)
def test_any_corrupt_sheet_yields_one_error_and_no_data_rows(damaged):
    decoded_rows = read(
        build_workbook_parts(
            {"Sound": "<row><c><v>1</v></c></row>", "Damaged": damaged}
        ),
        sheets=["Sound"],
    )
    assert [row[:6] for row in decoded_rows] == [
        (None, None, None, [], [], "file_unreadable")
    ]


@pytest.mark.parametrize(
    ("code", "expected"),
    [
        ("yyyy-mm-dd", True),
        ("[$-409]h:mm AM/PM", True),
        ("[h]:mm", True),
        ("General", False),
        ('0 "days"', False),
        ("[Red]0.0\\h", False),
    ],
)
def test_detects_date_formats(code, expected):
    assert xlsx.is_date_format(code) == expected


@given(st.floats(allow_nan=False, allow_infinity=False))
def test_format_number_uses_plain_decimal_notation_and_round_trips(value):
    text = xlsx.format_number(value)
    assert float(text) == value and "e" not in text.lower() and not text.endswith(".0")
