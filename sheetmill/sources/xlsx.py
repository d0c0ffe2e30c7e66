"""Parse cell text from the bytes of an .xlsx file (ECMA-376).

This module handles only unzipping and decoding, which Spark has no built-in for. DataFrame operators
interpret the cell values. It imports nothing from the package so that it can be serialized and sent to
executors with the task.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial
from itertools import islice
from xml.etree.ElementTree import Element, fromstring, iterparse

MAX_COLUMNS = 16_384

# Parts up to this size are parsed in one call, which is faster. Larger ones are streamed.
SMALL_PART_BYTES = 4 * 2**20

# Shared string tables up to HELD_STRING_BYTES are loaded in full. For larger tables, strings are cached only for a
# lookahead window of up to CELLS_AHEAD cells, which shrinks if its strings exceed HELD_STRING_BYTES.
HELD_STRING_BYTES = 16 * 2**20
CELLS_AHEAD = 2**18

# IDs of the built-in date and time number formats.
DATE_FORMAT_IDS = frozenset(
    [*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)]
)

_FORMAT_LITERAL = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_")

SheetRow = tuple[int, dict[int, tuple[str, str]]]


def _local_name(name: str) -> str:
    return name.rpartition("}")[2]


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _extract_rich_text(item: Element) -> str:
    """Return a string item's plain text or concatenated rich text runs, excluding phonetic hints."""
    namespace = item.tag[:-2]
    text = item.findtext(namespace + "t") or ""
    for run in item.findall(namespace + "r"):
        text += run.findtext(namespace + "t") or ""
    return _unescape(text)


class _ColumnIndexCache(dict):
    """Maps column letters to zero-based indices, computed on first access."""

    def __missing__(self, letters: str) -> int:
        index = 0
        for letter in letters.upper():
            index = index * 26 + ord(letter) - ord("A") + 1
        if not 0 < index <= MAX_COLUMNS:
            raise ValueError(f"no such column: {letters}")
        self[letters] = index - 1
        return index - 1


def is_date_format(format_code: str) -> bool:
    """Return whether a custom number format has a date or time field outside its literal text."""
    return (
        re.search(
            "[dmyhs]", _FORMAT_LITERAL.sub("", format_code).split(";")[0], re.IGNORECASE
        )
        is not None
    )


def format_number(value: float) -> str:
    """Format `value` as the shortest plain decimal that round-trips, omitting the fractional part for integers."""
    text = repr(value + 0.0)
    return format(Decimal(text), "f") if "e" in text else text.removesuffix(".0")


def format_serial_date(serial: float, epoch_1904: bool) -> str:
    """Format an Excel serial date as `yyyy-MM-dd HH:mm:ss`, rounded to the nearest second."""
    if epoch_1904:
        epoch = datetime(1904, 1, 1)
    else:
        # The 1900 date system incorrectly treats 1900 as a leap year, counting 29 February as day 60.
        epoch = datetime(1899, 12, 31 if 0 < serial < 60 else 30)
    return (epoch + timedelta(seconds=round(serial * 86_400))).isoformat(" ", "seconds")


def resolve_shared_strings(
    references: Iterator[int], iter_table: Callable[[], Iterator[Element]]
) -> Iterator[str]:
    """Yield the shared string for each reference by streaming a table that is too large to load into memory.

    References are resolved one window at a time. Spreadsheets index strings in order of first use, so the scan
    usually resumes where the previous window stopped and restarts only for an earlier string that is not cached.
    """
    window: list[int] = []
    cache: dict[int, str] = {}
    items, scan_position = enumerate(iter_table()), 0
    while window := window + list(islice(references, CELLS_AHEAD - len(window))):
        window_size, required_indices = len(window), set(window)
        cache = {
            index: text for index, text in cache.items() if index in required_indices
        }
        cache_size = sum(map(len, cache.values()))
        if any(
            index < scan_position and index not in cache for index in required_indices
        ):
            items = enumerate(iter_table())
        while len(cache) < len(required_indices):
            index, item = next(items, (None, None))
            if item is None:
                raise IndexError("a cell refers to a string that the workbook lacks")
            scan_position = index + 1
            if index in required_indices and index not in cache:
                cache[index] = _extract_rich_text(item)
                cache_size += len(cache[index])
            while cache_size > HELD_STRING_BYTES and window_size > 1:
                window_size //= 2
                required_indices = set(window[:window_size])
                cache = {
                    index: text
                    for index, text in cache.items()
                    if index in required_indices
                }
                cache_size = sum(map(len, cache.values()))
        yield from map(cache.__getitem__, window[:window_size])
        window = window[window_size:]


class Workbook:
    """An open .xlsx file. Invalid workbooks raise on construction or while rows are read."""

    def __init__(self, content: bytes) -> None:
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        self.inflated_size = sum(entry.file_size for entry in self._archive.infolist())
        workbook_part = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        relationships = self._links(workbook_part)
        self.sheets: list[tuple[str, str]] = []
        for sheet in self._elements(workbook_part, "sheet"):
            attributes = {_local_name(name): value for name, value in sheet.items()}
            self.sheets.append(
                (_unescape(attributes["name"]), relationships[attributes["id"]][1])
            )
        if not self.sheets:
            raise ValueError("the archive holds no workbook")
        self._epoch_1904 = any(
            settings.get("date1904") in ("1", "true")
            for settings in self._elements(workbook_part, "workbookPr")
        )
        parts = dict(relationships.values())
        self._string_table = partial(self._optional, parts.get("sharedStrings"), "si")
        strings_info = self._archive.NameToInfo.get(parts.get("sharedStrings"))
        is_large = strings_info and strings_info.file_size > HELD_STRING_BYTES
        self._strings = (
            None
            if is_large
            else [_extract_rich_text(item) for item in self._string_table()]
        )
        self._date_styles = self._read_date_styles(parts.get("styles"))

    def rows(self, part: str) -> Iterator[SheetRow]:
        """Yield `(row number, {column index: (text, kind)})` for a sheet, skipping blank cells and empty rows."""
        row_idx = 0
        column_indices = _ColumnIndexCache()
        lookup_string = self._shared_strings(part)
        for row in self._elements(part, "row"):
            namespace = row.tag.removesuffix("row")
            row_idx = int(row.get("r") or row_idx + 1)
            cells, col_idx = {}, -1
            for cell in row.findall(namespace + "c"):
                address = cell.get("r")
                col_idx = (
                    column_indices[address.rstrip("0123456789")]
                    if address
                    else col_idx + 1
                )
                if (value := self._value(cell, namespace, lookup_string))[0]:
                    cells[col_idx] = value
            if cells:
                if not 0 < row_idx < 2**31:
                    raise ValueError(f"no such row: {row_idx}")
                yield row_idx, cells

    def _shared_strings(self, part: str) -> Callable[[int], str]:
        """Return a lookup function that must be called once per shared string cell, in sheet order."""
        if self._strings is not None:
            return self._strings.__getitem__
        references = (
            int(text)
            for row in self._elements(part, "row")
            for cell in row.findall(row.tag.removesuffix("row") + "c")
            if cell.get("t") == "s"
            and (text := cell.findtext(row.tag.removesuffix("row") + "v"))
        )
        strings = resolve_shared_strings(references, self._string_table)
        return lambda _: next(strings)

    def _value(
        self, cell: Element, namespace: str, lookup_string: Callable[[int], str]
    ) -> tuple[str | None, str]:
        cell_type = cell.get("t", "n")
        text = cell.findtext(namespace + "v")
        if not text:
            item = cell.find(namespace + "is")
            return (None if item is None else _extract_rich_text(item)), "string"
        if cell_type == "n":
            if cell.get("s", "0") not in self._date_styles:
                is_plain_integer = len(text) < 16 and text.isdigit() and text[0] != "0"
                return (
                    text if is_plain_integer else format_number(float(text))
                ), "number"
            try:
                return format_serial_date(float(text), self._epoch_1904), "date"
            except OverflowError:
                return "#VALUE!", "error"
        if cell_type == "s":
            return lookup_string(int(text)), "string"
        if cell_type == "b":
            return str(text.strip() in ("1", "true")), "bool"
        if cell_type == "d":
            timestamp = datetime.fromisoformat(
                text if "-" in text[:5] else f"1899-12-31T{text.lstrip('T')}"
            )
            return (timestamp.replace(tzinfo=None) + timedelta(seconds=0.5)).isoformat(
                " ", "seconds"
            ), "date"
        return _unescape(text), "error" if cell_type == "e" else "string"

    def _elements(self, part: str, name: str) -> Iterator[Element]:
        """Yield elements with the local name `name`, in whichever namespace the part uses. Large parts are streamed."""
        if self._archive.getinfo(part).file_size <= SMALL_PART_BYTES:
            root = fromstring(self._archive.read(part))
            yield from root.iter(root.tag.removesuffix(_local_name(root.tag)) + name)
            return
        with self._archive.open(part) as stream:
            ancestors, match_depth = [], 0
            for event, element in iterparse(stream, ("start", "end")):
                is_match = (
                    element.tag.endswith(name) and _local_name(element.tag) == name
                )
                if event == "start":
                    ancestors.append(element)
                    match_depth += is_match
                    continue
                ancestors.pop()
                match_depth -= is_match
                if is_match:
                    yield element
                # Detach the element to bound memory use: a cleared element would still be referenced by its parent.
                if ancestors and not match_depth:
                    ancestors[-1].remove(element)

    def _optional(self, part: str | None, name: str) -> Iterator[Element]:
        return (
            self._elements(part, name) if part in self._archive.NameToInfo else iter(())
        )

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Return a part's relationships as a mapping from ID to (type, target part)."""
        folder, name = posixpath.split(part)
        return {
            rel.get("Id"): (
                rel.get("Type", "").rpartition("/")[2],
                posixpath.normpath(
                    posixpath.join(folder, rel.get("Target", ""))
                ).lstrip("/"),
            )
            for rel in self._optional(
                posixpath.join(folder, "_rels", name + ".rels"), "Relationship"
            )
        }

    def _read_date_styles(self, part: str | None) -> set[str]:
        """Return the indices of date-formatted cell styles, as strings matching a cell's `s` attribute."""
        is_date = dict.fromkeys(DATE_FORMAT_IDS, True)
        for formats in self._optional(part, "numFmts"):
            is_date.update(
                {
                    int(fmt.get("numFmtId")): is_date_format(fmt.get("formatCode", ""))
                    for fmt in formats
                }
            )
        return {
            str(index)
            for styles in self._optional(part, "cellXfs")
            for index, style in enumerate(styles)
            if is_date.get(int(style.get("numFmtId", 0)))
        }
