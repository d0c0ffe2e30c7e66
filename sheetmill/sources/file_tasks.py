"""Executor-side tasks that read workbooks and decode them into Arrow batches."""

from __future__ import annotations

from collections import deque
from collections.abc import Collection, Iterator

import pyarrow as pa

from sheetmill.sources.storage import FileSystemResolver
from sheetmill.sources.xlsx import Workbook

# Target batch size. Each cell is estimated as its text length plus a fixed overhead.
BATCH_BYTES = 8 * 2**20
CELL_BYTES = 64

# Rows with more blanks than this are encoded sparsely, as non-blank cells and their column indices.
MAX_BLANKS = 64

# Workbooks above this uncompressed size are read twice instead of buffering their rows in memory.
BUFFERED_BYTES = 32 * 2**20

_TEXTS = pa.list_(pa.string())
_SHEET_ROW = pa.schema(
    {
        "sheet_idx": pa.int32(),
        "sheet_name": pa.string(),
        "row_idx": pa.int64(),
        "columns": pa.list_(pa.int32()),
        "cells": _TEXTS,
        "kinds": _TEXTS,
        "error": pa.string(),
        "error_detail": pa.string(),
    }
)


def _pack_cells(cells: dict[int, tuple[str, str]]) -> tuple:
    """Return a row's column indices, texts and kinds. Indices are None for a dense row, which includes blanks."""
    width = max(cells) + 1
    columns = sorted(cells) if width - len(cells) > MAX_BLANKS else None
    return columns, *zip(
        *[cells.get(column, (None, "blank")) for column in columns or range(width)]
    )


def _iter_sheet_rows(
    workbook: Workbook, sheets: Collection[str] | None, max_row: int | None
) -> Iterator[tuple]:
    for sheet_idx, (name, part) in enumerate(workbook.sheets, start=1):
        is_selected = sheets is None or name in sheets
        is_empty = True
        for row_idx, cells in workbook.rows(part):
            if is_selected and (max_row is None or row_idx <= max_row):
                is_empty = False
                yield sheet_idx, name, row_idx, *_pack_cells(cells), None, None
        if is_empty:
            yield sheet_idx, name, None, None, [], [], None, None


def decode_workbook(
    content: bytes | None, sheets: Collection[str] | None, max_row: int | None
) -> Iterator[tuple]:
    """Return all sheet rows of a file or a single error row, never a partial result."""
    if content is None:
        return iter(
            [
                (
                    None,
                    None,
                    None,
                    None,
                    [],
                    [],
                    "file_missing",
                    "The file did not arrive",
                )
            ]
        )
    try:
        workbook = Workbook(content)
        if workbook.inflated_size <= BUFFERED_BYTES:
            return iter(list(_iter_sheet_rows(workbook, sheets, max_row)))
        deque(_iter_sheet_rows(workbook, sheets, max_row), maxlen=0)
        return _iter_sheet_rows(workbook, sheets, max_row)
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt files raise different exceptions from the ZIP reader, decompressor, XML parser or a lookup.
        detail = f"The file does not open as an .xlsx workbook ({type(error).__name__}: {error})"
        return iter([(None, None, None, None, [], [], "file_unreadable", detail)])


def _batch_rows(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        *_, texts, _, _, _ = row
        batch.append(row)
        size += CELL_BYTES * (1 + len(texts)) + sum(map(len, filter(None, texts)))
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def decode_workbooks(
    batches: Iterator[pa.RecordBatch],
    sheets: Collection[str] | None,
    max_row: int | None,
) -> Iterator[pa.RecordBatch]:
    """Decode each file into sheet rows, yielding batches of bounded size."""
    resolver = FileSystemResolver()
    for batch in batches:
        if "content" in batch.schema.names:
            contents = (value.as_py() for value in batch.column("content"))
            passthrough = batch.drop_columns(["content"])
        else:
            contents = map(resolver.read, batch.column("path").to_pylist())
            passthrough = batch
        rows = (
            (file_idx, *row)
            for file_idx, content in enumerate(contents)
            for row in decode_workbook(content, sheets, max_row)
        )
        for chunk in _batch_rows(rows):
            file_indices, *columns = zip(*chunk)
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, _SHEET_ROW)
            ]
            yield pa.record_batch(
                [*passthrough.take(pa.array(file_indices)).columns, *arrays],
                names=passthrough.schema.names + _SHEET_ROW.names,
            )
