"""Task memory stays bounded regardless of a folder's file count or the size of a workbook's shared string table."""

from __future__ import annotations

import random
import tracemalloc
from collections import deque
from collections.abc import Callable

import pyarrow as pa
import pytest

from sheetmill.sources import folders, storage, xlsx
from sheetmill.sources.file_tasks import decode_workbook
from tests.support.compare import assert_rows_equal
from tests.support.workbooks import archive, build_workbook_parts


def measure_peak_memory(func: Callable[[], object]) -> int:
    tracemalloc.start()
    func()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_flat_folder_listing_is_paginated(tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "ENTRIES_PER_PAGE", 100)
    path_batches = [pa.record_batch({"path": [str(tmp_path)]})]
    page_sizes = []
    peaks = []
    for file_count in (500, 5_000):
        for i in range(file_count):
            (tmp_path / f"{i}.xlsx").touch()
        peaks.append(
            measure_peak_memory(
                lambda: page_sizes.extend(
                    map(len, storage.list_entries((".xlsx",), path_batches))
                )
            )
        )
    assert page_sizes == [100] * 55 and peaks[1] < 1.5 * peaks[0]


def test_unmounted_storage_listing_is_paginated_through_hadoop(
    spark, tmp_path, monkeypatch
):
    for name in (
        "a.xlsx",
        "_b.XLSX",
        "c.txt",
        "sub/d.xlsx",
        "sub/e.xlsx",
        "sub/f.xlsx",
    ):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)

    def collect_listing() -> list:
        return (
            folders.list_files(spark, str(tmp_path), (".xlsx",))
            .select("path", "size_bytes")
            .collect()
        )

    executor_listing = collect_listing()
    monkeypatch.setattr(storage, "ENTRIES_PER_PAGE", 2)
    monkeypatch.setattr(storage, "is_mounted", lambda path: False)
    assert len(executor_listing) == 5
    assert_rows_equal(collect_listing(), executor_listing)


def make_shared_strings_workbook(
    strings: list[str], string_indices: list[int]
) -> bytes:
    rows = "".join(
        f'<row><c t="s"><v>{i}</v></c><c t="s"/></row>' for i in string_indices
    )
    return archive(
        build_workbook_parts(
            {"Sheet": rows}, "".join(f"<si><t>{text}</t></si>" for text in strings)
        )
    )


@pytest.fixture
def small_bounds(monkeypatch):
    for name, limit in {
        "HELD_STRING_BYTES": 20_000,
        "CELLS_AHEAD": 300,
        "SMALL_PART_BYTES": 1_000,
    }.items():
        monkeypatch.setattr(xlsx, name, limit)


def test_large_shared_string_table_resolves_in_any_access_order(small_bounds):
    rng = random.Random(2)
    strings = [
        f"{i}:" + "x" * rng.choice([0, 5, 900, 30_000 * (i % 50 == 0)])
        for i in range(600)
    ]
    string_indices = [*range(600), *rng.choices(range(600), k=900), *[599, 0] * 200]
    rows = decode_workbook(
        make_shared_strings_workbook(strings, string_indices), None, None
    )
    assert [row[4] for row in rows] == [(strings[i],) for i in string_indices]
    assert [
        row[6]
        for row in decode_workbook(
            make_shared_strings_workbook(strings, [1, 600]), None, None
        )
    ] == ["file_unreadable"]


def test_memory_stays_bounded_as_shared_string_table_grows(small_bounds):
    def measure_read_memory(string_count: int) -> int:
        content = make_shared_strings_workbook(
            [f"{i:040}" for i in range(string_count)], list(range(string_count))
        )

        def read_workbook() -> None:
            book = xlsx.Workbook(content)
            deque(book.rows(book.sheets[0][1]), maxlen=0)

        return measure_peak_memory(read_workbook)

    assert measure_read_memory(30_000) < 1.3 * measure_read_memory(3_000)
