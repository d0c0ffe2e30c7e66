"""Executor-side file reads and directory listing. This module imports nothing from the package."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs

ENTRIES_PER_PAGE = 20_000

# (path, is directory, size in bytes, modification time in nanoseconds)
FileEntry = tuple[str, bool, int | None, int | None]
_ENTRY = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "changed_ns": pa.int64(),
    }
)


def is_mounted(path: str) -> bool:
    """Return whether `path` is on a local disk or a mounted network share."""
    return "://" not in path or path.startswith("file:")


class FileSystemResolver:
    """Resolves paths to file systems, caching one connection per bucket or host."""

    def __init__(self) -> None:
        self._roots: dict[tuple[str, str], tuple[fs.FileSystem, str]] = {}

    def locate(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the file system for `path` and the path within it. Names are not URL-decoded."""
        if is_mounted(path):
            return fs.LocalFileSystem(), path.removeprefix("file://").removeprefix(
                "file:"
            )
        scheme, _, rest = path.partition("://")
        host, _, relative_path = rest.partition("/")
        if (scheme, host) not in self._roots:
            self._roots[scheme, host] = fs.FileSystem.from_uri(
                f"{'s3' if scheme == 's3a' else scheme}://{host}/"
            )
        filesystem, root = self._roots[scheme, host]
        return filesystem, f"{root.rstrip('/')}/{relative_path}"

    def read(self, path: str) -> bytes | None:
        """Return the file's bytes, or None if it is missing. Other errors propagate so the task is retried."""
        filesystem, fs_path = self.locate(path)
        try:
            with filesystem.open_input_file(fs_path) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def entries(self, path: str) -> Iterator[FileEntry]:
        """Yield the direct children of `path`, or `path` itself if it is a file. Mounted directories are streamed."""
        filesystem, fs_path = self.locate(path)
        if (path_info := filesystem.get_file_info(fs_path)).is_file:
            yield path, False, path_info.size, path_info.mtime_ns
        elif not is_mounted(path):
            for info in filesystem.get_file_info(
                fs.FileSelector(fs_path, allow_not_found=True)
            ):
                yield f"{path}/{info.base_name}", info.type == fs.FileType.Directory, info.size, info.mtime_ns
        elif path_info.type == fs.FileType.Directory:
            with os.scandir(fs_path) as dir_entries:
                for entry in dir_entries:
                    # Upstream producers may remove a file during the listing.
                    with suppress(FileNotFoundError):
                        if entry.is_dir() or entry.is_file():
                            yield f"{path}/{entry.name}", entry.is_dir(), entry.stat().st_size, entry.stat().st_mtime_ns


def pages(
    entries: Iterable[FileEntry], suffixes: tuple[str, ...]
) -> Iterator[pa.RecordBatch]:
    """Yield all directories and the files matching `suffixes` (case-insensitive) in batches of bounded size."""
    matching_entries = (
        entry for entry in entries if entry[1] or entry[0].lower().endswith(suffixes)
    )
    for page in batched(matching_entries, ENTRIES_PER_PAGE):
        yield pa.record_batch([list(column) for column in zip(*page)], schema=_ENTRY)


def list_entries(
    suffixes: tuple[str, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a paginated listing of each `path`. A path to a file is returned regardless of its suffix."""
    resolver = FileSystemResolver()
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = resolver.locate(path)
        yield from pages(
            resolver.entries(path),
            ("",) if filesystem.get_file_info(fs_path).is_file else suffixes,
        )
