"""Directory operations on the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from copy import copy
from pathlib import Path, PurePosixPath
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def is_data_name(name: str) -> bool:
    """Return whether `name` is visible to Spark readers. A leading underscore hides all but partition directories."""
    return not name.startswith(".") and (not name.startswith("_") or "=" in name)


class Folder:
    """A directory on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._root)

    def qualified(self) -> str:
        """Return the `uri`, without the `file:` scheme for local paths."""
        return self.uri().removeprefix("file:")

    def uri(self) -> str:
        """Return the fully qualified path, with scheme and host, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._root).toString()

    def pattern(self, name: str) -> str:
        """Return the path to `name` with its glob characters escaped, since Spark readers expand them."""
        return self / re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", name)

    def relative(self, url: str) -> str:
        """Convert a URL-encoded path from Spark to one relative to this directory. Raises if it is outside."""
        root_path = self._fs.makeQualified(self._root).toUri().getPath()
        return str(PurePosixPath(unquote(urlsplit(url).path)).relative_to(root_path))

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._fs.isDirectory(self._root)

    def sub(self, name: str) -> Folder:
        """Return the subdirectory `name`, which need not exist."""
        child = copy(self)
        child.path, child._root = self / name, self._new_path(self / name)
        return child

    def entries(self) -> Iterator[tuple[str, JavaObject]]:
        """Yield each child's name and `FileStatus` from a paginated listing, or nothing if the directory is missing."""
        if self.exists():
            statuses = self._fs.listStatusIterator(self._root)
            while statuses.hasNext():
                status = statuses.next()
                yield status.getPath().getName(), status

    def names(self) -> list[str]:
        """Return the sorted child names, or an empty list if the directory is missing. Use for small directories."""
        if not self.exists():
            return []
        # Fetch the paths from the JVM as one string; a Py4J call per entry would be slow for thousands of entries.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._root)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def data_names(self) -> list[str]:
        """Return the `names` that are visible to Spark readers."""
        return list(filter(is_data_name, self.names()))

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match the glob `pattern`."""
        statuses = self._fs.globStatus(self._new_path(self / pattern)) or ()
        return [
            self.relative(status.getPath().toUri().toString()) for status in statuses
        ]

    def holds(self, name: str) -> bool:
        """Return whether the entry `name` exists."""
        return self._fs.exists(self._new_path(self / name))

    def first_data_file(self) -> str | None:
        """Return the relative path of any data file, or None. The recursive listing stops at the first match."""
        for name, status in self.entries():
            if is_data_name(name):
                if not status.isDirectory():
                    return name
                if nested_path := self.sub(name).first_data_file():
                    return f"{name}/{nested_path}"
        return None

    def read(self, name: str) -> bytes:
        """Read the small file `name` into memory."""
        stream = self._fs.open(self._new_path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create the small file `name`, which must not already exist."""
        stream = self._fs.create(self._new_path(self / name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        """Atomically rename an entry within this directory, creating parent directories as needed.

        Never overwrites: raises `FileExistsError` if the target exists and `FileNotFoundError` if the source is
        missing. If several processes attempt the same move, exactly one succeeds.
        """
        source = self._new_path(self / name)
        target = self._new_path(self / new_name)
        if self._fs.exists(target):
            raise FileExistsError(self / new_name)
        self._fs.mkdirs(target.getParent())
        try:
            if self._fs.getUri().getScheme() == "file":
                self._rename_on_disk(source, target)
            # Given the full target path, Hadoop would nest the source inside a directory created there concurrently.
            elif not self._fs.rename(
                source,
                target.getParent() if source.getName() == target.getName() else target,
            ):
                raise OSError(f"Could not move {self / name} to {self / new_name}")
        except (OSError, Py4JJavaError) as error:
            if self._fs.exists(target):
                raise FileExistsError(self / new_name) from error
            if not self._fs.exists(source):
                raise FileNotFoundError(self / name) from error
            raise

    def _rename_on_disk(self, source: JavaObject, target: JavaObject) -> None:
        """Rename through the OS. Hadoop falls back to copying, which would let two concurrent moves both succeed."""
        old, new = (
            Path(self._fs.makeQualified(path).toUri().getPath())
            for path in (source, target)
        )
        old.rename(new)
        with suppress(FileNotFoundError):
            old.with_name(f".{old.name}.crc").rename(new.with_name(f".{new.name}.crc"))

    def make(self, name: str) -> str:
        """Create the subdirectory `name` and return its path."""
        self._fs.mkdirs(self._new_path(self / name))
        return self / name

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        path = self.make(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.deleteOnExit(self._new_path(path))
        return path

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subdirectory that is deleted when the context exits."""
        path = self.make(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self._fs.delete(self._new_path(path), True)
