"""Crash-safe replacement of files and directories using renames."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator

from py4j.protocol import Py4JJavaError

from sheetmill.filesystem import Folder

# The (source, destination) paths of a file or directory.
Move = tuple[str, str]


class RenameTransaction:
    """A sequence of renames within `folder`, recorded in a write-ahead log at `plan`.

    Any process can complete a pending plan, even concurrently with its writer. Nothing is deleted or overwritten.
    """

    def __init__(self, folder: Folder, plan: str) -> None:
        self._folder, self._plan = folder, plan

    def prepare(self, moves: Iterable[Move]) -> None:
        """Persist the plan. The last of `moves` must move the plan itself, which marks the transaction complete."""
        temp_path = f"{self._plan}.{uuid.uuid4().hex}"
        self._folder.write(f"{temp_path}/moves.json", json.dumps(list(moves)).encode())
        self._folder.move(temp_path, self._plan)

    def is_pending(self) -> bool:
        """Return whether a plan has been prepared but not completed."""
        return self._folder.holds(self._plan)

    def finish(self) -> None:
        """Apply the remaining moves of a pending plan. Raise if they conflict with another change."""
        if not self.is_pending():
            return
        try:
            moves = json.loads(self._folder.read(f"{self._plan}/moves.json"))
            destinations = {dst for _, dst in moves}
            for src, dst in moves:
                try:
                    self._folder.move(src, dst)
                except FileExistsError:
                    if src not in destinations and self._folder.holds(src):
                        raise
        except (OSError, Py4JJavaError):
            if self.is_pending():
                raise


def plan_merge_moves(
    folder: Folder, source: str, target: str, freed_paths: frozenset[str] = frozenset()
) -> Iterator[Move]:
    """Yield the fewest moves that merge `source` into `target`, treating `freed_paths` as nonexistent."""
    if target in freed_paths or not folder.holds(target):
        yield source, target
    else:
        for name in folder.sub(source).data_names():
            yield from plan_merge_moves(
                folder, f"{source}/{name}", f"{target}/{name}", freed_paths
            )


def merge_folder(folder: Folder, source: str, target: str) -> None:
    """Merge `source` into `target` immediately, tolerating concurrent writers that create the same directories."""
    for name in folder.sub(source).data_names():
        try:
            folder.move(f"{source}/{name}", f"{target}/{name}")
        except FileExistsError:
            if not folder.sub(f"{source}/{name}").is_folder():
                raise
            merge_folder(folder, f"{source}/{name}", f"{target}/{name}")
