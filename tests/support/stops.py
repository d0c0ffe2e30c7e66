"""Fault injection that simulates a job crashing partway through its file renames."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from sheetmill.filesystem import Folder


@contextmanager
def stopped_after_moves(moves: int) -> Iterator[None]:
    """Allow `moves` calls to `Folder.move`, then interrupt the block on the next. Fails if it is never interrupted."""
    original_move, call_counter = Folder.move, count()

    def move_or_interrupt(*args: object) -> None:
        if next(call_counter) == moves:
            raise KeyboardInterrupt
        original_move(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "move", move_or_interrupt)
        yield
