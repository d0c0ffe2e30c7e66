"""The words of many texts at once, as arrays of byte positions and 64-bit hashes. For use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19

# Tables from a byte to whether it belongs to a word. Bytes of characters beyond ASCII do in both.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class WordOffsets(NamedTuple):
    """Where the words lie in `data`. Those of text `i` are numbered from `bounds[i]` up to `bounds[i + 1]`."""

    data: bytes
    start: np.ndarray
    length: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self, first_bytes: int | None = None) -> np.ndarray:
        """A hash of each word, or of its `first_bytes`. It is the same in every process."""
        length = (
            self.length if first_bytes is None else np.minimum(self.length, first_bytes)
        )
        chunks = (length + 7) // 8
        skipped = 8 * positions_in_runs(chunks)
        remaining = np.repeat(length, chunks) - skipped
        eight_bytes_at = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        values = (
            eight_bytes_at[np.repeat(self.start, chunks) + skipped]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        return np.add.reduceat(
            mix_hash64(values + GOLDEN * remaining.view(np.uint64)),
            np.cumsum(chunks) - chunks,
        )


def find_words(texts: Sequence[bytes], in_word: bytes = NOT_SPACE) -> WordOffsets:
    """The maximal runs of word bytes in UTF-8 `texts`."""
    data = b" ".join([b"", *texts, b" " * 8])
    inside = np.frombuffer(data.translate(in_word), np.bool_)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start = edges[::2].copy()
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return WordOffsets(
        data, start, edges[1::2] - start, np.searchsorted(start, offsets)
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on, starting again for each of the `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def iter_row_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    """Consecutive runs of rows with about `size` bytes of text, so that working memory does not follow the batch."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]
    return map(slice, cuts, cuts[1:])


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Small `row_slices` of a column, each with its texts as UTF-8; null as empty."""
    for rows in iter_row_slices(texts, SLICE_BYTES):
        yield rows, texts[rows].cast(pa.large_binary()).fill_null(b"").to_pylist()


def compute_shingle_hashes(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """For each text, the sorted hashes of its distinct runs of `width` words, with A to Z in lower case.

    A text of fewer words has all of them as its one shingle, and a text without words has none.
    """
    words = find_words([text.lower() for text in texts])
    counts = np.diff(words.bounds)
    position = positions_in_runs(counts)
    remaining = np.repeat(counts, counts) - position
    hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    shingles = np.zeros(len(position), np.uint64)
    for step in range(width):
        shingles = shingles * GOLDEN + hashes[step : step + len(position)] * (
            remaining > step
        )
    shingles = mix_hash64(shingles).view(np.int64)
    sets = []
    for first, count in zip(words.bounds.tolist(), counts.tolist()):
        own = np.sort(shingles[first : first + max(count - width + 1, min(count, 1))])
        sets.append(np.concatenate([own[:1], own[1:][own[1:] != own[:-1]]]))
    return sets
