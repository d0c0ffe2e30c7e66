"""Encode texts as token ids using a fixed-size word cache. Intended for use inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sheetmill.llm.words import GOLDEN, mix_hash64, positions_in_runs

ID_TYPE = np.dtype("<u4")
TEXT_BATCH_SIZE = 256

# Cache dimensions. Each slot holds one word of up to 24 bytes and up to 7 token ids, for 28 MB in total.
SLOTS, WORD_BYTES, IDS_PER_WORD = 2**19, 24, 7

# Punctuation that ends a run of letters and cannot start a contraction or continue the name of a special token.
CLOSING_PUNCTUATION = b'!"#$%&)*,.:;?]'

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_BYTE_CLASSES = bytes(
    (
        _SPACE
        if byte.isspace()
        else (
            _LETTER
            if byte.isalpha()
            else _MARK if byte in CLOSING_PUNCTUATION else _OTHER
        )
    )
    for byte in (bytes([value]) for value in range(256))
)

# Masks, indexed by word length, that pad a word to the slot width with 0xFF, which never occurs in UTF-8.
_PADDING_MASKS = np.triu(np.full((WORD_BYTES + 1, WORD_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)


class TokenIds(NamedTuple):
    """The concatenated token ids of a batch of texts, with the token count of each text."""

    values: np.ndarray
    counts: np.ndarray

    def take(self, indices: np.ndarray) -> TokenIds:
        """Return the token ids of the texts at `indices`, which may contain duplicates."""
        starts = (np.cumsum(self.counts) - self.counts)[indices]
        counts = self.counts[indices]
        return TokenIds(
            self.values[np.repeat(starts, counts) + positions_in_runs(counts)], counts
        )


def _find_word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets, splitting on whitespace and between an ASCII letter and closing punctuation.

    There is no split after a non-ASCII letter, because normalization may leave it with a trailing combining mark that
    is then grouped with the punctuation.
    """
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    is_space = classes == _SPACE
    is_split = (classes[:-1] == _LETTER) & (classes[1:] == _MARK)
    return (
        np.flatnonzero((is_space[:-1] > is_space[1:]) | is_split) + 1,
        np.flatnonzero((is_space[:-1] < is_space[1:]) | is_split) + 1,
    )


class WordCache:
    """A direct-mapped cache from words to token ids. The hash selects the slot, and lookups compare the full word.

    Eviction is second-chance: after a hit, an entry survives the next insert into its slot, so rare words do not evict
    frequent ones.
    """

    def __init__(self, slots: int) -> None:
        self.words = np.zeros((slots, WORD_BYTES // 8), np.uint64)
        self.recalled = np.zeros(slots, bool)
        self.ids = np.zeros((slots, IDS_PER_WORD), ID_TYPE)
        self.counts = np.zeros(slots, np.uint8)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot of each word and a mask of cache hits."""
        hashes = mix_hash64((words[:, 2] * GOLDEN + words[:, 1]) * GOLDEN + words[:, 0])
        slots = (hashes % np.uint64(len(self.counts))).astype(np.intp)
        first, second, third = (self.words.take(slots, axis=0) == words).T
        return slots, first & second & third & (self.counts[slots] > 0)

    def recall(self, slots: np.ndarray) -> TokenIds:
        """Return the token ids cached in `slots` and mark those entries as recently used."""
        self.recalled[slots], counts = True, self.counts[slots].astype(np.int64)
        return TokenIds(
            self.ids.take(
                np.repeat(slots * IDS_PER_WORD, counts) + positions_in_runs(counts)
            ),
            counts,
        )

    def learn(
        self, slots: np.ndarray, words: np.ndarray, ids: TokenIds, fits_slot: np.ndarray
    ) -> None:
        """Cache the words flagged in `fits_slot` that have 1 to `IDS_PER_WORD` ids, subject to the eviction policy."""
        cacheable = np.flatnonzero(
            fits_slot & (ids.counts > 0) & (ids.counts <= IDS_PER_WORD)
        )
        candidate_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        is_evictable, self.recalled[candidate_slots] = (
            ~self.recalled[candidate_slots],
            False,
        )
        target_slots = candidate_slots[is_evictable]
        admitted = cacheable[first_indices[is_evictable]]
        starts = (np.cumsum(ids.counts) - ids.counts)[admitted]
        self.words[target_slots], self.counts[target_slots] = (
            words[admitted],
            ids.counts[admitted],
        )
        self.ids[target_slots] = ids.values.take(
            starts[:, None] + np.arange(IDS_PER_WORD), mode="clip"
        )


class Encoder:
    """Encode texts as token ids using a tokenizer file from the `tokenizers` library.

    A relative `file` is resolved against `folder`, which defaults to the `TOKENIZER_DIR` environment variable. The file
    is read on the driver and shipped to the executors. Set `by_word` only if the tokenizer ignores whitespace and
    splits punctuation from letters. Texts are then encoded word by word and each worker caches recent words, which is
    several times faster.
    """

    def __init__(
        self,
        file: str,
        folder: str | None = None,
        by_word: bool = False,
        slots: int = SLOTS,
    ) -> None:
        folder = os.environ.get("TOKENIZER_DIR", "") if folder is None else folder
        self._definition = Path(folder, file).read_bytes()
        self._by_word = by_word
        self._slots = slots

    def encode(self, texts: pa.Array) -> TokenIds:
        """Return the token ids of each text without adding special tokens. Null texts produce no ids."""
        raw = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        return self._encode_words(raw) if self._by_word else self._tokenize(raw)

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_memory")
        }

    @cached_property
    def _tokenizer(self):
        # Import lazily: only packing needs this library, so the other operators work without it.
        from tokenizers import Tokenizer

        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> WordCache:
        return WordCache(self._slots)

    def _tokenize(self, texts: Sequence[bytes]) -> TokenIds:
        id_lists = [
            encoded.ids
            for batch in batched(map(bytes.decode, texts), TEXT_BATCH_SIZE)
            for encoded in self._tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        ]
        return TokenIds(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE),
            np.fromiter(map(len, id_lists), np.int64),
        )

    def _encode_words(self, texts: Sequence[bytes]) -> TokenIds:
        data = b" ".join([b"", *texts, b" " * WORD_BYTES])
        starts, ends = _find_word_spans(data)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.frombuffer(data, np.uint8), WORD_BYTES
        )[starts]
        words = (
            windows.view(np.uint64)
            | _PADDING_MASKS[np.minimum(ends - starts, WORD_BYTES)]
        )
        fits_slot = ends - starts <= WORD_BYTES
        slots, is_hit = self._memory.find(words)
        is_hit &= fits_slot
        is_miss = ~is_hit
        hit_ids = self._memory.recall(slots[is_hit])
        word_to_index: dict[bytes, int] = {}
        spans = zip(starts[is_miss].tolist(), ends[is_miss].tolist())
        indices = np.array(
            [
                word_to_index.setdefault(data[start:end], len(word_to_index))
                for start, end in spans
            ],
            np.intp,
        )
        miss_ids = self._tokenize(list(word_to_index)).take(indices)
        self._memory.learn(slots[is_miss], words[is_miss], miss_ids, fits_slot[is_miss])

        counts = np.empty(len(words), np.int64)
        counts[is_hit], counts[is_miss] = hit_ids.counts, miss_ids.counts
        is_cached_token = np.repeat(is_hit, counts)
        values = np.empty(counts.sum(), ID_TYPE)
        values[is_cached_token], values[~is_cached_token] = (
            hit_ids.values,
            miss_ids.values,
        )
        word_offsets = np.searchsorted(
            starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )
        return TokenIds(
            values, np.diff(np.concatenate([[0], np.cumsum(counts)])[word_offsets])
        )
