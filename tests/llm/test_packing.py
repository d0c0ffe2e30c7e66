"""Test that packing preserves the tokenizer's exact token IDs and produces sequences that need no padding."""

from __future__ import annotations

import os
import random
import struct
import sys
import tracemalloc
import unicodedata
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetmill.llm import packing, queries, recipe
from sheetmill.llm.token_ids import CLOSING_PUNCTUATION, Encoder
from tests.support.compare import assert_rows_equal

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="set TOKENIZER_DIR to the vocabularies"
)

FRAGMENTS = [
    *" \n\x0b\x1c\x85\xa0'sSJΣİ7!.]é😀",
    "\N{COMBINING CARON}",
    "<|endoftext|>",
    "word",
    "\0",
    "x" * 23,
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], recipe.TOKENIZER_FILE))
    )

    def encode(text: str | None, *suffix_ids: int) -> bytes:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids]
        return struct.pack(f"<{len(ids)}I", *ids)

    return encode


@pytest.fixture(scope="module")
def encoder():
    return recipe.load_encoder()


def encode_texts(encoder: Encoder, texts: list[str]) -> list[bytes]:
    ids = encoder.encode(pa.array(texts, pa.string()))
    return [
        token_ids.tobytes()
        for token_ids in np.split(ids.values, np.cumsum(ids.counts))[:-1]
    ]


@pytest.mark.parametrize(
    ("tokens", "lengths"), [(1, [1]), (8, [8]), (7, [4, 2, 1]), (21, [8, 8, 4, 1])]
)
def test_piece_lengths_match_binary_decomposition(tokens, lengths):
    piece_counts, actual_lengths = packing.compute_piece_lengths(
        np.array([tokens, 3]), 8
    )
    assert (piece_counts.tolist(), actual_lengths.tolist()) == (
        [len(lengths), 2],
        [*lengths, 2, 1],
    )


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
@example(texts=["İ!", "GELDİ.", "\0" * 24, "x" * 24 + "a " + "x" * 24 + "b"])
def test_word_cache_preserves_token_ids(encoder, plain_ids, texts):
    for _ in ("new", "remembered"):
        assert encode_texts(encoder, texts) == [plain_ids(text) for text in texts]


def test_characters_next_to_closing_punctuation_match_reference_ids(encoder, plain_ids):
    """Pair normalisation-sensitive characters with every punctuation mark, and the rest (mostly ideographs) with one."""
    marks = CLOSING_PUNCTUATION.decode()
    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode))
        if unicodedata.category(char) not in ("Cn", "Co", "Cs")
    ]
    words = [f"{char}{marks[i % len(marks)]}" for i, char in enumerate(assigned_chars)]
    for char in assigned_chars:
        if (
            char.isascii()
            or char.lower() != char
            or unicodedata.combining(char)
            or unicodedata.decomposition(char)
        ):
            words += [f"{char}{mark} {char}a{mark}{char}" for mark in marks]
    texts = [" ".join(words[i : i + 500]) for i in range(0, len(words), 500)]
    assert [
        text
        for text, ids in zip(texts, encode_texts(encoder, texts))
        if ids != plain_ids(text)
    ] == []


def test_cache_collisions_preserve_token_ids(plain_ids):
    small_cache_encoder = Encoder(recipe.TOKENIZER_FILE, by_word=True, slots=2)
    for text in ("one two three", "three four", "one", "four one two", ""):
        assert encode_texts(small_cache_encoder, [text]) == [plain_ids(text)]


def test_memory_usage_is_bounded_for_unseen_words():
    fresh_encoder = recipe.load_encoder()
    rng = random.Random(0)
    memory_usage = []
    tracemalloc.start()
    for _ in range(6):
        fresh_encoder.encode(
            pa.array(
                [" ".join("".join(rng.choices("etaoinshr", k=7)) for _ in range(5_000))]
            )
        )
        memory_usage.append(
            tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
        )
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert max(memory_usage) - memory_usage[0] < 2**16 and peak < 40 * 2**20


def test_whitespace_sensitive_tokenizer_encodes_unsplit_text():
    space_ids, newline_ids = encode_texts(Encoder("byte_bpe_50k.json"), ["a b", "a\nb"])
    assert space_ids != newline_ids


def test_edge_case_rows_round_trip(spark, encoder, plain_ids):
    texts = {
        1: None,
        2: "",
        None: "no id",
        3: "again and again",
        4: "a long text é " * 50_000,
    }
    rows = [
        (doc_id, text, None, "x") for doc_id, text in [*texts.items(), (3, texts[3])]
    ]
    docs = spark.createDataFrame(
        rows, "doc_id int, text string, length int, sequence_id string"
    )
    sequences = packing.bucket_sequences(
        packing.decompose(docs, encoder, end_id=2)
    ).collect()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert all(
        len(row.ids) == 4 * row.length == 4 << row.bucket <= 4 * 4096 and not row.offset
        for row in sequences
    )
    for doc_id, text in texts.items():
        doc_pieces = sorted(
            (row.start, bytes(row.ids)) for row in sequences if row.doc_id == doc_id
        )
        assert b"".join(
            ids for _, ids in doc_pieces[:: 2 if doc_id == 3 else 1]
        ) == plain_ids(text, 2)
    assert packing.bucket_sequences(
        packing.decompose(docs.limit(0), encoder, end_id=2)
    ).isEmpty()
    with pytest.raises(ValueError, match="power of two"):
        packing.decompose(docs, encoder, 2, max_length=1000)


def test_sequence_ids_are_ordered_by_bucket_regardless_of_partitioning(spark, tmp_path):
    pieces = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "shiftleft(1L, int(id % 3)) AS length"
    )
    pieces = pieces.withColumn("doc_tokens", pieces.length)
    sequences = packing.bucket_sequences(pieces)
    assert_rows_equal(packing.bucket_sequences(pieces.repartition(7)), sequences)
    assert [row.length for row in sequences.orderBy("sequence_id").collect()] == sorted(
        [1, 2, 4] * 1000
    )
    packing.write_buckets(sequences, f"{tmp_path}/packed")
    assert sorted(path.name for path in tmp_path.glob("packed/length=*")) == [
        "length=1",
        "length=2",
        "length=4",
    ]


def test_packed_pieces_query_covers_every_sample_document(
    spark, small_folder, plain_ids
):
    pieces_by_doc = defaultdict(list)
    for piece in sorted(queries.packed_pieces(spark, small_folder).collect()):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in pq.read_table(f"{small_folder}/documents.parquet").to_pylist():
        ids, offset = plain_ids(doc["text"], 2), 0
        for piece in pieces_by_doc[doc["doc_id"]]:
            assert (piece.start, 4 * piece.doc_tokens) == (offset, len(ids))
            offset += piece.length
            assert piece.ids_crc32 == zlib.crc32(ids[4 * piece.start : 4 * offset])
        assert 4 * offset == len(ids)
