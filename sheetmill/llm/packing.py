"""Build training sequences that never cross document boundaries and need no padding.

Each document is split into pieces with power-of-two lengths, following the binary decomposition of its token count.
Each piece becomes a sequence, and sequences are bucketed by length so that a trainer can read fixed-shape batches. See
Pouransari et al., "Dataset Decomposition".
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetmill.llm.sharing import broadcast
from sheetmill.llm.token_ids import ID_TYPE, Encoder, TokenIds
from sheetmill.llm.words import positions_in_runs, iter_row_slices

SLICE_BYTES = 2**18

# Number of hash shards per bucket when assigning sequence ids, so that each task handles only a small part of a bucket.
STRANDS = 65_536
BUCKET_SHIFT = 48


def compute_piece_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of pieces for each token count and a flat array of all piece lengths, in input order.

    Each count is decomposed into the fewest powers of two no larger than `max_length`, in descending order.
    """
    powers = max_length >> np.arange(max_length.bit_length())
    digits = token_counts[:, None] // powers
    digits[:, 1:] &= 1
    return digits.sum(axis=1), np.repeat(
        np.tile(powers, len(token_counts)), digits.ravel()
    )


def _pieces(
    doc_ids: pa.Array, ids: TokenIds, end_id: int, max_length: int
) -> pa.RecordBatch:
    """Split a batch of documents into pieces. The pieces are contiguous, so splitting only requires setting offsets."""
    terminated_ids = np.insert(ids.values, np.cumsum(ids.counts), end_id)
    token_counts = ids.counts + 1
    piece_counts, lengths = compute_piece_lengths(token_counts, max_length)
    boundaries = np.concatenate([[0], np.cumsum(lengths)])
    offsets = pa.py_buffer(boundaries * ID_TYPE.itemsize)
    pieces = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, offsets, pa.py_buffer(terminated_ids)]
    )
    first_piece_indices = np.arange(len(lengths)) - positions_in_runs(piece_counts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(
                np.repeat(np.arange(len(token_counts)), piece_counts)
            ),
            "start": boundaries[:-1] - boundaries[first_piece_indices],
            "length": lengths,
            "doc_tokens": np.repeat(token_counts, piece_counts),
            "ids": pieces.cast(pa.binary()),
        }
    )


def decompose(
    docs: DataFrame, encoder: Encoder, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each `text`, append `end_id` and split the tokens into pieces with power-of-two lengths.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens` and `ids`. Every token belongs to exactly one
    piece, regardless of text length. A null or empty text yields one piece containing only `end_id`. Rows are processed
    independently, so duplicate rows yield duplicate pieces and a null `doc_id` is preserved. Other columns are ignored,
    and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    # Broadcast the encoder so that each worker reuses it, and its word cache, across tasks.
    encoder_bc = broadcast(docs.sparkSession, encoder)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_row_slices(batch["text"], SLICE_BYTES):
                yield _pieces(
                    batch["doc_id"][rows],
                    encoder_bc.value.encode(batch["text"][rows]),
                    end_id,
                    max_length,
                )

    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    ).mapInArrow(split_documents, schema)


def bucket_sequences(pieces: DataFrame, seed: int = 0) -> DataFrame:
    """Convert each piece to a sequence by adding `bucket` (log2 of its length), `sequence_id` and an `offset` of 0.

    Ids are unique, even for duplicate pieces, and independent of input partitioning. Sorting by id orders rows by
    bucket, shuffled by `seed` within each bucket. Existing columns with these three names are overwritten.
    """
    shard = f"pmod(xxhash64(doc_id, start, {seed:d}L), {STRANDS})"
    row_index = f"row_number() OVER (PARTITION BY length, {shard} ORDER BY doc_id, start, doc_tokens) - 1L"
    bucket = "bit_count(length - 1)"
    sequence_id = f"shiftleft(bigint({bucket}), {BUCKET_SHIFT}) + ({row_index}) * {STRANDS} + {shard}"
    return pieces.withColumns(
        {"sequence_id": expr(sequence_id), "offset": expr("0L"), "bucket": expr(bucket)}
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write sequences as Parquet to a new `path`, partitioned by length so that each bucket can be read separately."""
    sequences.write.partitionBy("length").parquet(path)
