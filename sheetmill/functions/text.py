"""Tokenization and snippet extraction for document text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    contains,
    get,
    greatest,
    instr,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    replace,
    struct,
    substr,
    transform,
    translate,
    try_validate_utf8,
    when,
)

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
SNIPPET_LENGTH = 120
SNIPPET_LEAD = 40

# The only letter that gets longer when lowercased, and the combining dot that lowercasing adds.
DOTTED_I = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"
COMBINING_DOT = "\N{COMBINING DOT ABOVE}"


def decode_text(content: Column, media_type: Column) -> Column:
    """Decode a plain-text file, returning null for other media types or invalid UTF-8."""
    return when(media_type == "text/plain", try_validate_utf8(content.cast("string")))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase alphanumeric tokens, preserving their order."""
    return transform(
        regexp_extract_all(text, lit(TOKEN_PATTERN), 0), lambda token: lower(token)
    )


def term_counts(sorted_tokens: Column) -> Column:
    """Compute term frequencies from a sorted token array, as structs of `term` and `tf`.

    A document's tokens are all in one row, so run-length counting avoids the shuffle that a groupBy would need.
    """
    run_ends = array_compact(
        transform(
            sorted_tokens,
            lambda token, i: when(~token.eqNullSafe(get(sorted_tokens, i + 1)), i + 1),
        )
    )

    def encode_runs(end_offsets: Column) -> Column:
        return transform(
            end_offsets,
            lambda end, run_idx: struct(
                get(sorted_tokens, end - 1).alias("term"),
                (end - coalesce(get(end_offsets, run_idx - 1), lit(0)))
                .cast("bigint")
                .alias("tf"),
            ),
        )

    # Bind `run_ends` through a one-element array so it is evaluated once instead of once per run.
    return transform(array(run_ends), encode_runs)[0]


def snippet(text: Column, lower_text: Column, token: Column) -> Column:
    """Extract the snippet of `text` around the first occurrence of `token` in `lower_text`, its lowercase form."""
    # Greek sigma can lowercase differently in an isolated token than in the full text.
    match_pos = when(contains(lower_text, token), instr(lower_text, token)).otherwise(
        instr(translate(lower_text, "ς", "σ"), translate(token, "ς", "σ"))
    )
    # Each preceding dotted I shifts positions in `lower_text` one character ahead of those in `text`.
    aligned = replace(text, lit(DOTTED_I), lit(DOTTED_I + COMBINING_DOT))
    offset = when(
        text.contains(DOTTED_I),
        regexp_count(left(aligned, match_pos - 1), lit(DOTTED_I)),
    )
    start = greatest(match_pos - coalesce(offset, lit(0)) - SNIPPET_LEAD, lit(1))
    return substr(text, start, lit(SNIPPET_LENGTH))
