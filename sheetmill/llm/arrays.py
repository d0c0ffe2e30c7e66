"""Column expressions for per-row array operations."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    flatten,
    greatest,
    lit,
    sequence,
    size,
    transform,
    try_element_at,
)

BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return transform(F.array(value), lambda x: body(x))[0]


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the cumulative sum or maximum, depending on `combine`, of an array of non-negative integers.

    Appending to an array copies it, so long arrays are scanned in blocks, each then offset by the preceding blocks.
    """

    def prefix_scan(block: Column) -> Column:
        return aggregate(
            block,
            F.array().cast("array<int>"),
            lambda acc, x: array_append(
                acc, combine(coalesce(try_element_at(acc, lit(-1)), lit(0)), x)
            ),
        )

    def scan_blocks(array: Column) -> Column:
        starts = sequence(lit(1), greatest(size(array), lit(1)), lit(BLOCK_SIZE))
        return transform(
            starts, lambda start: prefix_scan(F.slice(array, start, BLOCK_SIZE))
        )

    def merge_blocks(blocks: Column) -> Column:
        def apply_offsets(offsets: Column) -> Column:
            return transform(
                blocks,
                lambda block, i: transform(block, lambda x: combine(offsets[i], x)),
            )

        block_totals = transform(blocks, lambda block: try_element_at(block, lit(-1)))
        return flatten(let(array_prepend(prefix_scan(block_totals), 0), apply_offsets))

    return let(let(values, scan_blocks), merge_blocks)
