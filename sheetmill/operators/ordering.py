"""Ranking and running totals over groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from sheetmill.operators.joins import join_on
from sheetmill.scratch import materialize

RUN_BLOCK_SIZE = 65_536


def top_n(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    n: int,
) -> DataFrame:
    """Return the first `n` rows of each group, with a 1-based `position`.

    Spark applies the limit before and after the shuffle, so a skewed group shuffles at most `n` rows per task.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return rows.withColumn("position", position).filter(f"position <= {int(n)}")


def last_by(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    """Return the last row of each group by `order_cols` (nulls sort first), along with `extra_aggs`.

    Uses an aggregation instead of a window, so each task partially aggregates a group to one row before the shuffle
    and streaming input is supported. An aggregate replaces any column with the same name.
    """
    value_cols = [
        name
        for name in rows.columns
        if name not in group_cols and name not in extra_aggs
    ]
    last_row = max_by(struct(*value_cols), struct(*order_cols)).alias("_last")
    aggregated = rows.groupBy(*group_cols).agg(
        last_row, *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    return aggregated.select(*group_cols, "_last.*", *extra_aggs)


def filter_newer_records(
    incoming: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return `incoming` rows that have a new key or sort after the `existing` row by `order_cols` (nulls sort first).

    `existing` must have one row per key. `supersedes` is true for updates and false for new keys.
    """
    joined = join_on(
        incoming,
        existing.select(*keys, struct(*order_cols).alias("_held")),
        keys,
        "left",
    )
    newer = joined.filter(f"_held IS NULL OR _held < struct({', '.join(order_cols)})")
    return newer.withColumn("supersedes", isnotnull("_held")).drop("_held")


def add_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add `running`, the inclusive cumulative sum of `weight` within each group, and the group's `total`.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned evenly and each
    partition is summed independently, so only one subtotal per partition is combined across the group.
    """
    partitioned = rows.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_slice", spark_partition_id()
    )
    # Range boundaries are sampled, so materialize the result to keep them consistent across both uses.
    materialized = materialize(partitioned, "slices")
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        materialized.groupBy(*group_cols, "_slice")
        .agg(F.sum(weight).alias("_subtotal"))
        .select(
            *group_cols,
            "_slice",
            (
                F.sum("_subtotal").over(group_window.orderBy("_slice"))
                - col("_subtotal")
            ).alias("_before"),
            F.sum("_subtotal").over(group_window).alias("total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_sums = materialized.withColumn(
        "running", F.sum(weight).over(running_window)
    )
    with_offsets = join_on(partial_sums, offsets, [*group_cols, "_slice"])
    return with_offsets.withColumn("running", expr("_before + running")).drop(
        "_slice", "_before"
    )


def find_consecutive_runs(
    rows: DataFrame,
    group_cols: Sequence[str],
    seq_col: str,
    block_size: int = RUN_BLOCK_SIZE,
) -> DataFrame:
    """Find the `first` and `last` value of each maximal consecutive run of `seq_col` per group (gaps and islands).

    Values must be non-negative and unique per group. Runs are first found within blocks of `block_size` values.
    Only runs that touch a block boundary, at most two per block, are then merged across the group.
    """

    def merge_adjacent(spans: DataFrame, bucket_expr: str) -> DataFrame:
        spans = spans.withColumn("_near", expr(bucket_expr))
        running_length = F.sum(expr("last - first + 1")).over(
            Window.partitionBy(*group_cols, "_near").orderBy("first")
        )
        # Contiguous spans are preceded by the same number of missing values, which identifies their island.
        islands = spans.withColumn("_gaps", col("last") - running_length)
        merged = islands.groupBy(*group_cols, "_near", "_gaps").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        return merged.drop("_near", "_gaps")

    unit_spans = rows.select(
        *group_cols, col(seq_col).alias("first"), col(seq_col).alias("last")
    )
    block_runs = merge_adjacent(unit_spans, f"first DIV {block_size}")
    return merge_adjacent(
        block_runs,
        f"IF(first % {block_size} = 0 OR (last + 1) % {block_size} = 0, -1, first)",
    )
