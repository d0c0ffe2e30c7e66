"""Utilities for controlling how rows are partitioned across tasks."""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

# Minimum split size that Spark uses for a scan.
MIN_SPLIT_BYTES = 4 * 2**20

SPREAD_SMALL_INPUTS = "spark.sheetmill.spreadSmallInputs"

# Disable the small-input optimizations so that query plans for large inputs can be tested and benchmarked on a sample.
LARGE_INPUT_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    SPREAD_SMALL_INPUTS: "false",
}

# Keys are counted in a fixed number of hash buckets, so memory use is independent of key cardinality.
KEY_BUCKETS = 4096

# Every open file buffers a row group in memory, so these two limits must be tuned together.
OPEN_FILE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": "24",
    "parquet.block.size": str(16 * 2**20),
}

_settings_to_unset: WeakKeyDictionary[SparkSession, set[str]] = WeakKeyDictionary()


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total stored size of a DataFrame's sources without running a job. Very large if unknown to Spark."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame's input size is within the session's broadcast join threshold."""
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_small(rows: DataFrame, bytes_per_core: int = MIN_SPLIT_BYTES) -> bool:
    """Return whether a DataFrame's input is too small for Spark to create a partition per core."""
    spark = rows.sparkSession
    if rows.isStreaming or spark.conf.get(SPREAD_SMALL_INPUTS, "true") != "true":
        return False
    return (
        estimate_input_bytes(rows)
        < bytes_per_core * spark.sparkContext.defaultParallelism
    )


def is_repartitioned(rows: DataFrame) -> bool:
    """Return whether a DataFrame was repartitioned by columns, followed only by projections, filters or joins."""
    plan = rows._jdf.queryExecution().analyzed()
    while (node_name := plan.nodeName()) in ("Project", "Filter", "Join"):
        plan = plan.children().head()
    return node_name == "RepartitionByExpression"


def spread(
    rows: DataFrame, *partition_cols: str, bytes_per_core: int = MIN_SPLIT_BYTES
) -> DataFrame:
    """Repartition a small input across all cores, ahead of work that costs much more than the shuffle.

    Larger inputs are returned unchanged. `partition_cols` should uniquely identify a row to keep partitions balanced.
    """
    if not is_small(rows, bytes_per_core):
        return rows
    return rows.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, *partition_cols
    )


def compute_num_tasks(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the number of tasks needed for at most `rows_per_task` rows each, with at least one task per core."""
    return max(math.ceil(rows / rows_per_task), spark.sparkContext.defaultParallelism)


def detect_key_skew(
    rows: DataFrame, keys: Sequence[str], rows_per_task: int
) -> tuple[int, Column | None]:
    """Return the row count and a predicate matching keys with too many rows for one task (None if there are none).

    The predicate also matches the few other keys that share a hash bucket with a skewed key.
    """
    bucket = pmod(xxhash64(*keys), lit(KEY_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total = sum(bucket_sizes.values())
    skewed_buckets = [
        index
        for index, size in bucket_sizes.items()
        if size > max(rows_per_task, 4 * total / KEY_BUCKETS)
    ]
    return total, bucket.isin(skewed_buckets) if skewed_buckets else None


@contextmanager
def open_partition_files(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes in the block avoid sorting and spilling.

    A task that exceeds the open file limit falls back to sorting its remaining rows. Explicitly configured settings
    are not overridden. The others are unset on exit unless other non-daemon threads are running, because a write that
    another thread planned without a sort would fail if it ran without them.
    """
    unconfigured_keys = [
        key for key in OPEN_FILE_SETTINGS if spark.conf.get(key, None) is None
    ]
    for key in unconfigured_keys:
        spark.conf.set(key, OPEN_FILE_SETTINGS[key])
    _settings_to_unset.setdefault(spark, set()).update(unconfigured_keys)
    try:
        yield
    finally:
        if all(
            thread.daemon or thread is threading.current_thread()
            for thread in threading.enumerate()
        ):
            for key in _settings_to_unset.pop(spark, ()):
                spark.conf.unset(key)
