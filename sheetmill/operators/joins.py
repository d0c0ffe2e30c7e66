"""Equi-joins that tolerate skewed keys."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import AtomicType, IntegralType

from sheetmill.functions.cells import quoted
from sheetmill.operators.partitioning import (
    fits_broadcast,
    is_small,
    is_repartitioned,
    spread,
)
from sheetmill.scratch import materialize

# A key that produces more joined rows than this is split into tiles of roughly this size.
PAIRS_PER_TILE = 65_536
TASKS_PER_CORE = 16

# With at most this many matches per row, evenly sized task inputs produce acceptably balanced outputs.
HARMLESS_FAN_OUT = 32

# Maximum number of IDs to broadcast, amounting to tens of megabytes.
MAX_BROADCAST_IDS = 1_000_000

# Maximum number of ID range predicates pushed down to a scan.
PUSHED_RANGES = 32

# Each range adds planning and scan overhead, so gaps below this fraction of the total ID span are not worth skipping.
NARROWEST_GAP = 0.01


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    where: str | None = None,
) -> DataFrame:
    """Perform a null-safe join on the shared `keys`, keeping the left side's key columns.

    `where` is an additional SQL join condition that can reference columns from both sides.

    Null-safe keys also protect against skew. Adaptive query execution (AQE) splits a skewed partition
    only if both sides come directly from a shuffle and nothing downstream relies on the join's partitioning.
    A plain equi-join adjacent to a `groupBy` on the same key shares its shuffle, so it is never split. A
    null-safe join partitions on derived expressions, which no `groupBy` or window shares.
    """
    key_names = [keys] if isinstance(keys, str) else list(keys)
    right_aliases = {
        name: f"_right_key_{position}" for position, name in enumerate(key_names)
    }
    conditions = [
        f"{quoted(name)} <=> {alias}" for name, alias in right_aliases.items()
    ]
    if where:
        conditions.append(f"({where})")
    joined = left.join(
        right.withColumnsRenamed(right_aliases), expr(" AND ".join(conditions)), how
    )
    return joined if how in ("semi", "anti") else joined.drop(*right_aliases.values())


def lookup_join(
    rows: DataFrame, lookup_table: DataFrame, keys: str | Sequence[str], row_id: str
) -> DataFrame:
    """Left join `rows` by foreign key to a `lookup_table` whose keys are never null.

    Rows with a null first key never match. They are salted by `row_id` so they do not all land in one task.
    """
    first_key, *other_keys = [keys] if isinstance(keys, str) else keys
    salted = rows.withColumn(
        "_dealt",
        coalesce(first_key, F.hash(row_id).cast(rows.schema[first_key].dataType)),
    )
    lookup = lookup_table.withColumnRenamed(first_key, "_dealt")
    return join_on(
        salted,
        lookup,
        ["_dealt", *other_keys],
        "left",
        where=f"{quoted(first_key)} IS NOT NULL",
    ).drop("_dealt")


def key_counts(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count `left_rows` and `right_rows` for every key on either side in a single aggregation."""
    key_names = [quoted(key) for key in keys]
    combined = left.selectExpr(*key_names, "true AS _left").union(
        right.selectExpr(*key_names, "false")
    )
    return combined.groupBy(key_names).agg(
        expr("count_if(_left) AS left_rows"), expr("count_if(NOT _left) AS right_rows")
    )


def is_hot_key() -> Column:
    """Check whether a key in `key_counts` fans out its left rows to more than `PAIRS_PER_TILE` joined rows."""
    return expr(f"right_rows > 1 AND double(left_rows) * right_rows > {PAIRS_PER_TILE}")


def _get_hot_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return materialized `key_counts` for the hot keys, or None if the right side is small and has low fan-out."""
    if fits_broadcast(right):
        candidate_keys = (
            right.groupBy(*map(quoted, keys))
            .count()
            .filter(col("count") > HARMLESS_FAN_OUT)
        )
        if candidate_keys.isEmpty():
            return None
        left = join_on(left, candidate_keys, keys, "semi")
    return materialize(key_counts(left, right, keys).filter(is_hot_key()), "hot-keys")


def _tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: DataFrame,
    num_tasks: int,
) -> DataFrame:
    """Join the `hot` keys by salting both sides into buckets and assigning each bucket pair (tile) to a task."""

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = xxhash64(
            *(
                quoted(field.name)
                for field in rows.schema
                if isinstance(field.dataType, AtomicType)
            )
        )
        salted = join_on(rows, hot, keys).withColumn(
            f"{side}_part", pmod(salt, col(f"{side}_parts"))
        )
        replicated = salted.withColumn(
            f"{other_side}_part", expr(f"explode(sequence(0L, {other_side}_parts - 1))")
        )
        # Both sides must have identical types, or the join would cast its key and shuffle again.
        tile = (
            struct(*map(quoted, keys), "_left_part", "_right_part")
            .cast(hot.schema.toNullable())
            .alias("_tile")
        )
        # Assign a key's tiles round-robin to a fixed number of tasks, or Spark would coalesce the small partitions.
        tile_index = F.hash(*(tile[key] for key in keys)) + expr(
            "_left_part * _right_parts + _right_part"
        )
        task_id = pmod(tile_index, lit(num_tasks)).cast("int").alias("_task")
        return replicated.select(
            *map(quoted, rows.columns), tile, task_id
        ).repartitionById(num_tasks, "_task")

    # Force a sort-merge join: Spark's size estimate ignores the replication, so it would broadcast a small input.
    tile_keys = ["_task", "_tile"]
    right_tiles = assign_tiles(right, "_right", "_left").drop(*keys).hint("merge")
    return (
        assign_tiles(left, "_left", "_right")
        .join(right_tiles, tile_keys)
        .drop(*tile_keys)
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Perform a skew-aware, many-to-many left or inner `join_on`.

    AQE splits joins by input size and never splits broadcast joins, so it misses keys where a few thousand rows per
    side produce millions. This function counts the keys, unless materialized `key_counts` are passed as `counts`, and
    allocates tasks to hot keys by output size. If the right side is small, their left rows are repartitioned and their
    right rows are broadcast. If it is large, or one left row's matches would fill a task, the join is split into tiles.
    """
    if fits_broadcast(right) and is_small(left):
        # Repartitioning a small input is cheaper than counting its keys to detect skew.
        return join_on(
            left if is_repartitioned(left) else spread(left),
            broadcast(right),
            keys,
            how,
        )
    if (
        counts := _get_hot_key_counts(left, right, keys) if counts is None else counts
    ) is None:
        return join_on(left, right, keys, how)
    tile_side = math.isqrt(PAIRS_PER_TILE)
    hot = counts.filter(is_hot_key()).withColumns(
        {
            "_left_parts": expr(
                f"ceil(left_rows / greatest({tile_side}, {PAIRS_PER_TILE} / right_rows))"
            ),
            "_right_parts": expr(
                f"ceil(right_rows / greatest({tile_side}, {PAIRS_PER_TILE} / left_rows))"
            ),
        }
    )
    agg_exprs = (
        "count(*)",
        "sum(_left_parts * _right_parts)",
        "sum(right_rows)",
        "max(right_rows)",
    )
    num_hot_keys, num_tiles, num_hot_right_rows, max_fan_out = hot.selectExpr(
        *agg_exprs
    ).first()
    if not num_hot_keys:
        return join_on(left, right, keys, how)
    hot = hot.select(*map(quoted, keys), "_left_parts", "_right_parts")
    hot = broadcast(hot) if num_hot_keys <= MAX_BROADCAST_IDS else hot
    num_tasks = min(
        num_tiles, TASKS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    )
    if (
        fits_broadcast(right)
        and num_hot_right_rows <= MAX_BROADCAST_IDS
        and max_fan_out <= PAIRS_PER_TILE
    ):
        hot_left = join_on(left, hot, keys, "semi").repartition(num_tasks)
        hot_joined = join_on(
            hot_left, broadcast(join_on(right, hot, keys, "semi")), keys
        )
    else:
        hot_joined = _tiled_join(left, right, keys, hot, num_tasks)
    return join_on(
        join_on(left, hot, keys, "anti"), join_on(right, hot, keys, "anti"), keys, how
    ).union(hot_joined)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Deduplicate `ids` and add a broadcast hint if their count is at most `MAX_BROADCAST_IDS`."""
    distinct_ids = ids.distinct()
    return (
        broadcast(distinct_ids)
        if distinct_ids.count() <= MAX_BROADCAST_IDS
        else distinct_ids
    )


def _compute_covering_ranges(values: np.ndarray) -> list[tuple[int, int]]:
    """Return up to `PUSHED_RANGES` inclusive ranges that cover all `values`, split at the widest gaps."""
    values = np.unique(values)
    gaps = np.diff(values.astype(float))
    widest_idx = np.argsort(-gaps)[: PUSHED_RANGES - 1]
    segments = np.split(
        values,
        np.sort(widest_idx[gaps[widest_idx] > max(1, gaps.sum() * NARROWEST_GAP)]) + 1,
    )
    return [(int(segment[0]), int(segment[-1])) for segment in segments if len(segment)]


def build_id_filter(ids: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a function that filters a table to the rows matching a batch's `ids`, using null-safe equality.

    Range predicates on the first ID column are pushed down, so Parquet skips files and pages with no matching IDs.
    A semi join then applies the exact filter, shuffling the table only if there are too many IDs to broadcast.
    """
    id_col = quoted(ids.columns[0])
    distinct_ids = ids.distinct()
    id_values = (
        distinct_ids.select(id_col).limit(MAX_BROADCAST_IDS + 1).toArrow().column(0)
    )
    can_broadcast = len(id_values) <= MAX_BROADCAST_IDS
    if can_broadcast and isinstance(ids.schema[0].dataType, IntegralType):
        ranges = _compute_covering_ranges(id_values.drop_null().to_numpy())
        predicate = expr(
            " OR ".join(
                f"({id_col} >= {low}L AND {id_col} <= {high}L)" for low, high in ranges
            )
            or "false"
        )
    else:
        predicate = col(id_col).between(*ids.agg(F.min(id_col), F.max(id_col)).first())
    if id_values.null_count or not can_broadcast:
        predicate |= col(id_col).isNull()
    return lambda table: join_on(
        table.filter(predicate),
        broadcast(distinct_ids) if can_broadcast else distinct_ids,
        ids.columns,
        "semi",
    )


def filter_by_ids(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter `table` to the rows matching a batch's `ids`, using predicate pushdown if the table is large."""
    return (
        join_on(table, ids, ids.columns, "semi")
        if fits_broadcast(table)
        else build_id_filter(ids)(table)
    )


def prune_if_large(table: DataFrame, ids: DataFrame) -> DataFrame:
    """Filter a large `table` to a batch's `ids` before a join (see `filter_by_ids`). Small tables are unchanged."""
    return table if fits_broadcast(table) else build_id_filter(ids)(table)
