"""Tiled vector search: each tile pairs one shard of the vector table with a block of the queries routed to it.

Shards are built by Sort-Tile-Recursive (STR) partitioning: rows are sorted by the highest-variance dimension and split
into slabs, then each slab is sorted by the next dimension and split into shards. A *directory* stores the bounds of
every shard. Queries are checked against it first, so they are shuffled only to the shards they need.

Splits are rank-based with the id as tiebreaker, so a heavily duplicated vector spans more shards without causing skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, xxhash64

from sheetmill.llm.words import positions_in_runs
from sheetmill.operators.joins import join_on
from sheetmill.operators.ordering import add_running_total
from sheetmill.scratch import materialize

MAX_TASKS = 2**20
VISIT_BATCH_SIZE = 2**20

# Each query block needs its own copy of the shard, so the target block size is not reduced below the shard size
# divided by this ratio just to occupy idle cores.
REPLICATION_RATIO = 32

# Fixed per-row overhead in a task, measured in vector components.
ROW_OVERHEAD = 32
_ROW_SIZE_SQL = f"(size(embedding) + {ROW_OVERHEAD})"

# Bucket vectors by length into power-of-two width classes. A shard or directory page holds only one class.
_WIDTH_CLASS_SQL = "bigint(length(bin(size(embedding))))"

# Maps a directory page and a batch of queries to shard visits: (query index, shard id, routing score).
ShardRouter = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TilingConfig:
    """Target sizes, in vector components, of a shard or directory page and of a query block."""

    shard_numbers: int = 2**22
    block_numbers: int = 2**22


def filter_finite_vectors(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `vec_id`, `embedding` as doubles and `extra_cols` from rows with an id and an all-finite vector."""
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id",
        "CAST(embedding AS array<double>) AS embedding",
        *extra_cols,
    )
    return vectors.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('inf'))"
    )


def deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by `vec_id`, keeping the embedding that sorts last."""
    return queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def as_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to `width`."""
    lengths = np.asarray(pc.list_value_length(lists))
    values = np.asarray(pc.list_flatten(lists))
    if lengths.max(initial=0) > width:
        values = values[positions_in_runs(lengths) < width]
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def get_max_dimension(table: pa.Table) -> int:
    """Return the length of the longest `embedding`."""
    return pc.max(pc.list_value_length(table["embedding"])).as_py() or 0


def to_aligned_matrices(
    vectors: pa.Table, queries: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return both tables' embeddings as matrices of the smaller width, since extra dimensions do not affect scores."""
    width = min(get_max_dimension(vectors), get_max_dimension(queries))
    return as_matrix(vectors["embedding"], width), as_matrix(
        queries["embedding"], width
    )


def quantize_sql(scale: int) -> str:
    """Return SQL that quantizes each `embedding` component to `floor(scale * x)`, keeping the double type."""
    # Spark's floor returns a long. A double that would overflow a long is already an integer.
    floored = f"IF(abs(x * {scale}) < {2**52}D, double(floor(x * {scale})), greatest(-1e100, least(x * {scale}, 1e100)))"
    return f"transform(embedding, x -> {floored})"


@dataclass(frozen=True)
class Shards:
    """A sharded vector table: materialized `rows` with a `shard` column, and the broadcast directory `pages`."""

    rows: DataFrame
    pages: Sequence[Broadcast]
    tiling: TilingConfig

    def visits(self, queries: DataFrame, router: ShardRouter) -> DataFrame:
        """Route queries in one pass per directory page, returning `vec_id`, `shard` and `promise` (routing score)."""

        def route_page(page: Broadcast) -> DataFrame:
            def route_batches(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                step = max(1, VISIT_BATCH_SIZE // len(page.value))
                for chunk in (
                    batch.slice(offset, step)
                    for batch in batches
                    for offset in range(0, len(batch), step)
                ):
                    indices, *visits = router(page.value, pa.table(chunk))
                    yield pa.record_batch(
                        [chunk["vec_id"].take(indices), *visits],
                        ["vec_id", "shard", "promise"],
                    )

            return queries.mapInArrow(
                route_batches, "vec_id long, shard long, promise double"
            )

        empty_df = queries.selectExpr("vec_id", "0L AS shard", "0D AS promise").limit(0)
        return reduce(DataFrame.union, map(route_page, self.pages), empty_df)

    def meet(
        self,
        queries: DataFrame,
        visits: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each tile: a shard sorted by id and one block of the queries routed to it.

        `visits` (`vec_id`, `shard`) is read twice, so it should be materialized.
        """
        routed = queries.join(visits, "vec_id")
        loads = materialize(
            routed.groupBy("shard").agg(expr(f"sum({_ROW_SIZE_SQL}) AS numbers")),
            "shard-loads",
        )
        num_shards, total_load = loads.selectExpr(
            "count(*)", "nvl(sum(numbers), 1)"
        ).first()
        load_per_core = math.ceil(
            total_load / queries.sparkSession.sparkContext.defaultParallelism
        )
        block_size = min(
            self.tiling.block_numbers,
            max(load_per_core, self.tiling.shard_numbers // REPLICATION_RATIO),
        )
        block_counts = loads.selectExpr(
            "shard", f"ceil(numbers / {block_size}) AS blocks"
        )
        # Use roughly one task per tile. Spark would size partitions by bytes, which underestimates the compute cost.
        num_tasks = min(num_shards + math.ceil(total_load / block_size), MAX_TASKS)

        def process_tile(tile: pa.Table) -> pa.Table:
            shard = tile.filter(tile["asks"].is_null())
            query_block = tile.filter(tile["asks"])
            return (
                func(shard.sort_by("vec_id"), query_block)
                if len(query_block)
                else pa.table({})
            )

        replicas = join_on(self.rows, block_counts, "shard").selectExpr(
            "*", "explode(sequence(0L, blocks - 1)) AS block"
        )
        query_blocks = join_on(routed, block_counts, "shard").selectExpr(
            "*", "pmod(xxhash64(vec_id), blocks) AS block"
        )
        combined = replicas.unionByName(
            query_blocks.withColumn("asks", lit(True)), allowMissingColumns=True
        )
        tiles = combined.withColumn(
            "task", expr(f"int((shard * blocks + block) % {num_tasks})")
        )
        return (
            tiles.repartitionById(num_tasks, "task")
            .groupBy("task", "shard", "block")
            .applyInArrow(process_tile, schema)
        )


def _broadcast_directory_pages(
    directory: DataFrame, tiling: TilingConfig
) -> list[Broadcast]:
    """Broadcast the directory in pages no larger than a shard, streaming them through the driver one at a time."""
    page_size = f"greatest({tiling.shard_numbers} DIV (2 * (shiftleft(1L, int({_WIDTH_CLASS_SQL})) + {ROW_OVERHEAD})), 1)"
    paged = directory.selectExpr(
        f"struct({_WIDTH_CLASS_SQL}, shard DIV {page_size}) AS page",
        "struct(*) AS entry",
    )
    sorted_rows = (
        paged.repartition("page")
        .sortWithinPartitions("page", "entry.shard")
        .toLocalIterator()
    )
    return [
        directory.sparkSession.sparkContext.broadcast(
            pa.Table.from_pylist([row.entry.asDict() for row in rows])
        )
        for _, rows in groupby(sorted_rows, lambda row: row.page)
    ]


def build_shards(
    df: DataFrame,
    describe: Callable[[pa.Table], pa.Table],
    bounds_schema: str,
    tiling: TilingConfig,
    first: Sequence[str] = (),
) -> Shards:
    """Shard and materialize `df` (`vec_id`, `embedding` and any other columns), with `first` as the leading sort keys.

    `describe` returns a shard's directory entry: its `shard`, an `embedding` and the columns in `bounds_schema`.
    """
    total_size = df.agg(F.sum(expr(_ROW_SIZE_SQL))).first()[0] or 1
    min_shards = math.ceil(math.sqrt(df.sparkSession.sparkContext.defaultParallelism))
    num_shards = max(math.ceil(total_size / tiling.shard_numbers), min_shards)
    shard_size = math.ceil(total_size / num_shards)
    splits_per_axis = math.ceil(math.sqrt(num_shards))
    spreads = (
        df.selectExpr("posexplode(embedding)")
        .groupBy("pos")
        .agg(expr("count(*) * var_pop(col) AS spread"))
    )
    axes = [row.pos for row in spreads.orderBy(desc("spread"), "pos").take(2)] or [0]

    # Sort only the keys and join the vectors back once. The digest in the join key distinguishes rows that share an id.
    keyed = df.withColumn("digest", xxhash64("embedding", *first))
    coordinate_exprs = (
        f"get(embedding, {axes[0]}) AS across",
        f"get(embedding, {axes[-1]}) AS along",
    )
    size_exprs = f"{_ROW_SIZE_SQL} AS numbers", f"{_WIDTH_CLASS_SQL} AS shard"
    keys = keyed.selectExpr("vec_id", "digest", *first, *coordinate_exprs, *size_exprs)
    for axis, split_size in (
        ("across", shard_size * splits_per_axis),
        ("along", shard_size),
    ):
        with_totals = add_running_total(
            keys, ["shard"], [*first, axis, "vec_id"], col("numbers")
        )
        split_id = f"least((running - numbers) DIV {split_size}, {splits_per_axis - 1})"
        keys = with_totals.withColumn(
            "shard", expr(f"shard * {splits_per_axis} + {split_id}")
        ).drop("running", "total")
    assignments = keys.groupBy("vec_id", "digest").agg(F.min("shard").alias("shard"))
    sharded = materialize(
        keyed.join(assignments, ["vec_id", "digest"]).drop("digest"), "vector-shards"
    )
    schema = f"shard long, embedding array<double>, {bounds_schema}"
    return Shards(
        sharded,
        _broadcast_directory_pages(
            sharded.groupBy("shard").applyInArrow(
                lambda shard: describe(shard), schema
            ),
            tiling,
        ),
        tiling,
    )
