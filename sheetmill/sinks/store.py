"""Plain partitioned Parquet tables, updated by rewriting only the partitions with deleted or replaced rows.

A commit stages its new partitions and then swaps them in, so `spark.read.parquet` on a table's folder returns only its
current rows. There is no transaction log. A single marker file identifies the latest commit, and renaming it is the
commit point: if two writers start from the same marker, only one can succeed.

    root/entries/patient_group=3/part-*.parquet    table data
    root/_commit/7-9f3ab1c0-label                  commit marker
    root/_staged/7-9f3ab1c0/                       staged files of an in-progress commit
    root/_replaced/7-9f3ab1c0/                     superseded files, kept until a retention policy removes them
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager, nullcontext, suppress
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from sheetmill.errors import ConcurrentWriteError
from sheetmill.filesystem import Folder
from sheetmill.operators.joins import broadcast_if_small, join_on, filter_by_ids
from sheetmill.operators.partitioning import (
    fits_broadcast,
    is_small,
    open_partition_files,
    spread,
)
from sheetmill.scratch import materialize
from sheetmill.sinks.buckets import BucketSpec
from sheetmill.sinks.schemas import (
    LOAD_COLUMN,
    SCHEMA_METADATA_FILE,
    read_schema_metadata,
    serialize_schema_metadata,
    widened,
)
from sheetmill.sinks.swap import Move, RenameTransaction, plan_merge_moves

MAX_DEFAULT_GROUPS = 256


@dataclass(frozen=True)
class TableSpec:
    """Definition of a table in a `TableStore`. Rows are replaced by matching on `key`.

    The table is partitioned by a hash of `grouped_by`, by its low-cardinality last column `split_by`, or otherwise by
    commit number. `widens` enables schema evolution: the schema comes from the written data, and the declared
    `columns` apply only until the first write. `options` are passed to the Parquet writer.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    grouped_by: str | None = None
    split_by: str | None = None
    bucketed_by: tuple[str, ...] = ()
    widens: bool = False
    options: Mapping[str, str] = field(default_factory=dict, hash=False)

    @property
    def partition(self) -> str:
        """The name of the partition column."""
        return (
            f"{self.grouped_by.removesuffix('_id')}_group"
            if self.grouped_by
            else self.split_by or LOAD_COLUMN
        )

    @property
    def stored_columns(self) -> str:
        """The DDL schema string, including the partition column."""
        return (
            self.columns if self.split_by else f"{self.columns}, {self.partition} int"
        )

    @cached_property
    def stored_schema(self) -> StructType:
        """The `stored_columns` DDL parsed into a `StructType`."""
        return StructType.fromDDL(self.stored_columns)

    def plain(self, rows: DataFrame) -> DataFrame:
        """Drop the partition column unless it is one of the declared `columns`."""
        return rows if self.split_by else rows.drop(self.partition)


class _CommitMarker(NamedTuple):
    number: int
    writer: str
    label: str

    @property
    def commit(self) -> str:
        return f"{self.number}-{self.writer}"

    @property
    def path(self) -> str:
        return f"_commit/{self.commit}-{quote(self.label, safe='')}"


class Commit:
    """A set of table writes that are committed together. Each table can be written at most once per commit."""

    def __init__(self, store: TableStore, marker: _CommitMarker) -> None:
        self._store, self.number = store, marker.number
        self._staged = f"_staged/{marker.commit}"
        self._replaced = f"_replaced/{marker.commit}"
        self.moves: list[Move] = []

    def write(
        self,
        table: TableSpec,
        rows: DataFrame,
        replacing: Collection[str] = (),
        columns: StructType | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Append `rows`, overwriting the partitions whose values are listed in `replacing`.

        With schema evolution, `columns` (default: the schema of `rows`) is merged into the table schema. Set `arranged`
        if `rows` is already partitioned and sorted. Returns the staged rows, which are readable until the commit ends.
        """
        store, folder = self._store, self._store.folder
        staging_folder = folder.sub(f"{self._staged}/{table.name}")
        partitioned_df = self._filed(
            table,
            rows if table.widens else rows.to(StructType.fromDDL(table.columns)),
            arranged,
        )
        if table.bucketed_by:
            store.buckets(table).write(partitioned_df, staging_folder, table.options)
        else:
            with open_partition_files(rows.sparkSession) if arranged else nullcontext():
                partitioned_df.write.partitionBy(table.partition).options(
                    **table.options
                ).parquet(staging_folder.path)
        replaced_paths = [
            f"{table.name}/{table.partition}={value}" for value in replacing
        ]
        self.moves += [(path, f"{self._replaced}/{path}") for path in replaced_paths]
        if staging_folder.data_names():
            self.moves += plan_merge_moves(
                folder,
                f"{self._staged}/{table.name}",
                table.name,
                frozenset(replaced_paths),
            )
            if table.widens:
                self._widen(table, columns or rows.schema)
        return table.plain(
            store.spark.read.schema(partitioned_df.schema).parquet(staging_folder.path)
        )

    def arrange(self, table: TableSpec, rows: DataFrame) -> DataFrame:
        """Repartition and sort `rows` as a write to `table` would, so callers can shuffle before exploding them."""
        return table.plain(self._filed(table, rows))

    def replace(
        self,
        table: TableSpec,
        stale_df: DataFrame,
        rows: DataFrame,
        arranged: bool = False,
    ) -> None:
        """Delete existing rows whose key appears in `stale_df`, then insert `rows`.

        `stale_df` also identifies the affected partitions. Only those are read and rewritten; inserts into other
        partitions just append files. If `arranged` is set, neither the new nor the retained rows are shuffled.
        """
        if affected_partitions := self._store.partitions(table, holding=stale_df):
            existing_df = table.plain(
                self._store.scan(table).filter(
                    col(table.partition).cast("string").isin(affected_partitions)
                )
            )
            keys_df = stale_df.select(*table.key)
            retained_df = join_on(
                existing_df,
                broadcast_if_small(keys_df) if arranged else keys_df.distinct(),
                table.key,
                "anti",
            )
            rows = retained_df.unionByName(rows.select(retained_df.columns))
        self.write(table, rows, replacing=affected_partitions, arranged=arranged)

    def upsert(self, table: TableSpec, rows: DataFrame) -> None:
        """Upsert `rows` by key. The table's key must determine the partition."""
        upserts_df = materialize(rows, "upserts")
        self.replace(table, upserts_df, upserts_df)

    def _filed(
        self, table: TableSpec, rows: DataFrame, arranged: bool = False
    ) -> DataFrame:
        """Add the partition column and cluster each hash partition into few files, letting AQE split skewed ones."""
        if not table.grouped_by:
            return (
                rows
                if table.split_by
                else rows.withColumn(table.partition, lit(self.number))
            )
        keyed_df = rows.withColumn(table.partition, self._store.partition_of(table))
        if table.bucketed_by or arranged:
            return keyed_df
        repartitioned_df = (
            spread(keyed_df, table.partition)
            if is_small(keyed_df)
            else keyed_df.hint("rebalance", table.partition)
        )
        return repartitioned_df.sortWithinPartitions(table.partition, *table.key)

    def _widen(self, table: TableSpec, columns: StructType) -> None:
        folder = self._store.folder
        metadata_path = f"{table.name}/{SCHEMA_METADATA_FILE}"
        existing_schema = read_schema_metadata(folder.sub(table.name))
        if (merged_schema := widened(existing_schema, columns)) != existing_schema:
            folder.write(
                f"{self._staged}/_schemas/{metadata_path}",
                serialize_schema_metadata(merged_schema),
            )
            self.moves += (
                [(metadata_path, f"{self._replaced}/{metadata_path}")]
                if existing_schema
                else []
            )
            self.moves.append(
                (f"{self._staged}/_schemas/{metadata_path}", metadata_path)
            )


class TableStore:
    """A folder of tables that supports one writer at a time.

    The numbers of hash partitions (`groups`) and `buckets` derive from the cluster's default parallelism unless given,
    and are fixed by the first commit. More groups reduce write amplification for small batches, and more buckets
    increase join parallelism.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        groups: int | None = None,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, root)
        parallelism = spark.sparkContext.defaultParallelism
        self._wanted = {
            "groups": groups or min(parallelism, MAX_DEFAULT_GROUPS),
            "buckets": buckets or parallelism,
        }
        self._fixed: dict[str, int] = {}

    def last_label(self) -> str | None:
        """Return the latest commit's label, which lets a stream detect that a replayed batch is already committed."""
        return marker.label if (marker := self._settled()) else None

    @contextmanager
    def commit(self, label: str = "update") -> Iterator[Commit]:
        """Commit the block's writes on exit. Nothing is committed if the block raises or the process dies first.

        Uses optimistic concurrency: if another writer has committed since the block began, this commit aborts with
        `ConcurrentWriteError`. Any reads that the writes depend on must therefore happen inside the block. An
        interrupted partition swap is completed by the next read or commit.
        """
        base_marker = self._settled() or self._create()
        marker = _CommitMarker(base_marker.number + 1, uuid.uuid4().hex[:12], label)
        commit = Commit(self, marker)
        conflict_message = f"Another writer has changed {self.folder.path}"
        try:
            yield commit
            if commit.moves:
                archive_move = (
                    f"_staged/{marker.commit}",
                    f"_replaced/{marker.commit}/{marker.commit}",
                )
                self._swap(marker).prepare([*commit.moves, archive_move])
                self.folder.move(base_marker.path, marker.path)
        except Exception as error:
            # A write conflict can also surface as missing input files, if the other writer replaced them.
            if self._marker() not in (base_marker, marker):
                raise ConcurrentWriteError(conflict_message) from error
            raise
        self._swap(marker).finish()

    def scan(self, table: TableSpec, bucketed: bool = False) -> DataFrame:
        """Read the table, including its partition column. The DataFrame is valid until the next commit."""
        self._settled()
        folder = self.folder.sub(table.name)
        if not folder.exists():
            empty_expr = f"inline(CAST(NULL AS array<struct<{table.stored_columns}>>))"
            return self.spark.range(1).selectExpr(empty_expr).limit(0)
        if bucketed:
            return self.buckets(table).read(self.spark, folder, table.stored_columns)
        if table.widens:
            return self.spark.read.schema(read_schema_metadata(folder)).parquet(
                folder.path
            )
        return self.spark.read.schema(table.stored_schema).parquet(folder.path)

    def read(self, table: TableSpec, only: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows that match the keys in `only`.

        The filter is applied at the scan, so a small batch reads few partitions and shuffles only matching rows.
        """
        rows = self.scan(table)
        if only is None or not self.partitions(table):
            return table.plain(rows)
        if table.grouped_by in only.columns and not fits_broadcast(rows):
            rows = rows.filter(
                col(table.partition).isin(
                    [*map(int, self.partitions(table, holding=only))]
                )
            )
        return filter_by_ids(table.plain(rows), only)

    def partition_of(self, table: TableSpec, value: Column | None = None) -> Column:
        """Return the table's partition expression. If given, `value` is hashed instead of the `grouped_by` column."""
        if not table.grouped_by:
            return col(table.partition)
        key_type = table.stored_schema[table.grouped_by].dataType
        key_col = (col(table.grouped_by) if value is None else value).cast(key_type)
        return pmod(xxhash64(key_col), lit(self._layout()["groups"])).cast("int")

    def partitions(
        self, table: TableSpec, holding: DataFrame | None = None
    ) -> list[str]:
        """List the table's existing partition values, optionally limited to those that rows in `holding` map to."""
        existing_partitions = [
            name.partition("=")[2] for name in self.folder.sub(table.name).data_names()
        ]
        if holding is None or not existing_partitions:
            return existing_partitions
        target_partitions = holding.agg(
            collect_set(self.partition_of(table).cast("string"))
        ).first()[0]
        return sorted(set(existing_partitions).intersection(target_partitions))

    def buckets(self, table: TableSpec) -> BucketSpec:
        """Return the `BucketSpec` for a bucketed table."""
        return BucketSpec(table.partition, table.bucketed_by, self._layout()["buckets"])

    def unused_folders(self) -> list[str]:
        """List superseded data folders and the staging folders of failed commits, for a retention policy to delete."""
        last_commit_number = marker.number if (marker := self._settled()) else 0
        failed_commits = [
            name
            for name in self.folder.sub("_staged").names()
            if int(name.partition("-")[0]) <= last_commit_number
        ]
        replaced_paths = [
            self.folder / f"_replaced/{name}"
            for name in self.folder.sub("_replaced").names()
        ]
        return replaced_paths + [
            self.folder / f"_staged/{name}" for name in failed_commits
        ]

    def _layout(self) -> dict[str, int]:
        if not self._fixed and self.folder.holds("_commit"):
            self._fixed = json.loads(self.folder.read("_commit/_layout"))
        return self._fixed or self._wanted

    def _create(self) -> _CommitMarker:
        with self.folder.temporary("_draft") as path, suppress(FileExistsError):
            temp_folder = Folder(self.spark, path)
            temp_folder.write("_commit/_layout", json.dumps(self._wanted).encode())
            temp_folder.write(_CommitMarker(0, "none", "created").path, b"")
            self.folder.move(f"{path.rpartition('/')[2]}/_commit", "_commit")
        return self._settled()

    def _marker(self) -> _CommitMarker | None:
        marker_parts = (
            name.split("-", 2) for name in self.folder.sub("_commit").data_names()
        )
        return max(
            (
                _CommitMarker(int(number), writer, unquote(label))
                for number, writer, label in marker_parts
            ),
            default=None,
        )

    def _swap(self, marker: _CommitMarker) -> RenameTransaction:
        return RenameTransaction(self.folder, f"_staged/{marker.commit}/_plan")

    def _settled(self) -> _CommitMarker | None:
        """Complete any pending partition swap and return the latest commit marker, if there is one."""
        if marker := self._marker():
            self._swap(marker).finish()
        return marker
