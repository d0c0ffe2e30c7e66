"""Recursive file listing as a DataFrame, paginated so that no process holds a whole directory in memory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheetmill.filesystem import Folder
from sheetmill.scratch import materialize, new_scratch_path
from sheetmill.sources import storage

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(storage)

FOLDERS_PER_TASK = 1_000

# Executors can only paginate mounted storage. Elsewhere, the driver lists levels of up to this many folders via Hadoop.
MAX_DRIVER_FOLDERS = 64

ENTRY_FIELDS = "path string, is_folder boolean, size_bytes bigint, changed_ns bigint"


def _list_with_hadoop(
    spark: SparkSession, paths: Sequence[str], suffixes: tuple[str, ...]
) -> DataFrame:
    """List directories sequentially on the driver, writing each page before fetching the next."""
    entries = (
        (
            f"{path}/{name}",
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime() * 10**6,
        )
        for path in paths
        for name, status in Folder(spark, path).entries()
    )
    listing_path = Folder(spark, new_scratch_path(spark, "listing")).make("pages")
    for page in storage.pages(entries, suffixes):
        spark.createDataFrame(pa.table(page)).coalesce(1).write.mode("append").parquet(
            listing_path
        )
    return spark.read.schema(ENTRY_FIELDS).parquet(listing_path)


def list_files(
    spark: SparkSession, location: str, suffixes: tuple[str, ...]
) -> DataFrame:
    """Recursively list files matching `suffixes`, returning their `path`, `size_bytes` and `changed_ns`.

    If `location` is a file, only that file is returned. Directories are listed breadth-first, in parallel.
    Spark's `binaryFile` source is unsuitable: it holds the listing in one process and silently skips empty files
    and names that start with `_`, whereas every delivered file must be accounted for.
    """
    root = Folder(spark, location)
    if not root.exists():
        raise FileNotFoundError(f"No such file or folder: {location}")
    use_hadoop = root.is_folder() and not storage.is_mounted(root.qualified())
    dirs_df, dir_count = (
        spark.range(1, numPartitions=1).select(lit(root.qualified()).alias("path")),
        1,
    )
    files_df = None
    while dir_count:
        if use_hadoop and dir_count <= MAX_DRIVER_FOLDERS:
            entries_df = _list_with_hadoop(
                spark, [row.path for row in dirs_df.collect()], suffixes
            )
        else:
            num_tasks = max(
                min(dir_count, spark.sparkContext.defaultParallelism),
                dir_count // FOLDERS_PER_TASK,
            )
            partitioned_df = (
                dirs_df.repartition(num_tasks) if num_tasks > 1 else dirs_df
            )
            entries_df = materialize(
                partitioned_df.mapInArrow(
                    partial(storage.list_entries, suffixes), ENTRY_FIELDS
                ),
                "listing",
            )
        new_files_df, dirs_df = entries_df.filter("NOT is_folder").drop(
            "is_folder"
        ), entries_df.filter("is_folder").select("path")
        files_df = new_files_df if files_df is None else files_df.union(new_files_df)
        dir_count = dirs_df.count()
    return files_df
