"""Shared scratch storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sheetmill.errors import SheetmillError
from sheetmill.filesystem import Folder
from sheetmill.session import is_local

_run_folders: dict[str, str] = {}
_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise SheetmillError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    if shared_folder not in _run_folders:
        _run_folders[shared_folder] = Folder(spark, shared_folder).make_temporary(
            "sheetmill"
        )
    return _run_folders[shared_folder]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this run's scratch folder. By default it is retained until the application exits."""
    return f"{_step_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch paths created within the block on exit, so long-running jobs do not fill the disk."""
    with Folder(spark, _get_run_folder(spark)).temporary("step") as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss and uses no executor memory. Downstream steps
    can prune its columns and choose a join strategy based on its actual size.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
