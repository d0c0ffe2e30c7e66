"""Read .xlsx files into a single DataFrame of sheet rows."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer
from pyspark.sql.types import StructType

from sheetmill.operators.partitioning import spread
from sheetmill.sources import file_tasks, xlsx
from sheetmill.sources.folders import list_files

# Pickle the task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(file_tasks)
cloudpickle.register_pickle_by_value(xlsx)

WORKBOOK_SUFFIXES = (".xlsx", ".xlsm")

FILES_PER_TASK = 1_000
BYTES_PER_TASK = 32 * 2**20

SHEET_ROW_FIELDS = (
    "sheet_idx int, sheet_name string, row_idx bigint, columns array<int>, cells array<string>, kinds array<string>, "
    "error string, error_detail string"
)


def list_workbooks(spark: SparkSession, location: str) -> DataFrame:
    """List the workbooks in a directory tree, or a single file, as `workbook_id`, `path` and `version`.

    The ID is the file's path, and the version combines its size and modification time.
    """
    files_df = list_files(spark, location, WORKBOOK_SUFFIXES)
    return files_df.selectExpr(
        "path AS workbook_id",
        "path",
        "concat(size_bytes, ' bytes at ', changed_ns) AS version",
    )


def scan_workbooks(
    files_df: DataFrame,
    sheets: Collection[str] | None = None,
    max_row: int | None = None,
) -> DataFrame:
    """Decode workbooks into one row per non-empty sheet row.

    `files_df` must have a `workbook_id` and either binary `content` or a `path` for executors to read.
    Its other columns are passed through to every row. `cells` holds the cell texts starting at column A, and
    `kinds` holds each cell's type: string, number, date, bool, error or blank.

    Every file and sheet appears in the output. An empty sheet produces one row with a null `row_idx`, and a
    missing or corrupt file produces one row with only `error` and `error_detail`.

    Spark cannot push filters down into Python, so `sheets` and `max_row` limit the returned rows. Every
    sheet is still listed and validated, so a file's error status does not depend on these filters.
    """
    return densify_rows(decode_files(files_df, sheets, max_row))


def decode_files(
    files_df: DataFrame,
    sheets: Collection[str] | None = None,
    max_row: int | None = None,
) -> DataFrame:
    """Decode workbooks into the storage format, where sparse rows hold only non-blank cells and their `columns`."""
    passthrough_fields = [field for field in files_df.schema if field.name != "content"]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(SHEET_ROW_FIELDS)])
    decode = partial(file_tasks.decode_workbooks, sheets=sheets, max_row=max_row)
    if "content" in files_df.columns:
        files_df = spread(files_df, "workbook_id", bytes_per_core=BYTES_PER_TASK)
    elif not files_df.isStreaming:
        # A path's size does not reflect the cost of decoding its file, so size partitions by file count.
        parallelism = files_df.sparkSession.sparkContext.defaultParallelism
        files_df = files_df.repartition(
            max(parallelism, files_df.count() // FILES_PER_TASK), "workbook_id"
        )
    return files_df.mapInArrow(decode, schema)


def densify_rows(decoded_df: DataFrame) -> DataFrame:
    """Pad sparse `decode_files` output with blanks, row by row, so a high column index cannot bloat a whole batch."""

    def build_padding_expr(col_name: str, fill_expr: str) -> str:
        padded_cell_expr = f"array_append(array_repeat({fill_expr}, column - nvl(get(columns, at - 1), -1) - 1), {col_name}[at])"
        return f"IF(columns IS NULL, {col_name}, flatten(transform(columns, (column, at) -> {padded_cell_expr})))"

    # Wrapping the padding in a generator stops the optimizer from inlining it at every cell reference.
    cells_expr = build_padding_expr("cells", "string(NULL)")
    kinds_expr = build_padding_expr("kinds", "'blank'")
    dense_row_expr = (
        f"inline_outer(array(struct({cells_expr}, {kinds_expr}))) AS (_cells, _kinds)"
    )
    dense_cols = {"cells": col("_cells"), "kinds": col("_kinds")}
    return (
        decoded_df.selectExpr("*", dense_row_expr)
        .withColumns(dense_cols)
        .drop("columns", "_cells", "_kinds")
    )


def explode_cells(sheet_rows_df: DataFrame) -> DataFrame:
    """Explode sheet rows into one row per non-blank cell. Empty sheets and failed files keep their single row."""
    cells_df = sheet_rows_df.select(
        "*", posexplode_outer("cells").alias("col_idx", "value")
    )
    return cells_df.filter("value IS NOT NULL OR row_idx IS NULL").selectExpr(
        "workbook_id",
        "sheet_idx",
        "sheet_name",
        "row_idx",
        "col_idx",
        "get(kinds, col_idx) AS kind",
        "value",
        "error",
    )
