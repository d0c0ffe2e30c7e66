"""Read the standard tables and prepare them as operator inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheetmill.jobs.document_tables import TextIndex
from sheetmill.operators import documents, pricing, revisions
from sheetmill.operators.partitioning import spread
from sheetmill.scratch import new_scratch_path
from sheetmill.sources.tables import read_table, read_tables


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw plan lines, repartitioned across all cores."""
    return spread(read_table(spark, folder, "plan_lines"), "workbook_id", "row_idx")


def lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the plan lines, repartitioned across all cores."""
    return pricing.clean_lines(read_raw_lines(spark, folder))


def read_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the plan lines without repartitioning, for lightweight or selective queries."""
    return pricing.clean_lines(read_table(spark, folder, "plan_lines"))


def card(spark: SparkSession, folder: str, table_name: str = "rate_lines") -> DataFrame:
    """Read rate card rows from `table_name`, which defaults to the rates of all workbooks."""
    return pricing.card_rows(read_table(spark, folder, table_name))


def read_lines_and_card(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Read the cleaned plan lines and rate card rows for the pricing join."""
    return lines(spark, folder), card(spark, folder)


def metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Read each workbook's metadata, including its client and project."""
    return pricing.extract_workbook_metadata(read_table(spark, folder, "plan_books"))


def read_current_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest revision of each project."""
    return revisions.latest_revisions(read_table(spark, folder, "plan_books"))


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw rows of all sheets."""
    return read_table(spark, folder, "sheet_rows")


def read_upload_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the uploads table and the files and patients tables used to validate it."""
    return read_tables(spark, folder, "doc_uploads", "doc_files", "patients")


def read_current_documents(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Read the current version of each document with the requested `columns`."""
    return documents.get_current_documents(*read_upload_tables(spark, folder), *columns)


def build_text_index(spark: SparkSession, folder: str) -> TextIndex:
    """Index all current documents in one batch, materialized as a table for reuse across searches."""
    uploads, files, patients = read_upload_tables(spark, folder)
    index = TextIndex(spark, new_scratch_path(spark, "index"))
    index.update(documents.get_accepted_uploads(uploads, files, patients), files)
    return index
