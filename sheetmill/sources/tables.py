"""Schemas and readers for the standard input tables, each a Parquet file or directory under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_RATE_CARD_FIELDS = "market_region string, department string, level string, role string, rate string, cost_rate string"

SCHEMAS = {
    "workbook_files": "workbook_id bigint, delivery_id bigint, path string, received_at timestamp_ntz, "
    "content binary",
    "sheet_rows": "workbook_id bigint, sheet_idx int, sheet_name string, row_idx bigint, "
    "cells array<string>, kinds array<string>",
    "plan_books": "workbook_id bigint, project_id bigint, copied_from bigint, client_cell string, "
    "title_cell string, saved_at timestamp_ntz, received_at timestamp_ntz",
    "plan_lines": "workbook_id bigint, row_idx bigint, market_region string, department string, role string, "
    "category string, team string, specialization string, staff_name string, bill_rate string, "
    "discount_override string, bill_rate_override string, final_billable_rate string, cost_rate string, "
    "stated_hours string, stated_fees string, notes string, weeks array<struct<week string, cell string>>",
    "rate_lines": f"workbook_id bigint, rate_row bigint, {_RATE_CARD_FIELDS}",
    "master_rates": f"rate_row bigint, {_RATE_CARD_FIELDS}",
    "patients": "patient_id bigint, practice string, registered_at timestamp_ntz",
    "encounters": "encounter_id bigint, patient_id bigint, started_at timestamp_ntz",
    "doc_files": "file_id bigint, path string, media_type string, content binary",
    "doc_uploads": "upload_id bigint, doc_id bigint, patient_id bigint, encounter_id bigint, file_id bigint, "
    "doc_type string, tags array<string>, channel string, created_at timestamp_ntz, received_at timestamp_ntz",
    "api_requests": "request_id bigint, caller_id bigint, route string, patient_id bigint, q string, "
    "doc_id bigint, link_id bigint, requested_at timestamp_ntz, logged_at timestamp_ntz",
}
SCHEMAS["partner_rows"] = SCHEMAS["sheet_rows"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a standard table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several standard tables in the given order."""
    return [read_table(spark, folder, name) for name in names]
