"""Machine learning models. Each logs its evaluation metrics on held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit

from sheetmill.models.document_types import predict_document_types
from sheetmill.models.header_aliases import propose_aliases
from sheetmill.models.plan_shapes import cluster_plan_shapes
from sheetmill.models.rates import estimate_rates
from sheetmill.models.search_ranking import rerank_hits
from sheetmill.operators.documents import get_accepted_uploads, with_text
from sheetmill.plans import inputs
from sheetmill.sources.tables import read_table


def rate_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a rate for each rate card row from other workbooks' cards, as a suggestion for missing rates."""
    return estimate_rates(inputs.card(spark, folder)).predictions


def plan_shape_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster plans into four groups by distribution of hours over time, e.g. front-loaded, flat or back-loaded."""
    return cluster_plan_shapes(inputs.read_raw_lines(spark, folder))


def document_type_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each indexed document's type from its text, to impute missing types and flag suspect labels."""
    current_docs = inputs.read_current_documents(spark, folder, "doc_type", "file_id")
    return predict_document_types(
        with_text(current_docs, read_table(spark, folder, "doc_files"))
    ).predictions


def header_mapping_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the closest standard column for each unknown header and whether to propose the header as an alias."""
    return propose_aliases(inputs.sheet_rows(spark, folder)).predictions


def partner_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Map partner firms' header variants to standard columns, training on both partner and in-house sheets.

    Adopting the proposed aliases makes most partner workbooks loadable without breaking any that already load.
    """
    sheet_dfs = [
        read_table(spark, folder, table_name).withColumn(
            "workbook_id", concat_ws(" ", lit(table_name), "workbook_id")
        )
        for table_name in ("sheet_rows", "partner_rows")
    ]
    return propose_aliases(DataFrame.union(*sheet_dfs)).predictions


def search_rank_model(spark: SparkSession, folder: str) -> DataFrame:
    """Rerank the point-in-time hits of each logged search with a model that predicts which hits callers fetch."""
    uploads, files, patients = inputs.read_upload_tables(spark, folder)
    requests = read_table(spark, folder, "api_requests")
    return rerank_hits(
        requests, get_accepted_uploads(uploads, files, patients), files
    ).predictions
