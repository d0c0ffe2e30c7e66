"""Request log analysis: document access by caller and download link validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, when

from sheetmill.operators.joins import join_on

LINK_TTL = "INTERVAL 10 MINUTES"


def deduplicate_requests(requests: DataFrame, route: str, *columns: str) -> DataFrame:
    """Return `request_id` and `columns` for the requests to one route, dropping duplicate deliveries."""
    return (
        requests.filter(col("route") == route).select("request_id", *columns).distinct()
    )


def look_up_documents(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join each document request to its catalog entry and add the link's expiry time."""
    catalog_cols = ["patient_id", "doc_type", "tags", "path", "updated_at"]
    lookups = deduplicate_requests(requests, "document", "doc_id", "requested_at")
    joined = join_on(
        lookups,
        catalog.selectExpr("doc_id", "true AS found", *catalog_cols),
        "doc_id",
        "left",
    )
    expires_at_sql = f"IF(found, requested_at + {LINK_TTL}, NULL) AS expires_at"
    return joined.selectExpr(
        "request_id",
        "doc_id",
        "found IS NOT NULL AS found",
        *catalog_cols,
        expires_at_sql,
    )


def get_issued_links(requests: DataFrame) -> DataFrame:
    """Return the `link_id`, `doc_id` and `issued_at` of the links issued for document requests."""
    lookups = deduplicate_requests(requests, "document", "doc_id", "requested_at")
    return lookups.selectExpr(
        "request_id AS link_id", "doc_id", "requested_at AS issued_at"
    )


def link_status() -> Column:
    """Classify a download by comparing its `requested_at` with its link's `issued_at`."""
    return (
        when(isnull("issued_at"), "unknown_link")
        .when(expr("requested_at < issued_at"), "early")
        .when(expr(f"requested_at > issued_at + {LINK_TTL}"), "expired")
        .otherwise("valid")
    )


def summarize_patient_access(
    requests: DataFrame, catalog: DataFrame, patients: DataFrame
) -> DataFrame:
    """Count searches, lookups and downloads per patient and caller, with the first and last access times.

    A download is attributed to the caller that made it and to the document its link was issued for.
    """
    request_cols = ["route", "caller_id", "requested_at"]
    searches = join_on(
        deduplicate_requests(requests, "search", *request_cols, "patient_id"),
        patients,
        "patient_id",
        "semi",
    )
    downloads = join_on(
        deduplicate_requests(requests, "download", *request_cols, "link_id"),
        get_issued_links(requests),
        "link_id",
    )
    fetches = deduplicate_requests(requests, "document", *request_cols, "doc_id")
    fetches = fetches.unionByName(downloads.select(fetches.columns))
    patient_fetches = join_on(fetches, catalog.select("doc_id", "patient_id"), "doc_id")
    return (
        patient_fetches.unionByName(searches, allowMissingColumns=True)
        .groupBy("patient_id", "caller_id")
        .agg(
            expr("count_if(route = 'search') AS searches"),
            expr("count_if(route = 'document') AS lookups"),
            expr("count_if(route = 'download') AS downloads"),
            expr("count(DISTINCT doc_id) AS documents"),
            expr("min(requested_at) AS first_at"),
            expr("max(requested_at) AS last_at"),
        )
    )
