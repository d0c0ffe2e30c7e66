"""Reconciliation of the file store against the uploads that reference its files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from sheetmill.operators import documents
from sheetmill.operators.joins import join_on
from sheetmill.scratch import materialize


def audit_files(uploads: DataFrame, files: DataFrame, patients: DataFrame) -> DataFrame:
    """Return one row per stored or referenced file with its `state`: lost, current, superseded, rejected or orphan.

    `first_copy` is the smallest file ID with the same content, and `patients` counts the patients whose current documents
    use any copy; more than one suggests a misfiled document. Empty files are not treated as duplicates. Contents are read
    once and compared by SHA-256 digest, so they are never shuffled.
    """
    distinct_uploads = uploads.select(
        "upload_id", "doc_id", "patient_id", "file_id", "created_at"
    ).distinct()
    validated = documents.validate_uploads(
        distinct_uploads.filter("file_id IS NOT NULL"), files, patients
    )
    validated = materialize(
        validated.select(
            *distinct_uploads.columns, expr("status = 'accepted' AS accepted")
        ),
        "screened",
    )
    latest_versions = documents.get_latest_versions(
        documents.to_catalog_versions(validated.filter("accepted")),
        "patient_id",
        "file_id",
    )
    file_patients = latest_versions.select("file_id", "patient_id").distinct()

    digest_sql = (
        "IF(length(content) = 0, string(file_id), sha2(content, 256)) AS digest"
    )
    file_digests = materialize(
        files.selectExpr(
            "file_id", "bigint(length(content)) AS size_bytes", digest_sql
        ),
        "digests",
    )
    by_digest = (
        join_on(file_patients, file_digests, "file_id")
        .unionByName(file_digests, allowMissingColumns=True)
        .groupBy("digest")
    )
    digest_stats = by_digest.agg(
        expr("min(file_id) AS first_copy"),
        expr("count(DISTINCT patient_id) AS patients"),
    )

    references = (
        validated.select("file_id", "accepted")
        .union(file_patients.selectExpr("file_id", "NULL"))
        .groupBy("file_id")
    )
    reference_stats = references.agg(
        expr("count(accepted) AS uploads"),
        expr("bool_or(accepted) AS accepted"),
        expr("bool_or(accepted IS NULL) AS in_use"),
    )
    state_sql = """CASE WHEN digest IS NULL THEN 'lost' WHEN in_use THEN 'current' WHEN accepted THEN 'superseded'
               WHEN uploads > 0 THEN 'rejected' ELSE 'orphan' END AS state"""
    joined = join_on(file_digests, digest_stats, "digest").join(
        reference_stats, "file_id", "full"
    )
    return joined.selectExpr(
        "file_id",
        state_sql,
        "nvl(uploads, 0) AS uploads",
        "size_bytes",
        "first_copy",
        "patients",
    )
