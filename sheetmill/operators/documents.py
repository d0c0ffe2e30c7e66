"""Document processing for an upload feed: reference validation, latest-version selection and text indexing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode_outer,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from sheetmill.functions.cells import label
from sheetmill.functions.text import decode_text, term_counts, tokens
from sheetmill.operators.joins import join_on, lookup_join
from sheetmill.operators.ordering import last_by

# Each upload is a version of its document. Versions are ordered by event time, not arrival time.
VERSION_ORDER = ("updated_at", "upload_id")


def validate_uploads(
    uploads: DataFrame, files: DataFrame, patients: DataFrame
) -> DataFrame:
    """Add a `status` to each upload, plus the `path`, `size_bytes` and `text` of its file if it exists.

    The status is `no_patient`, `no_file` or `accepted`. File contents are read only if size or text is selected.
    """
    stored_files = files.select(
        "file_id",
        lit(True).alias("has_file"),
        "path",
        expr("bigint(length(content)) AS size_bytes"),
        decode_text(col("content"), col("media_type")).alias("text"),
    )
    joined = lookup_join(
        uploads,
        patients.selectExpr("patient_id", "true AS has_patient"),
        "patient_id",
        "upload_id",
    )
    status = (
        when(isnull("has_patient"), "no_patient")
        .when(isnull("has_file"), "no_file")
        .otherwise("accepted")
    )
    return (
        lookup_join(joined, stored_files, "file_id", "upload_id")
        .withColumn("status", status)
        .drop("has_patient", "has_file")
    )


def get_accepted_uploads(
    uploads: DataFrame, files: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return the uploads that reference a known patient and a stored file, with that file's `path`."""
    return (
        validate_uploads(uploads, files, patients)
        .filter("status = 'accepted'")
        .drop("status", "size_bytes", "text")
    )


def verify_encounters(df: DataFrame, encounters: DataFrame) -> DataFrame:
    """Set `encounter_id` to null where it is unknown or belongs to a different patient."""
    join_keys = ["encounter_id", "patient_id"]
    joined = lookup_join(
        df,
        encounters.selectExpr(*join_keys, "true AS verified"),
        join_keys,
        "upload_id",
    )
    return joined.withColumn(
        "encounter_id", expr("IF(verified, encounter_id, NULL)")
    ).drop("verified")


def to_catalog_versions(accepted_uploads: DataFrame) -> DataFrame:
    """Convert accepted uploads to catalog rows, treating each as its document's only version."""
    return accepted_uploads.withColumns(
        {"first_created_at": col("created_at"), "updated_at": col("created_at")}
    )


def get_latest_versions(
    versions: DataFrame, *columns: str, **extra_aggs: Column
) -> DataFrame:
    """Return `upload_id`, `updated_at` and the requested `columns` from the latest version of each document.

    `first_created_at`, if requested, is the minimum across all versions. Duplicates and input order do not affect
    the result, which can be passed back in with new versions for an incremental merge. `extra_aggs` maps column
    names to custom aggregate expressions.
    """
    selected_cols = dict.fromkeys(["doc_id", *VERSION_ORDER, *columns, *extra_aggs])
    first_created_agg = (
        {"first_created_at": F.min("first_created_at")}
        if "first_created_at" in selected_cols
        else {}
    )
    return last_by(
        versions.select(*selected_cols),
        ["doc_id"],
        VERSION_ORDER,
        **first_created_agg,
        **extra_aggs,
    )


def get_changed_documents(
    accepted_uploads: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the new and changed documents to upsert into `existing`, with the same columns.

    The extra `former` column holds the existing row, or null for a new document.
    """
    with_former = existing.withColumn("former", struct("*"))
    versions = (
        to_catalog_versions(accepted_uploads)
        .select(existing.columns)
        .unionByName(with_former, allowMissingColumns=True)
    )
    merged = get_latest_versions(versions, *existing.columns, former=F.max("former"))
    return merged.filter(~struct(*existing.columns).eqNullSafe(col("former")))


def get_current_documents(
    uploads: DataFrame, files: DataFrame, patients: DataFrame, *columns: str
) -> DataFrame:
    """Return the latest accepted version of each document in a complete feed, with the requested `columns`."""
    return get_latest_versions(
        to_catalog_versions(get_accepted_uploads(uploads, files, patients)), *columns
    )


def build_version_intervals(accepted_uploads: DataFrame) -> DataFrame:
    """Deduplicate accepted uploads and add their `replaced_at` time, which is null for the current version.

    Versions are windowed by document and day; the window across a document's days sees only each day's first version.
    """
    versions = accepted_uploads.select(
        "upload_id", "doc_id", "patient_id", "file_id", "created_at"
    ).distinct()
    with_day = versions.withColumn("day", to_date("created_at"))
    next_day_sql = (
        "lead(min(created_at)) OVER (PARTITION BY doc_id ORDER BY day) AS next_day_at"
    )
    same_day_sql = "lead(created_at) OVER (PARTITION BY doc_id, day ORDER BY created_at, upload_id)"
    joined = join_on(
        with_day,
        with_day.groupBy("doc_id", "day").agg(expr(next_day_sql)),
        ["doc_id", "day"],
    )
    return joined.selectExpr(
        *versions.columns, f"nvl({same_day_sql}, next_day_at) AS replaced_at"
    )


def with_text(documents: DataFrame, files: DataFrame) -> DataFrame:
    """Add the `text` for each row's `file_id`, or null if the file is not valid UTF-8 plain text."""
    text_files = files.filter("media_type = 'text/plain'").select(
        "file_id", "media_type", "content"
    )
    text = decode_text(col("content"), col("media_type"))
    return (
        join_on(documents, text_files, "file_id", "left")
        .withColumn("text", text)
        .drop("media_type", "content")
    )


def postings(texts: DataFrame) -> DataFrame:
    """Explode each row's `text` into one row per distinct `term` with its frequency `tf`, without a shuffle."""
    tokenized = texts.withColumn("tokens", sort_array(tokens("text"))).drop("text")
    return tokenized.select("*", inline(term_counts(col("tokens")))).drop("tokens")


def index_sizes(index: DataFrame, *group_cols: str) -> DataFrame:
    """Count an index's documents, distinct terms, postings and tokens by `group_cols` and patient."""
    return index.groupBy(*group_cols, "patient_id").agg(
        expr("count(DISTINCT doc_id) AS documents"),
        expr("count(DISTINCT term) AS terms"),
        expr("count(*) AS postings"),
        expr("sum(tf) AS tokens"),
    )


def count_documents_by_tag(documents: DataFrame, patients: DataFrame) -> DataFrame:
    """Count documents and patients by practice, document type and tag. Untagged documents count under a null tag."""
    tags = array_distinct(array_compact(transform("tags", label)))
    tagged = join_on(
        documents, patients.select("patient_id", "practice"), "patient_id"
    ).select(
        "practice",
        label("doc_type").alias("doc_type"),
        explode_outer(tags).alias("tag"),
        "patient_id",
        "updated_at",
    )
    return tagged.groupBy("practice", "doc_type", "tag").agg(
        expr("count(*) AS documents"),
        expr("count(DISTINCT patient_id) AS patients"),
        expr("max(updated_at) AS last_updated"),
    )
