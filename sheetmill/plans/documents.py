"""Queries for ingesting, cataloging, indexing, searching and auditing clinic documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheetmill.jobs.batches import by_quarter
from sheetmill.jobs.document_tables import DocumentCatalog, TextIndex, ingest_uploads
from sheetmill.operators import access, documents, file_audit, search
from sheetmill.operators.joins import filter_by_ids
from sheetmill.plans import inputs, sql
from sheetmill.scratch import materialize, new_scratch_path
from sheetmill.sources.tables import read_table

_VERIFIED_ENCOUNTER = """(
    SELECT e.encounter_id FROM encounters e WHERE e.encounter_id = u.encounter_id AND e.patient_id = u.patient_id
) AS encounter_id"""

_MATCHES = f"""{sql.POSTINGS_CTE}, {sql.REQUESTS_CTE}, searches AS (
    SELECT request_id, patient_id, {sql.tokens("q")} AS typed, list_sort(list_distinct(typed)) AS terms
    FROM requests WHERE route = 'search'
), asked AS (
    SELECT request_id, patient_id, len(terms) AS needed, unnest(terms) AS term FROM searches
), matches AS (
    SELECT request_id, doc_id, sum(tf)::BIGINT AS score FROM asked JOIN postings USING (patient_id, term)
    GROUP BY request_id, doc_id, needed HAVING count(*) = needed
)"""


def document_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate uploads and link each to its patient, encounter and text, or reject it with a reason."""
    encounters = read_table(spark, folder, "encounters")
    return ingest_uploads(
        *inputs.read_upload_tables(spark, folder),
        encounters,
        new_scratch_path(spark, "uploads"),
    )


DOCUMENT_INGEST_SQL = f"""
WITH {sql.UPLOADS_CTE} SELECT upload_id, doc_id, patient_id, {_VERIFIED_ENCOUNTER}, status, path, size_bytes, text
FROM uploads u
"""


def document_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert accepted uploads into the catalog in quarterly batches and return each document's current metadata."""
    accepted = documents.get_accepted_uploads(*inputs.read_upload_tables(spark, folder))
    verified = materialize(
        documents.verify_encounters(accepted, read_table(spark, folder, "encounters")),
        "accepted",
    )
    catalog = DocumentCatalog(spark, new_scratch_path(spark, "catalog"))
    for _, batch in by_quarter(verified):
        catalog.merge(batch)
    return catalog.entries()


DOCUMENT_CATALOG_SQL = f"""
WITH {sql.CATALOG_CTE}
SELECT doc_id, upload_id, patient_id, {_VERIFIED_ENCOUNTER}, doc_type, tags, path, first_created_at, updated_at
FROM catalog u
"""


def text_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the search index for all patients' current documents and read back its postings."""
    return inputs.build_text_index(spark, folder).postings()


TEXT_INDEX_SQL = f"WITH {sql.POSTINGS_CTE} SELECT * FROM postings"


def text_index_update(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored index in quarterly batches and report its size per patient after each update.

    Sizes are recomputed only for patients affected by an update; all other sizes are carried forward.
    """
    uploads, files, patients = inputs.read_upload_tables(spark, folder)
    validated = materialize(
        documents.validate_uploads(uploads, files, patients).drop("size_bytes", "text"),
        "screened",
    )
    index = TextIndex(spark, new_scratch_path(spark, "index"))
    sizes = documents.index_sizes(index.postings())
    snapshots = sizes.select(lit("").alias("period"), "*")
    for period, batch in by_quarter(validated):
        affected_ids = materialize(
            index.update(batch.filter("status = 'accepted'"), files).distinct(),
            "touched",
        )
        updated_sizes = documents.index_sizes(
            filter_by_ids(index.postings(), affected_ids)
        )
        sizes = materialize(
            sizes.join(affected_ids, "patient_id", "anti").union(updated_sizes),
            "index-sizes",
        )
        snapshots = snapshots.union(sizes.select(lit(period), "*"))
    return snapshots


TEXT_INDEX_UPDATE_SQL = f"""
WITH {sql.UPLOADS_CTE}, versions AS (
    SELECT p.period, u.*
    FROM (SELECT DISTINCT {sql.quarter("received_at")} AS period FROM uploads) p
    JOIN uploads u ON {sql.quarter("u.received_at")} <= p.period AND u.status = 'accepted'
    QUALIFY row_number() OVER (PARTITION BY p.period, doc_id ORDER BY created_at DESC, upload_id DESC) = 1
)
SELECT period, patient_id, count(DISTINCT doc_id) AS documents, count(DISTINCT term) AS terms,
       count(DISTINCT (doc_id, term)) AS postings, count(*) AS tokens
FROM (SELECT period, patient_id, doc_id, unnest({sql.tokens("text")}) AS term FROM versions) GROUP BY ALL
"""


def document_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten hits with snippets for each logged search, scoped to that patient's documents."""
    index = inputs.build_text_index(spark, folder)
    requests = read_table(spark, folder, "api_requests")
    return search.run_searches(
        requests, index.lists, index.documents(), read_table(spark, folder, "doc_files")
    )


DOCUMENT_SEARCH_SQL = f"""
WITH {_MATCHES}, hits AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id)::INT AS position
    FROM matches QUALIFY position <= 10
)
SELECT request_id, position, c.patient_id, doc_id, score,
       substr(text, greatest(instr(lower(text), typed[1]) - 40, 1), 120) AS snippet
FROM hits JOIN searches USING (request_id) JOIN catalog c USING (doc_id)
"""


def search_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find zero-result queries, which indicate gaps in ingestion or indexing."""
    requests = read_table(spark, folder, "api_requests")
    patients = read_table(spark, folder, "patients")
    index = inputs.build_text_index(spark, folder)
    return search.find_zero_result_queries(
        requests, index.lists, index.postings(), patients
    )


SEARCH_MISSES_SQL = f"""
WITH {_MATCHES}, outcomes AS (
    SELECT *, request_id NOT IN (SELECT request_id FROM matches) AS missed,
           request_id IN (SELECT request_id FROM asked ANTI JOIN postings USING (term)) AS unknown_term
    FROM searches SEMI JOIN patients USING (patient_id) WHERE len(terms) > 0
)
SELECT array_to_string(terms, ' ') AS query, count(*) AS searches, count(*) FILTER (missed) AS misses,
       count(DISTINCT patient_id) FILTER (missed) AS patients, unknown_term
FROM outcomes GROUP BY ALL HAVING misses > 0
"""


def frequent_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find the terms that occur in at least 0.5% of all searches."""
    return search.find_frequent_terms(read_table(spark, folder, "api_requests"))


FREQUENT_SEARCH_TERMS_SQL = f"""
WITH {sql.REQUESTS_CTE}, searches AS (SELECT q, count(*) OVER () AS searches FROM requests WHERE route = 'search')
SELECT term, count(*) AS requests, searches
FROM (SELECT searches, unnest(list_distinct({sql.tokens("q")})) AS term FROM searches)
GROUP BY ALL HAVING count(*) * 200 >= searches
"""


def document_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the metadata, path and link expiry time for each document request."""
    catalog = inputs.read_current_documents(
        spark, folder, "patient_id", "doc_type", "tags", "path"
    )
    return access.look_up_documents(read_table(spark, folder, "api_requests"), catalog)


DOCUMENT_LOOKUP_SQL = f"""
WITH {sql.CATALOG_CTE}, {sql.REQUESTS_CTE}
SELECT request_id, r.doc_id, c.doc_id IS NOT NULL AS found, c.patient_id, doc_type, tags, path, updated_at,
       if(found, requested_at + INTERVAL 10 MINUTES, NULL) AS expires_at
FROM requests r LEFT JOIN catalog c ON c.doc_id = r.doc_id WHERE route = 'document'
"""


def patient_access_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize document searches, lookups and downloads by patient and calling system."""
    requests = read_table(spark, folder, "api_requests")
    patients = read_table(spark, folder, "patients")
    return access.summarize_patient_access(
        requests, inputs.read_current_documents(spark, folder, "patient_id"), patients
    )


PATIENT_ACCESS_AUDIT_SQL = f"""
WITH {sql.CATALOG_CTE}, {sql.REQUESTS_CTE}, concerned AS (
    SELECT r.route, r.caller_id, r.requested_at, c.doc_id,
           if(r.route = 'search', r.patient_id, c.patient_id) AS patient_id
    FROM requests r
    LEFT JOIN requests issuer ON issuer.request_id = r.link_id AND issuer.route = 'document'
    LEFT JOIN catalog c ON c.doc_id = CASE r.route WHEN 'document' THEN r.doc_id WHEN 'download' THEN issuer.doc_id END
)
SELECT patient_id, caller_id, count(*) FILTER (route = 'search') AS searches,
       count(*) FILTER (route = 'document') AS lookups,
       count(*) FILTER (route = 'download') AS downloads, count(DISTINCT doc_id) AS documents,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM concerned SEMI JOIN patients USING (patient_id) GROUP BY ALL
"""


def document_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents and patients by practice, document type and tag."""
    catalog = inputs.read_current_documents(
        spark, folder, "patient_id", "doc_type", "tags"
    )
    return documents.count_documents_by_tag(
        catalog, read_table(spark, folder, "patients")
    )


DOCUMENT_TAG_COUNTS_SQL = f"""
WITH {sql.CATALOG_CTE}, cleaned AS (
    SELECT practice, {sql.label("doc_type")} AS doc_type, doc_id, patient_id, updated_at,
           list_distinct(list_transform(tags, lambda tag: {sql.label("tag")})) AS labels
    FROM catalog JOIN patients USING (patient_id)
)
SELECT practice, doc_type, tag, count(DISTINCT doc_id) AS documents, count(DISTINCT patient_id) AS patients,
       max(updated_at) AS last_updated
FROM (SELECT *, unnest(if(len(labels) > 0, labels, [NULL])) AS tag FROM cleaned) GROUP BY ALL
"""


def stored_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Identify missing, orphaned, superseded and duplicate files, and content linked to multiple patients."""
    return materialize(
        file_audit.audit_files(*inputs.read_upload_tables(spark, folder)), "file-audit"
    )


STORED_FILE_AUDIT_SQL = f"""
WITH {sql.CATALOG_CTE}, copies AS (
    SELECT file_id, octet_length(content) AS size_bytes,
           if(size_bytes = 0, file_id, min(file_id) OVER (PARTITION BY content)) AS first_copy
    FROM doc_files
), shared AS (
    SELECT first_copy, count(DISTINCT patient_id) AS patients FROM copies LEFT JOIN catalog USING (file_id) GROUP BY ALL
), named AS (
    SELECT file_id, count(*) AS named, bool_or(status = 'accepted') AS accepted
    FROM uploads WHERE file_id IS NOT NULL GROUP BY ALL
)
SELECT file_id,
       CASE WHEN first_copy IS NULL THEN 'lost' WHEN file_id IN (SELECT file_id FROM catalog) THEN 'current'
            WHEN accepted THEN 'superseded' WHEN named > 0 THEN 'rejected' ELSE 'orphan' END AS state,
       coalesce(named, 0) AS uploads, size_bytes, first_copy, patients
FROM copies JOIN shared USING (first_copy) FULL JOIN named USING (file_id)
"""
