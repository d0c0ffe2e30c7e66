"""Stored tables of the document service: ingested uploads, the catalog and the search index.

Merges compare versions rather than arrival order, so late, duplicate and replayed batches are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    lit,
    xxhash64,
)

from sheetmill.operators import documents
from sheetmill.operators.joins import prune_if_large
from sheetmill.operators.partitioning import fits_broadcast, spread
from sheetmill.scratch import materialize
from sheetmill.sinks.store import TableStore, TableSpec

INGEST_COLUMNS = (
    "upload_id",
    "doc_id",
    "patient_id",
    "encounter_id",
    "status",
    "path",
    "size_bytes",
    "text",
)

# Approximate maximum number of (patient, term) pairs for which search filters are pushed down to the index scan.
MAX_PUSHDOWN_LISTS = 500


def _read_patient_rows(
    store: TableStore, table: TableSpec, patient_id: int | None
) -> DataFrame:
    """Read all rows, or one patient's rows using partition pruning."""
    df = store.scan(table)
    if patient_id is not None:
        partition_filter = col(table.partition) == store.partition_of(
            table, lit(patient_id)
        )
        df = df.filter(partition_filter & (col("patient_id") == patient_id))
    return table.plain(df)


def _get_superseded_rows(changed: DataFrame) -> DataFrame:
    return changed.filter("former IS NOT NULL").select("former.*")


def ingest_uploads(
    uploads: DataFrame,
    files: DataFrame,
    patients: DataFrame,
    encounters: DataFrame,
    path: str,
) -> DataFrame:
    """Deduplicate, validate and decode uploads, append them to the table at `path`, and return that table.

    The table is partitioned by `status`, so one pass writes both the accepted uploads and the quarantine
    partitions `status=no_patient` and `status=no_file`.
    """
    deduplicated = uploads.select(
        "upload_id", "doc_id", "patient_id", "encounter_id", "file_id"
    ).distinct()
    with_encounters = documents.verify_encounters(deduplicated, encounters)
    validated = documents.validate_uploads(with_encounters, files, patients).select(
        *INGEST_COLUMNS
    )
    validated.write.mode("append").partitionBy("status").parquet(path)
    return (
        uploads.sparkSession.read.schema(validated.schema)
        .parquet(path)
        .select(*INGEST_COLUMNS)
    )


class DocumentCatalog:
    """Current metadata for every document, stored as Parquet in `root/entries` and partitioned by patient group."""

    _ENTRIES = TableSpec(
        "entries",
        "doc_id bigint, upload_id bigint, patient_id bigint, encounter_id bigint, doc_type string, tags array<string>, "
        "path string, first_created_at timestamp_ntz, updated_at timestamp_ntz",
        key=("doc_id",),
        grouped_by="patient_id",
    )

    def __init__(
        self, spark: SparkSession, root: str, patient_groups: int | None = None
    ) -> None:
        self.store = TableStore(spark, root, patient_groups)

    def entries(self, patient_id: int | None = None) -> DataFrame:
        """Return one row per document, optionally filtered by patient."""
        return _read_patient_rows(self.store, self._ENTRIES, patient_id)

    def merge(self, accepted: DataFrame) -> None:
        """Upsert a batch of accepted uploads by `doc_id`. Their encounters should already be verified.

        Only partitions with changed or removed documents are rewritten, so a replayed batch writes nothing.
        """
        with self.store.commit() as commit:
            existing = self.store.read(self._ENTRIES, only=accepted.select("doc_id"))
            changed = materialize(
                documents.get_changed_documents(accepted, existing), "changed-entries"
            )
            commit.replace(self._ENTRIES, _get_superseded_rows(changed), changed)


class TextIndex:
    """Inverted index of every document's current text, stored as Parquet in `root/postings`.

    Each search is pruned to its patient's partition, where postings are bucketed and sorted by patient and term. Each
    posting list is contiguous in one file, and even a patient with a third of all documents does not skew the buckets.
    Column statistics on the patient and a Bloom filter on the term enable row group skipping.
    """

    _VERSIONS = TableSpec(
        "versions",
        "doc_id bigint, upload_id bigint, updated_at timestamp_ntz, patient_id bigint, file_id bigint",
        key=("doc_id",),
        grouped_by="doc_id",
    )
    _POSTINGS = TableSpec(
        "postings",
        "term string, patient_id bigint, doc_id bigint, tf bigint",
        key=("doc_id",),
        grouped_by="patient_id",
        bucketed_by=("patient_id", "term"),
        options={
            "parquet.block.size": str(16 * 2**20),
            "parquet.bloom.filter.enabled#term": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        },
    )

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        patient_groups: int | None = None,
        buckets: int | None = None,
    ) -> None:
        self.store = TableStore(spark, root, patient_groups, buckets)

    def postings(self, patient_id: int | None = None) -> DataFrame:
        """Return `term`, `patient_id`, `doc_id` and term frequency `tf`, optionally filtered by patient."""
        return _read_patient_rows(self.store, self._POSTINGS, patient_id)

    def lists(self, lookups: DataFrame) -> DataFrame:
        """Return the postings for the (`patient_id`, `term`) pairs in `lookups`.

        Reads only those patients' partitions. The pairs are broadcast or repartitioned, so the index is never shuffled.
        """
        table = self._POSTINGS
        join_keys = list(self._POSTINGS.bucketed_by)
        partitions, approx_pair_count = lookups.agg(
            collect_set(self.store.partition_of(table)),
            approx_count_distinct(xxhash64(*join_keys), 0.2),
        ).first()
        postings = self.store.scan(table, bucketed=True).filter(
            col(table.partition).isin(partitions)
        )
        if approx_pair_count <= MAX_PUSHDOWN_LISTS:
            for name, values in zip(
                join_keys, lookups.agg(*map(collect_set, join_keys)).first()
            ):
                postings = postings.filter(col(name).isin(values))
        pairs = lookups.select(join_keys).distinct()
        buckets = self.store.buckets(table).count
        # If the pairs had more partitions than the index has buckets, Spark would shuffle the index to match them.
        keys_df = (
            broadcast(pairs)
            if fits_broadcast(lookups)
            else pairs.repartition(buckets, *join_keys)
        )
        return table.plain(postings).join(keys_df, join_keys, "semi")

    def documents(self) -> DataFrame:
        """Return the indexed version of each document, with its `file_id`."""
        return self.store.read(self._VERSIONS)

    def update(self, accepted: DataFrame, files: DataFrame) -> DataFrame:
        """Apply a batch of accepted uploads. Only documents with a newer version are read and tokenized.

        Their previous postings are removed, even if the new version has no text or belongs to a different patient.
        Returns the `patient_id` of every patient whose postings may have changed.
        """
        with self.store.commit() as commit:
            existing = self.store.read(self._VERSIONS, only=accepted.select("doc_id"))
            changed = materialize(
                documents.get_changed_documents(accepted, existing), "changed-versions"
            )
            commit.replace(self._VERSIONS, _get_superseded_rows(changed), changed)
            texts = documents.with_text(
                changed, prune_if_large(files, changed.select("file_id"))
            )
            commit.replace(
                self._POSTINGS,
                _get_superseded_rows(changed),
                documents.postings(spread(texts, "doc_id")),
            )
        return changed.select("patient_id").union(
            _get_superseded_rows(changed).select("patient_id")
        )
