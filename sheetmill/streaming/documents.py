"""Streaming jobs for the document service's upload feed and request log. Both may contain duplicate and late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr, lit

from sheetmill.jobs.document_tables import DocumentCatalog, TextIndex
from sheetmill.operators import access, documents
from sheetmill.operators.joins import join_on, filter_by_ids
from sheetmill.scratch import materialize
from sheetmill.sinks.store import TableStore, TableSpec
from sheetmill.sources.tables import SCHEMAS
from sheetmill.streaming.runner import StreamJob

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"


class DocumentIngestionJob(StreamJob):
    """Updates the `catalog` and search `index` as uploads arrive, and quarantines unmatched uploads.

    All three writes are idempotent, so replaying the batch recovers from a crash between them.
    If `encounters` is omitted, encounter IDs cannot be verified and are set to null.
    """

    _REJECTED = TableSpec("uploads", f"{SCHEMAS['doc_uploads']}, status string")

    def __init__(
        self,
        root: str,
        files: DataFrame,
        patients: DataFrame,
        encounters: DataFrame | None = None,
    ) -> None:
        super().__init__(root)
        spark = files.sparkSession
        self._files = files
        self._patients = patients
        self._encounters = encounters
        self._quarantine = TableStore(spark, f"{self.root}/quarantine")
        self.catalog = DocumentCatalog(spark, f"{self.root}/catalog")
        self.index = TextIndex(spark, f"{self.root}/index")

    def quarantine(self) -> DataFrame:
        """Return the deduplicated uploads that have an unknown patient or file, with their `status`."""
        return self._quarantine.read(self._REJECTED)

    def summary(self) -> DataFrame:
        """Return each document's current version with its counts of indexed `terms` and `tokens`."""
        counts_df = (
            self.index.postings()
            .groupBy("doc_id")
            .agg(expr("count(*) AS terms"), expr("sum(tf) AS tokens"))
        )
        versions_df = self.catalog.entries().select(
            "doc_id", "upload_id", "patient_id", "updated_at"
        )
        return versions_df.join(counts_df, "doc_id", "left").fillna(
            0, ["terms", "tokens"]
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        files_df = filter_by_ids(self._files, batch_df.select("file_id"))
        patients_df = filter_by_ids(self._patients, batch_df.select("patient_id"))
        validated_df = materialize(
            documents.validate_uploads(batch_df, files_df, patients_df).drop(
                "size_bytes", "text"
            ),
            "screened",
        )
        with self._quarantine.commit(label) as commit:
            rejected_df = validated_df.filter("status <> 'accepted'")
            existing_df = self._quarantine.read(
                self._REJECTED, only=rejected_df.select("upload_id")
            )
            commit.write(
                self._REJECTED,
                rejected_df.distinct().join(existing_df, "upload_id", "anti"),
            )
        accepted_df = validated_df.filter("status = 'accepted'")
        self.catalog.merge(self._with_verified_encounters(accepted_df))
        self.index.update(accepted_df, self._files)

    def _with_verified_encounters(self, accepted_df: DataFrame) -> DataFrame:
        if self._encounters is None:
            return accepted_df.withColumn("encounter_id", lit(None).cast("bigint"))
        encounters_df = filter_by_ids(
            self._encounters, accepted_df.select("encounter_id")
        )
        return documents.verify_encounters(accepted_df, encounters_df)


class UploadMetricsJob(StreamJob):
    """Counts total and late uploads per day and channel, upserting the aggregates when late data arrives.

    By default, lateness is unbounded, so the state store retains every upload ID (on disk if the session
    comes from `build_session`). If duplicates only arrive within a known interval, pass it as `dedup_window`,
    such as `30 days`, to evict IDs after that interval.
    """

    output_mode = "update"

    _DAYS = TableSpec(
        "days",
        "window_start timestamp_ntz, channel string, uploads bigint, late_uploads bigint, "
        "last_received_at timestamp_ntz",
        key=("window_start", "channel"),
        grouped_by="window_start",
    )

    def __init__(
        self, spark: SparkSession, root: str, dedup_window: str | None = None
    ) -> None:
        super().__init__(root)
        self.store = TableStore(spark, self.root)
        self._repeats_within = dedup_window

    def days(self) -> DataFrame:
        """Return one row of metrics per `created_at` date and channel."""
        return self.store.read(self._DAYS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        uploads_df = stream_df.select(
            "upload_id", "channel", "created_at", "received_at"
        )
        if self._repeats_within:
            # The watermark uses processing time, so it expires IDs without dropping late rows.
            watermarked_df = uploads_df.withColumn(
                "read_at", current_timestamp()
            ).withWatermark("read_at", self._repeats_within)
            deduplicated_df = watermarked_df.dropDuplicatesWithinWatermark(
                ["upload_id"]
            ).drop("read_at")
        else:
            deduplicated_df = uploads_df.dropDuplicates(["upload_id"])
        window_start = expr("CAST(date(created_at) AS timestamp_ntz) AS window_start")
        return deduplicated_df.groupBy(window_start, "channel").agg(
            expr("count(*) AS uploads"),
            expr(
                f"count_if(received_at > created_at + {LATE_ARRIVAL_THRESHOLD}) AS late_uploads"
            ),
            expr("max(received_at) AS last_received_at"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with self.store.commit(label) as commit:
            commit.upsert(self._DAYS, batch_df)


class LinkAuditJob(StreamJob):
    """Joins each download to the request that issued its link, regardless of arrival order.

    Downloads are audited immediately. Unmatched ones are written as `unknown_link` and updated when the issuing
    request arrives. They form one partition of the audit table, the only one that is ever rewritten. A stream-stream
    outer join would emit them only after the watermark passed, drop issuing requests that arrived later, and skew
    a hot link's state onto a single task.
    """

    _LINKS = TableSpec(
        "links", "link_id bigint, doc_id bigint, issued_at timestamp_ntz"
    )
    _AUDIT = TableSpec(
        "audit",
        "request_id bigint, link_id bigint, doc_id bigint, issued_at timestamp_ntz, status string, "
        "requested_at timestamp_ntz",
        key=("request_id",),
        split_by="status",
    )

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(root)
        self.store = TableStore(spark, self.root)

    def audit(self) -> DataFrame:
        """Return one row per download with its `status`: `valid`, `expired`, `early` or `unknown_link`."""
        return self.store.read(self._AUDIT).drop("requested_at")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        link_requests_df = stream_df.filter("route IN ('document', 'download')")
        return link_requests_df.select(
            "request_id", "route", "doc_id", "link_id", "requested_at"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        requests_df = materialize(batch_df, "requests")
        downloads_df = access.deduplicate_requests(
            requests_df, "download", "link_id", "requested_at"
        )
        issued_links_df = access.get_issued_links(requests_df)
        with self.store.commit(label) as commit:
            existing_links_df = self.store.read(
                self._LINKS,
                only=downloads_df.select("link_id").union(
                    issued_links_df.select("link_id")
                ),
            )
            new_links_df = commit.write(
                self._LINKS, issued_links_df.join(existing_links_df, "link_id", "anti")
            )
            unmatched_df = self.store.read(
                self._AUDIT, only=new_links_df.select("link_id")
            ).filter("status = 'unknown_link'")
            audited_df = self.store.read(
                self._AUDIT, only=downloads_df.select("request_id")
            )
            to_audit_df = downloads_df.join(
                audited_df, "request_id", "anti"
            ).unionByName(unmatched_df.select(downloads_df.columns))
            joined_df = join_on(
                to_audit_df,
                new_links_df.unionByName(existing_links_df),
                "link_id",
                "left",
            )
            commit.replace(
                self._AUDIT,
                unmatched_df,
                joined_df.withColumn("status", access.link_status()),
            )
