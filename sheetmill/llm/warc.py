"""Represent web archives (WARC) as a table of chunks, so records of any size fit in rows of bounded size.

`build_page_chunks` builds a chunk table from pages, and `read_chunks` reads one from a folder of archives.
`write_archives` streams any chunk table back to files, even after a filter or a shuffle. Digests are computed
incrementally on both read and write, so no step reassembles a record in memory.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    expr,
    format_string,
    length,
    lit,
    lower,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    struct,
    substring,
    translate,
    when,
)

from sheetmill.filesystem import Folder
from sheetmill.llm import warc_streams
from sheetmill.operators.joins import broadcast_if_small, join_on
from sheetmill.scratch import materialize
from sheetmill.sources.folders import list_files

# A record is keyed by `archive` and `record_no`; other records reference it by `record_id`. Its payload is the
# concatenated `data` from chunk 0 through the `last` chunk. Every chunk has the record's `headers`, with lowercase
# names, and the first also has the `http` headers that precede the payload. `payload_bytes` and `payload_digest` (SHA-1)
# are cumulative up to the end of the chunk. A row with an `error` represents the unreadable remainder of its archive.
CHUNK_SCHEMA = (
    "archive string, record_no bigint, record_id string, chunk_no int, last boolean, headers map<string, string>, "
    "http binary, data binary, payload_bytes bigint, payload_digest string, error string"
)

SUFFIXES = (".warc", ".warc.gz")
BYTES_PER_TASK = 128 * 2**20

BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


@dataclass(frozen=True)
class ArchiveOptions:
    """Chunk size, file rollover size, minimum payload size to deduplicate as a revisit, and gzip compression level."""

    chunk_bytes: int = 2**16
    file_bytes: int = 2**28
    revisit_bytes: int = 1000
    level: int = 4


def format_warc_digest(digest: Column | str) -> Column:
    """Convert a hex SHA-1 digest to WARC format: `sha1:` followed by its Base32 encoding."""
    segments = (
        lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return concat(
        lit("sha1:"),
        translate(concat(*segments), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32_DIGITS),
    )


def _build_captures(pages: DataFrame, warc_date: str) -> DataFrame:
    payload_expr = "nvl(binary(string(html)), X'') AS payload"
    payloads = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "nvl(string(url), 'about:blank') AS url",
        payload_expr,
    )
    # SHA-1 collisions can be crafted, so a second hash must also match before a payload is deduplicated.
    hashed = payloads.selectExpr(
        "*",
        "bigint(length(payload)) AS size",
        "sha1(payload) AS digest",
        "xxhash64(payload) AS checksum",
    )
    id_hash = md5(
        concat_ws(
            " ", lit(warc_date), "digest", expr("nvl(string(page_id), '-')"), "url"
        )
    )
    record_id = regexp_replace(
        id_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return hashed.withColumn("record_id", record_id)


def _find_revisits(captures: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return duplicate captures without payloads. Each has an `original` with the same payload and a larger `page_id`."""
    dedup_keys = ["digest", "checksum"]
    candidates = materialize(
        captures.filter(col("size") >= min_payload_bytes).drop("payload"),
        "payload-digests",
    )
    original_expr = expr(
        "IF(count(*) > 1, max(struct(page_id, record_id, url)), NULL) AS original"
    )
    originals = (
        candidates.groupBy(dedup_keys).agg(original_expr).filter("original IS NOT NULL")
    )
    duplicates = join_on(
        candidates, originals, dedup_keys, where="NOT page_id <=> original.page_id"
    )
    return materialize(duplicates, "revisits")


def _split_into_chunks(
    captures: DataFrame, warc_date: str, size: int, extra_headers: dict[str, Column]
) -> DataFrame:
    http_headers = format_string(HTTP_HEAD, "size").cast("binary")
    headers = {
        **extra_headers,
        "warc-record-id": col("record_id"),
        "warc-date": lit(warc_date),
        "warc-target-uri": col("url"),
        "warc-payload-digest": format_warc_digest("digest"),
        "page-id": col("page_id").cast("string"),
        "content-type": lit("application/http; msgtype=response"),
        "content-length": (
            length(http_headers).cast("bigint") + length("payload")
        ).cast("string"),
    }
    header_map = map_from_arrays(lit(list(headers)), array(*headers.values())).alias(
        "headers"
    )
    chunks_expr = f"transform(sequence(1, greatest(length(payload), 1), {size}), first -> substring(payload, first, {size}))"
    records = captures.select(
        "record_id", header_map, http_headers.alias("http"), "payload", "size", "digest"
    )
    # `record_no` is only needed to distinguish the chunks of duplicate input rows.
    numbered = records.selectExpr(
        "*", "length(payload) AS stored", "monotonically_increasing_id() AS record_no"
    )
    chunks = numbered.selectExpr("*", f"posexplode_outer({chunks_expr})")
    end_offset = f"pos * {size}L + length(col)"
    return chunks.selectExpr(
        "string(NULL) AS archive",
        "record_no",
        "record_id",
        "pos AS chunk_no",
        f"{end_offset} = stored AS last",
        "headers",
        "IF(pos = 0, http, NULL) AS http",
        "col AS data",
        f"{end_offset} AS payload_bytes",
        f"IF({end_offset} = size, digest, NULL) AS payload_digest",
        "string(NULL) AS error",
    )


def build_page_chunks(
    pages: DataFrame,
    options: ArchiveOptions = ArchiveOptions(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Convert each row of `page_id`, `url` and `html` to one record of ordered chunks; only the last has a digest.

    Identical payloads of at least `revisit_bytes` are deduplicated: the largest `page_id` becomes the response record
    and the others become revisit records. Only digests are grouped, so heavy skew (such as one page repeated in a third
    of all rows) is safe. The pages themselves are not shuffled unless the revisits are too large to broadcast.

    A null `html` becomes an empty payload, a null `url` becomes `about:blank`, and a null `page_id` sorts lowest.
    Duplicate rows produce duplicate records with the same ID. Other columns are ignored.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    captures = _build_captures(pages, warc_date)
    revisits = _find_revisits(captures, options.revisit_bytes)
    responses = captures.join(
        broadcast_if_small(revisits.select("record_id")), "record_id", "anti"
    )
    revisit_headers = {
        "warc-type": lit("revisit"),
        "warc-profile": lit(REVISIT_PROFILE),
        "warc-refers-to": col("original.record_id"),
        "warc-refers-to-target-uri": col("original.url"),
        "warc-refers-to-date": lit(warc_date),
    }
    response_chunks = _split_into_chunks(
        responses, warc_date, options.chunk_bytes, {"warc-type": lit("response")}
    )
    return response_chunks.union(
        _split_into_chunks(
            revisits.withColumn("payload", lit(b"")),
            warc_date,
            options.chunk_bytes,
            revisit_headers,
        )
    )


def colocate_record_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition and sort so each record's chunks are contiguous and ordered, with any `error` row first.

    Records read from an archive are partitioned by archive and position, since any number may lack or share an ID.
    """
    # For records not yet archived, `record_no` can change on task retry, so partition by `record_id` instead.
    partition_key = expr(
        "nvl2(archive, xxhash64(archive, record_no), xxhash64(record_id))"
    )
    return chunks.repartition(partition_key).sortWithinPartitions(
        "archive", "record_no", "record_id", "chunk_no"
    )


def select_records(chunks: DataFrame, condition: Column | str) -> DataFrame:
    """Return the chunks of records whose headers match `condition`, plus the originals of any matching revisits.

    A plain filter would keep a revisit but lose its payload, which may be in another site's record. The table is
    scanned twice, and is not shuffled unless there are too many referenced records to broadcast. All rows with an
    `error` are kept.
    """
    predicate = expr(condition) if isinstance(condition, str) else condition
    revisits = chunks.filter(predicate).filter(
        "last AND headers['warc-type'] = 'revisit'"
    )
    referenced_ids = (
        revisits.selectExpr(
            "headers['warc-refers-to'] AS record_id", "true AS _referred"
        )
        .dropna()
        .distinct()
    )
    flagged = join_on(
        chunks,
        broadcast_if_small(materialize(referenced_ids, "originals")),
        "record_id",
        "left",
    )
    return flagged.filter(predicate | expr("_referred OR error IS NOT NULL")).drop(
        "_referred"
    )


def write_archives(
    chunks: DataFrame,
    folder: str,
    options: ArchiveOptions = ArchiveOptions(),
    in_order: bool = False,
) -> DataFrame:
    """Append a chunk table to `folder` as gzipped archives and return each file's `path`, `records` and `size_bytes`.

    Set `in_order` only if the records are known to be complete and ordered. Otherwise they pass through
    `colocate_record_chunks`, so the valid records of a corrupt archive can still be copied. Any other record with a
    missing chunk or a digest mismatch raises. Tasks write draft files to a staging folder, and only those from task
    attempts that Spark accepted are published, so a lost executor cannot cause duplicate records.
    """
    target = Folder(chunks.sparkSession, folder)
    ordered_chunks = (
        chunks.filter("error IS NULL") if in_order else colocate_record_chunks(chunks)
    )
    manifest_schema = "name string, records bigint, size_bytes bigint"
    with Folder(chunks.sparkSession, target.qualified()).temporary(
        "_drafts"
    ) as staging_dir:
        write = partial(
            warc_streams.write_drafts,
            folder=staging_dir,
            size=options.file_bytes,
            level=options.level,
        )
        staged_files = materialize(
            ordered_chunks.select(*warc_streams.Chunk._fields).mapInArrow(
                write, manifest_schema
            ),
            "drafts",
        )
        publish = partial(
            warc_streams.publish_drafts, drafts=staging_dir, folder=target.qualified()
        )
        archives = materialize(
            staged_files.mapInArrow(publish, manifest_schema), "archives"
        )
    return archives.select(
        concat(lit(f"{target.qualified()}/"), "name").alias("path"),
        "records",
        "size_bytes",
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    options: ArchiveOptions = ArchiveOptions(),
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive pages with `build_page_chunks` and `write_archives`. Empty input leaves a folder with no archives."""
    return write_archives(
        build_page_chunks(pages, options, captured_at), folder, options, in_order=True
    )


def read_chunks(
    spark: SparkSession, location: str, chunk_bytes: int = ArchiveOptions.chunk_bytes
) -> DataFrame:
    """Read plain and gzipped archives into a chunk table, from a single file or recursively from a folder.

    Each archive is streamed by a single task. Corruption skips only the rest of that archive and yields an `error` row.
    """
    files = list_files(spark, location, SUFFIXES)
    num_files, total_bytes = files.selectExpr(
        "count(*)", "nvl(sum(size_bytes), 0)"
    ).first()
    num_partitions = max(
        1,
        min(
            num_files,
            max(
                total_bytes // BYTES_PER_TASK, 2 * spark.sparkContext.defaultParallelism
            ),
        ),
    )
    read = partial(warc_streams.read_archives, size=chunk_bytes)
    return (
        files.select("path").repartition(num_partitions).mapInArrow(read, CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Build one row per record from its last chunk: location, type, `url`, `page_id`, payload size and digest.

    A revisit takes the computed size and digest of the record it references, and that record's `page_id` as
    `refers_to`; all three are null if no archive contains that record. `intact` indicates whether the computed digest
    matches the one declared in the headers, in Base32 or hex, and is null if no SHA-1 is declared.
    """
    last_chunks = chunks.filter("last").selectExpr(
        "archive",
        "record_no",
        "record_id",
        "headers['warc-type'] AS record_type",
        "headers['warc-target-uri'] AS url",
        "try_cast(headers['page-id'] AS bigint) AS page_id",
        "headers['warc-refers-to'] AS original",
        "lower(headers['warc-payload-digest']) AS stated",
        "error",
        "payload_bytes",
        "payload_digest",
    )
    records = materialize(last_chunks, "records")
    payload_cols = ("payload_bytes", "payload_digest")
    non_revisits = records.filter("NOT record_type <=> 'revisit'")
    originals_by_id = non_revisits.filter("record_id IS NOT NULL").groupBy(
        col("record_id").alias("original")
    )
    original_lookup = originals_by_id.agg(
        F.max(struct(*payload_cols, col("page_id").alias("refers_to"))).alias("found")
    )
    revisits = records.filter("record_type = 'revisit'").drop(*payload_cols)
    resolved = join_on(
        revisits, original_lookup.select("original", "found.*"), "original", "left"
    )
    digest_encodings = lower(format_warc_digest("payload_digest")), concat(
        lit("sha1:"), "payload_digest"
    )
    digest_matches = when(
        col("stated").startswith("sha1:"), col("stated").isin(*digest_encodings)
    )
    return (
        non_revisits.unionByName(resolved, allowMissingColumns=True)
        .withColumn("intact", digest_matches)
        .drop("original", "stated")
    )
