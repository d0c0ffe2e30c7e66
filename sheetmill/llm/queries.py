"""Queries that run the operators on the corpus tables with production settings. Each takes `(spark, folder)`.

Where a result can be expressed in SQL, an equivalent DuckDB query follows the function, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, concat_ws, expr, sha2, transform

from sheetmill.llm import (
    ball_tree,
    cross_polytope,
    html_text,
    jaccard,
    mixing,
    packing,
    quality,
    recipe,
    secrets,
    toxicity,
    urls,
    warc,
)
from sheetmill.llm.tables import read_corpus_table
from sheetmill.operators.partitioning import spread
from sheetmill.scratch import new_scratch_path


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_corpus_table(spark, folder, "documents"), "doc_id")


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text, without menus, ads and other boilerplate, and its length in code points."""
    pages = html_text.extract_main_text(
        spread(read_corpus_table(spark, folder, "pages"), "page_id")
    )
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's expected grade, probability of meeting the minimum grade, and `keep` flag."""
    docs = _read_documents(spark, folder)
    model = quality.fit_quality(
        docs, recipe.labels_to_ratings(read_corpus_table(spark, folder, "labels"))
    )
    graded = quality.grade_documents(docs, model, recipe.MIN_GRADE)
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of the regex-matched spans, and a list of all spans."""
    findings = secrets.find_secrets(_read_documents(spark, folder))
    *pattern_counts, random_count = (
        expr(f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}")
        for kind in secrets.SECRET_KINDS
    )
    digest = sha2(
        _format_spans(expr("filter(secrets, span -> span.kind <> 'random')")), 256
    ).alias("base_sha256")
    return findings.select(
        "doc_id",
        *pattern_counts,
        digest,
        _format_spans(col("secrets")).alias("spans"),
        random_count,
    )


def jaccard_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with at least 85% Jaccard similarity on four-word shingles."""
    return jaccard.cluster_near_duplicates(
        _read_documents(spark, folder), jaccard.SimilarityConfig(width=4, percent=85)
    )


JACCARD_GROUPS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM words WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
        JOIN sizes x ON x.doc_id = a.doc_id JOIN sizes y ON y.doc_id = b.doc_id
    GROUP BY one, other, x.n_shingles, y.n_shingles
    HAVING 100 * count(*) >= 85 * (x.n_shingles + y.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS node FROM documents
    UNION SELECT doc_id, other FROM reached JOIN links ON node = one
)
SELECT doc_id, n_shingles, min(node) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum instead of its token ids."""
    chunks = packing.decompose(
        _read_documents(spark, folder),
        recipe.load_encoder(),
        recipe.END_ID,
        recipe.SEQUENCE_LENGTH,
    )
    digests = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.bucket_sequences(digests)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the mixture, with its source's size and target."""
    sizes = mixing.document_sizes(_read_documents(spark, folder))
    mixture = mixing.apply_mixture(sizes, recipe.build_mixture_plan(sizes))
    return mixture.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Use LSH to find the 20 approximate nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    queries = vectors.filter("vec_id % 20 = 0")
    index = cross_polytope.tune_probes(
        cross_polytope.build_index(vectors), queries, k=20
    )
    return cross_polytope.find_nearest_neighbours(index, queries, k=20)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one in five documents for evaluation."""
    held_out = expr("crc32(string(doc_id)) % 5 = 0")
    docs = _read_documents(spark, folder)
    model = toxicity.fit_toxicity(
        docs, read_corpus_table(spark, folder, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model trained on the rules' decisions."""
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    model = urls.fit_url_model(urls.apply_rules(pages, recipe.URL_RULES))
    return urls.filter_urls(pages, recipe.URL_RULES, model).drop("url")


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the exact top 10 neighbours by integer inner product for each embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return ball_tree.exact_top_k(
        vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024
    )


EXACT_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS numbers
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.numbers, c.numbers)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, then read back each record's metadata."""
    archive_path = new_scratch_path(spark, "archives")
    warc.archive_pages(
        spread(read_corpus_table(spark, folder, "pages"), "page_id"), archive_path
    )
    records = warc.build_record_index(warc.read_chunks(spark, archive_path))
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "intact",
    )


ARCHIVED_PAGES_SQL = """
WITH captures AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS largest,
           strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest AS repeated
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(repeated, 'revisit', 'response') AS record_type, if(repeated, largest, NULL) AS refers_to, true AS intact
FROM captures
"""
