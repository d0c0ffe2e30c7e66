"""Pipeline from raw documents to training sequences: quality filtering, deduplication, redaction, mixing and packing.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables. All but the last return
only the columns of `documents`, so each stage can be run, inspected and rerun independently. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from sheetmill.llm import jaccard, mixing, packing, quality, recipe, secrets
from sheetmill.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from sheetmill.operators.partitioning import spread
from sheetmill.scratch import materialize

# Spark sends Arrow batches of up to 64 MB to Python. Their buffers are off-heap on both sides, and executors retain
# them across stages. Use smaller batches unless the session already sets a limit.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "1m"


def _prepare_documents(docs: DataFrame) -> DataFrame:
    conf = docs.sparkSession.conf
    conf.set(BATCH_SETTING, conf.get(BATCH_SETTING, BATCH_BYTES))
    return spread(docs.select(*DOCUMENT_COLUMNS), "doc_id")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model trained on `labels` classifies as junk, including null texts and those without words.

    Long texts are scored in full, using relative word frequencies. Identical texts get the same result. If no document
    is labelled as junk, none is dropped.
    """
    docs = _prepare_documents(docs)
    model = quality.fit_quality(
        docs, recipe.labels_to_ratings(read_corpus_table(spark, sf_dir, "labels"))
    )
    return quality.select_documents(docs, model, recipe.MIN_GRADE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by Jaccard similarity >= 80% on five-word shingles.

    Long texts are compared on all their shingles. Duplicate rows are kept once. Rows without words or without an id
    are not clustered and are kept.
    """
    return jaccard.drop_near_duplicates(
        _prepare_documents(docs), jaccard.SimilarityConfig(width=5, percent=80)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and adjust `n_chars` by the change in text length.

    All rows are kept, including duplicates. Null and empty texts are unchanged, and long texts are scanned in full.
    """
    unredacted = _prepare_documents(docs).withColumn(
        "surplus", expr("n_chars - length(text)")
    )
    return (
        secrets.redact_secrets(unredacted)
        .withColumn("n_chars", expr("surplus + length(text)"))
        .drop("surplus")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents, preserving their ids, so each source has its target share of the words.

    A null source is its own group, and a null text has no words. Duplicate rows are all counted and sampled equally
    often. Long texts are sampled whole and never truncated to meet a target.
    """
    docs = _prepare_documents(docs)
    return mixing.resample_documents(
        docs, recipe.build_mixture_plan(mixing.document_sizes(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its token `ids` and their checksum.

    Each copy of a document gets its own sequences, and a null or empty text yields one with only the end token.
    Long texts are split into as many full-length sequences as possible, plus shorter ones for the remainder.
    """
    chunks = packing.decompose(
        _prepare_documents(docs),
        recipe.load_encoder(),
        recipe.END_ID,
        recipe.SEQUENCE_LENGTH,
    )
    return packing.bucket_sequences(chunks).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "bucket",
        "ids",
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet in the shared directory."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir), name)
    return df
