"""Reader for the corpus tables, each stored as a Parquet file or directory under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the following corpus tables, including any extra columns.

    - `documents`: doc_id, text, lang, source, n_chars
    - `labels`: doc_id, quality (0 or 1), toxic (0 or 1), for a subset of the documents
    - `pages`: page_id, url, html
    - `embeddings`: vec_id, embedding
    """
    return spark.read.parquet(f"{folder}/{table_name}.parquet")
