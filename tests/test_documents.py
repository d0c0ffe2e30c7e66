"""Tests for document text processing and the persisted catalog and index. All patients and documents are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, lower

from sheetmill.functions.text import snippet, tokens
from sheetmill.jobs.document_tables import DocumentCatalog, TextIndex, ingest_uploads
from sheetmill.operators import documents
from sheetmill.plans import inputs
from sheetmill.plans.documents import DOCUMENT_CATALOG_SQL, TEXT_INDEX_SQL
from sheetmill.sources.tables import read_table
from tests.support.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.support.odd_tables import make_arrow_table
from tests.support.rows import make_upload_row


@pytest.mark.parametrize(
    ("before", "word", "asked"),
    [
        ("", "Fever", "FEVER"),
        ("🩺" * 70, "feverish fever", "fever"),
        ("İ " * 45, "fever", "fever"),
        ("İİ " * 30, "İzmir", "İzmir"),
        ("x " * 45, "ΟΔΟΣ.Α", "ΟΔΟΣ"),
    ],
)
def test_snippets_are_extracted_from_original_text(spark, before, word, asked):
    text = before + word + " tail" * 40
    start = max(len(before) - 40, 0)
    actual = (
        spark.range(1)
        .select(snippet(lit(text), lower(lit(text)), tokens(lit(asked))[0]))
        .first()[0]
    )
    assert actual == text[start : start + 120]


def test_text_is_tokenized_before_lowercasing(spark):
    texts_df = spark.createDataFrame(
        [(1, "İz X-ray x_RAY ½ 2.5"), (2, " ?! "), (3, None)], "doc_id int, text string"
    )
    expected = {"İz".lower(): 1, "x": 2, "ray": 2, "½": 1, "2": 1, "5": 1}
    assert_rows_equal(
        documents.postings(texts_df), [(1, term, tf) for term, tf in expected.items()]
    )


def test_rejected_uploads_are_partitioned_by_status(spark, odd_folder, tmp_path):
    ingest_uploads(
        *inputs.read_upload_tables(spark, odd_folder),
        read_table(spark, odd_folder, "encounters"),
        str(tmp_path),
    )
    assert sorted(path.name for path in tmp_path.glob("status=*")) == [
        "status=accepted",
        "status=no_file",
        "status=no_patient",
    ]


def test_large_batch_is_partitioned_by_patient_group(
    spark, odd_folder, tmp_path, large_input
):
    uploads_df, files_df, patients_df = inputs.read_upload_tables(spark, odd_folder)
    index = TextIndex(spark, str(tmp_path), patient_groups=64)
    index.update(
        documents.get_accepted_uploads(uploads_df, files_df, patients_df), files_df
    )
    assert_matches_sql(index.postings(), TEXT_INDEX_SQL, connect_duckdb(odd_folder))
    assert (
        1 < len(list(tmp_path.glob("postings/patient_group=*"))) <= patients_df.count()
    )


def make_accepted_uploads_df(spark, *uploads: tuple):
    return spark.createDataFrame(make_arrow_table("doc_uploads", uploads)).withColumn(
        "path", lit("files/1.txt")
    )


def test_merge_rewrites_only_partitions_with_superseded_entries(spark, tmp_path):
    catalog = DocumentCatalog(spark, str(tmp_path), patient_groups=16)
    catalog.merge(
        make_accepted_uploads_df(
            spark, *(make_upload_row(i, i, i, 1) for i in range(60))
        )
    )
    files_before = set(tmp_path.glob("entries/*/*.parquet"))
    old_group = (
        spark.read.parquet(f"{tmp_path}/entries")
        .filter("doc_id = 5")
        .first()
        .patient_group
    )
    catalog.merge(
        make_accepted_uploads_df(
            spark,
            make_upload_row(100, 5, 6, 1, day=2),
            make_upload_row(101, 99, 7, 1),
            make_upload_row(8, 8, 8, 1),
        )
    )
    removed_files = files_before - set(tmp_path.glob("entries/*/*.parquet"))
    assert len(files_before) > 10 and {path.parent.name for path in removed_files} == {
        f"patient_group={old_group}"
    }
    expected = {**{i: i for i in range(60)}, 5: 6, 99: 7}
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/entries").select("doc_id", "patient_id"),
        expected.items(),
    )
