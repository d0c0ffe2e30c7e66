"""Test which data is scanned by lookups in the stored text index. All patients and documents are synthetic."""

from __future__ import annotations

import re
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from sheetmill.jobs.document_tables import TextIndex
from sheetmill.operators import search
from tests.support.compare import assert_rows_equal
from tests.support.odd_tables import make_arrow_table
from tests.support.rows import make_request_row

HOT_PATIENT = 0


@pytest.fixture(scope="module")
def files(spark):
    text_expr = "concat_ws(' ', 'fever', transform(sequence(1, 400), n -> 'w' || id || 'n' || n))"
    return spark.range(300).selectExpr(
        "id AS file_id", "'text/plain' AS media_type", f"binary({text_expr}) AS content"
    )


@pytest.fixture(scope="module")
def root(spark, files, tmp_path_factory):
    folder = tmp_path_factory.mktemp("index")
    uploads = files.selectExpr(
        "file_id",
        "file_id AS doc_id",
        "file_id AS upload_id",
        f"IF(file_id % 3 = 0, {HOT_PATIENT}, file_id % 40 + 1) AS patient_id",
        "TIMESTAMP_NTZ '2024-01-01 00:00:00' AS created_at",
    )
    TextIndex(spark, str(folder), patient_groups=5, buckets=6).update(uploads, files)
    return folder


def run_index_lookup(
    spark, root, *lookup_keys: tuple
) -> tuple[list, str, dict[str, int]]:
    """Look up (patient_id, term) keys and return the postings, executed plan and index scan metrics."""
    df = TextIndex(spark, str(root)).lists(
        spark.createDataFrame(lookup_keys, "patient_id long, term string")
    )
    postings = df.select("term", "doc_id").collect()
    plan = df._jdf.queryExecution().executedPlan()
    rows_scanned = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    plan_text = plan.toString()
    return (
        postings,
        plan_text,
        {
            "rows": rows_scanned,
            "groups": int(re.search(r"\((\d+) paths\)", plan_text)[1]),
        },
    )


@pytest.fixture(autouse=True)
def static_plans(settings, large_input):
    settings({"spark.sql.adaptive.enabled": "false"})


def test_files_are_sorted_and_hot_patient_spans_all_buckets(root):
    hot_rows_per_file = Counter()
    for part_file in root.glob("postings/*/*.parquet"):
        sort_keys = [
            (row["patient_id"], row["term"])
            for row in pq.read_table(part_file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)
        hot_rows_per_file[part_file] = sum(
            patient == HOT_PATIENT for patient, _ in sort_keys
        )
    assert hot_rows_per_file.total() == 100 * 401 > 5 * max(hot_rows_per_file.values())


def test_lookup_reads_one_partition_and_skips_row_groups_without_term(spark, root):
    postings, _, metrics = run_index_lookup(spark, root, (HOT_PATIENT, "w30n7"))
    assert_rows_equal(postings, [("w30n7", 30)])
    assert metrics["groups"] == 1 and metrics["rows"] < 100 * 401 / 3
    assert run_index_lookup(spark, root, (HOT_PATIENT, "w30absent"))[2]["rows"] == 0
    term_chunks_sql = f"FROM parquet_metadata('{root}/postings/*/*.parquet') WHERE path_in_schema = 'term'"
    assert duckdb.sql(
        f"SELECT bool_and(bloom_filter_offset IS NOT NULL) {term_chunks_sql}"
    ).fetchall() == [(True,)]


def test_bucketed_join_does_not_shuffle_index(spark, root):
    postings, plan, metrics = run_index_lookup(
        spark,
        root,
        *((patient, f"w{doc}n1") for patient in range(41) for doc in range(50)),
    )
    assert_rows_equal(postings, [(f"w{doc}n1", doc) for doc in range(50)])
    assert (
        "SortMergeJoin" in plan and "Bucketed: true" in plan and metrics["groups"] == 5
    )
    assert "Exchange" not in plan[: plan.index("FileScan")]


def test_single_patient_searches_read_only_matching_partition(spark, root, files):
    index, plans = TextIndex(spark, str(root)), []

    def lookup_and_record_plan(keys_df):
        plans.append(
            (df := index.lists(keys_df))._jdf.queryExecution().executedPlan().toString()
        )
        return df

    requests = [
        make_request_row(1, 1, "search", patient=2, q="FEVER w41n2"),
        make_request_row(2, 1, "search", patient=2, q="w2n2"),
    ]
    hits = search.run_searches(
        spark.createDataFrame(make_arrow_table("api_requests", requests)),
        lookup_and_record_plan,
        index.documents(),
        files,
    )
    assert_rows_equal(hits.select("request_id", "doc_id", "score"), [(1, 41, 2)])
    patient_group = (
        spark.read.parquet(f"{root}/postings")
        .filter("patient_id = 2")
        .first()
        .patient_group
    )
    assert re.findall(r"postings/patient_group=(\d+)", *plans) == [str(patient_group)]
