"""Tests that built-in queries keep their schemas on empty tables, nulls, duplicates and conflicting column names."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sheetmill.llm import queries

ID, TEXT = pa.int64(), pa.string()

TABLES = {
    "documents": (
        {"doc_id": ID, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": ID},
        [
            (0, "a", None, None, None),
            (0, "a", None, None, None),
            (-100, None, "en", "s", 0),
        ],
    ),
    "labels": (
        {"doc_id": ID, "quality": ID, "toxic": ID},
        [(0, 1, None), (0, None, 1), (None, 0, 0)],
    ),
    "pages": (
        {"page_id": ID, "url": TEXT, "html": TEXT},
        [(1, None, None), *[(2, "x://a.org/", "<p>")] * 2],
    ),
    "embeddings": (
        {"vec_id": ID, "embedding": pa.list_(pa.float32())},
        [(-100, [1.0]), (1, [1.0]), (0, None)],
    ),
}
CONFLICTING_COLUMNS = "score size start length rank host rule secrets copies target codes tile label grade held_out x".split()

# Expected schema prefix of each query, and its row count on the edge-case tables.
EXPECTED_RESULTS = {
    "main_text": ("page_id:bigint,url:string,text:string,n_chars:bigint", 3),
    "quality_grades": (
        "doc_id:bigint,expected_grade:double,tail_probability:double,keep:boolean",
        3,
    ),
    "secret_findings": (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans",
        3,
    ),
    "jaccard_groups": ("doc_id:bigint,n_shingles:bigint,component_id:bigint", 3),
    "packed_pieces": (
        "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,sequence_id",
        3,
    ),
    "source_mixture": (
        "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
        3,
    ),
    "approximate_neighbours": (
        "query_id:bigint,rank:int,vec_id:bigint,score:double",
        1,
    ),
    "toxicity_scores": ("doc_id:bigint,held_out:boolean,score:double,predicted:int", 3),
    "url_verdicts": (
        "page_id:bigint,host:string,path:string,rule:string,verdict:string",
        3,
    ),
    "exact_neighbours": ("query_id:bigint,rank:int,vec_id:bigint,score:bigint", 1),
    "archived_pages": (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to",
        3,
    ),
}


@pytest.fixture(scope="module")
def folders(tmp_path_factory) -> list[str]:
    edge_case_dir = tmp_path_factory.mktemp("odd-corpus")
    empty_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, (columns, rows) in TABLES.items():
        schema = pa.schema({**columns, **dict.fromkeys(CONFLICTING_COLUMNS, TEXT)})
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, [*row, *CONFLICTING_COLUMNS])) for row in rows],
            schema,
        )
        pq.write_table(table, edge_case_dir / f"{name}.parquet")
        pq.write_table(table.slice(0, 0), empty_dir / f"{name}.parquet")
    return [str(edge_case_dir), str(empty_dir)]


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_schema_and_row_count_on_edge_case_and_empty_tables(
    spark, folders, side_by_side, request, name
):
    def check_query(query_name: str) -> None:
        schema_prefix, row_count = EXPECTED_RESULTS[query_name]
        results = [getattr(queries, query_name)(spark, folder) for folder in folders]
        assert all(
            result.schema.simpleString().startswith(f"struct<{schema_prefix}")
            for result in results
        )
        assert [len(result.collect()) for result in results] == [row_count, 0]

    side_by_side(request, check_query)
