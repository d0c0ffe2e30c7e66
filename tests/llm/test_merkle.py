"""Test Merkle manifests against a level-by-level reference tree, and check tamper detection."""

from __future__ import annotations

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from sheetmill.llm import merkle
from sheetmill.llm.merkle import Accumulator, TreeShape
from sheetmill.scratch import materialize
from tests.support.compare import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(
    leaves: list[str], arity: int
) -> tuple[str, list[list[tuple]]]:
    nodes, witnesses, span = leaves, [[] for _ in leaves], 1
    while len(nodes) > 1:
        for leaf_index, witness in enumerate(witnesses):
            node_index = leaf_index // span
            group_start = node_index - node_index % arity
            witness.append(
                (
                    "".join(nodes[group_start:node_index]),
                    "".join(nodes[node_index + 1 : group_start + arity]),
                )
            )
        nodes, span = [
            sha256_hex("".join(nodes[i : i + arity]))
            for i in range(0, len(nodes), arity)
        ], span * arity
    return nodes[0], witnesses


def build_reference_manifest(rows: list[tuple], arity: int = 16) -> list[tuple]:
    """Return each row with its expected leaf hash, subroot, root and witness."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[1] is not None,
            (row[1] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    source_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[1])
    ]
    subtrees = [
        build_reference_tree([*map(plain_leaf, group)], arity)
        for group in source_groups
    ]
    root, subroot_witnesses = build_reference_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, plain_leaf(row), subroot, root, witness + subroot_witness)
        for group, (subroot, witnesses), subroot_witness in zip(
            source_groups, subtrees, subroot_witnesses
        )
        for row, witness in zip(group, witnesses)
    ]


def assert_manifest(spark, rows: list[tuple], shape: TreeShape) -> None:
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["leaf", "tree", "copy", "total"], lit(0))
    )
    manifest = merkle.build_manifest(docs, shape, carry=["leaf", "total"])
    expected = [
        (
            *row[:2],
            0,
            leaf,
            subroot,
            root,
            root,
            sha256_hex("".join(map("".join, witness))),
            len(witness),
        )
        for row, leaf, subroot, root, witness in build_reference_manifest(
            rows, shape.arity
        )
    ]
    digests = (
        "leaf",
        "subroot",
        "root",
        merkle.compute_root_from_witness("leaf"),
        merkle.proof_digest(),
        F.size("witness"),
    )
    assert_rows_equal(manifest.select("doc_id", "source", "total", *digests), expected)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 26, 27, 28])
def test_accumulator_matches_reference_tree(count):
    leaves = [sha256_hex(str(i)) for i in range(count)]
    accumulator = Accumulator(3, TreeShape(3, 9).levels(count))
    witnesses = [accumulator.append(leaf) for leaf in leaves]
    assert (accumulator.close(), witnesses) == build_reference_tree(leaves, 3)


def test_witness_grows_when_sibling_group_completes():
    accumulator = Accumulator(arity=2, levels=3)
    lengths = []
    first_witness = accumulator.append(sha256_hex("first"))
    for i in range(7):
        accumulator.append(sha256_hex(str(i)))
        lengths.append(len(first_witness))
    assert lengths == [1, 1, 2, 2, 2, 2, 3]


@pytest.mark.parametrize(
    "shape", [TreeShape(), TreeShape(16, 1), TreeShape(3, 2)], ids=str
)
def test_handles_boundary_source_sizes_across_tree_shapes(spark, shape):
    sizes = [257, 256, 82, 81, 17, 16, 10, 2, *[1] * 10]
    rows = [
        (1000 * n - i, f"s{n}", "en", i, f"text {i}")
        for n, size in enumerate(sizes)
        for i in range(size)
    ]
    assert_manifest(spark, rows, shape)


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, None, None, None),
        (1, None, "", 0, ""),
        (2, "", "-", -1, "1:x"),
    ]
    rows += [(3, "a", "en", 1, "x")] * 20
    rows += [
        (3, "a", "en", 1, "y"),
        (4, "😀", "de", 2, "é" * 2_000_000),
        (5, "\N{FULLWIDTH TILDE}", None, 3, "z"),
    ]
    assert_manifest(spark, rows, TreeShape())
    assert_manifest(spark, rows[:1], TreeShape())
    assert merkle.build_manifest(spark.createDataFrame([], DOCUMENT_SCHEMA)).isEmpty()


def test_extends_manifest_from_stored_hashes_and_detects_missing_row(spark):
    rows = [
        (
            doc_id,
            [None, "a", "b"][doc_id % 2 + (doc_id == 7)],
            "en",
            4,
            f"text {doc_id}",
        )
        for doc_id in range(40)
    ]
    existing_docs, new_docs = (
        spark.createDataFrame(subset, DOCUMENT_SCHEMA)
        for subset in (rows[:5] + rows[9:30], rows[5:9] + rows[30:])
    )
    stored = materialize(
        merkle.build_manifest(existing_docs).select("doc_id", "source", "leaf"),
        "manifest",
    )
    extended = materialize(merkle.extend_manifest(stored, new_docs), "manifest")
    expected = build_reference_manifest(rows)
    actual = extended.select(
        "doc_id", "leaf", "subroot", "root", merkle.compute_root_from_witness("leaf")
    )
    assert_rows_equal(
        actual,
        [
            (row[0], leaf, subroot, root, root)
            for row, leaf, subroot, root, _ in expected
        ],
    )
    assert (
        merkle.recompute_root(extended)
        == extended.first().root
        != merkle.recompute_root(extended.filter("doc_id <> 39"))
    )
    assert merkle.recompute_root(extended.limit(0)) is None


def test_verification_trusts_only_the_root_hash(spark):
    rows = [(doc_id, f"s{doc_id % 2}", "en", 4, "text") for doc_id in range(6)]
    manifest = materialize(
        merkle.build_manifest(spark.createDataFrame(rows, DOCUMENT_SCHEMA)), "manifest"
    )
    forged_row = (5, "s1", "en", 4, "TEXT")
    replica = spark.createDataFrame(
        [rows[0], (1, "s1", "de", 4, "text"), rows[3], rows[3], rows[4], forged_row],
        DOCUMENT_SCHEMA,
    )
    replica = replica.union(
        spark.createDataFrame([(None, "s0", "en", 3, "new")], DOCUMENT_SCHEMA)
    )
    tampered_manifest = manifest.withColumn(
        "leaf", when(col("doc_id") == 5, plain_leaf(forged_row)).otherwise(col("leaf"))
    )
    statuses = ["verified", "changed", "missing", "changed", "verified", "unproven"]
    assert_rows_equal(
        merkle.verify_documents(replica, tampered_manifest, manifest.first().root),
        [*enumerate(statuses), (None, "added")],
    )
