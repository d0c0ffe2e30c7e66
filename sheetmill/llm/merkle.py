"""Merkle tree manifests, with one root digest per dataset and an inclusion proof for every row.

Each source has a Merkle tree over its rows, and their roots (*subroots*) are the leaves of a top-level tree. Trees are
built by appending leaves in order. Each append returns the leaf's *witness* (inclusion proof), which starts empty and
is tracked by the pending subtree containing the leaf. When a sibling group completes, its witnesses gain one step.

Each task processes an aligned block of leaves. Block roots are then combined the same way, tier by tier, so task size
stays bounded even for heavily skewed sources. Leaf witnesses are several times the size of a typical document and are
therefore never shuffled: each block receives the witness of its root and completes its own witnesses locally.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    transform,
)

from sheetmill.functions.cells import as_column
from sheetmill.operators.ordering import add_running_total
from sheetmill.scratch import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
DIGEST_LENGTH = 64
ROW_BATCH_SIZE = 256

# One step of a witness: the concatenated digests of the left siblings and of the right siblings.
WitnessStep = tuple[str, str]
WITNESS_TYPE = "array<struct<before string, after string>>"
_WITNESS_ARROW_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))

_BLOCK_KEYS = ["tree", "block"]


@dataclass(frozen=True)
class TreeShape:
    """The branching factor (`arity`) and levels built per task (`block_height`, which does not affect results)."""

    arity: int = 16
    block_height: int = 3

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_height < 1:
            raise ValueError(f"No tree can be built with {self}")

    @property
    def block_size(self) -> int:
        """The maximum number of nodes appended by one task."""
        return self.arity**self.block_height

    def levels(self, num_nodes: int) -> int:
        """Return the height of every block in a tier of `num_nodes` nodes, including a final single-node block."""
        return sum(self.arity**level < num_nodes for level in range(self.block_height))


class _Subtree(NamedTuple):
    digest: str
    witnesses: list[list[WitnessStep]]


class Accumulator:
    """An append-only Merkle tree that buffers the incomplete sibling group at each level."""

    def __init__(self, arity: int, levels: int) -> None:
        self._arity = arity
        self._open: list[list[_Subtree]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> list[WitnessStep]:
        """Add a leaf and return its partial witness, which later appends and `close` extend in place."""
        witness: list[WitnessStep] = []
        self._attach(0, _Subtree(digest, [witness]))
        return witness

    def close(self) -> str:
        """Flush the incomplete sibling group at each level and return the root digest."""
        for level in range(len(self._open) - 1):
            if self._open[level]:
                self._complete(level)
        (root,) = self._open[-1]
        return root.digest

    def _attach(self, level: int, subtree: _Subtree) -> None:
        self._open[level].append(subtree)
        if len(self._open[level]) == self._arity:
            self._complete(level)

    def _complete(self, level: int) -> None:
        siblings, self._open[level] = self._open[level], []
        digests = "".join(subtree.digest for subtree in siblings)
        for index, subtree in enumerate(siblings):
            step = (
                digests[: index * DIGEST_LENGTH],
                digests[(index + 1) * DIGEST_LENGTH :],
            )
            for witness in subtree.witnesses:
                witness.append(step)
        witnesses = list(chain.from_iterable(subtree.witnesses for subtree in siblings))
        self._attach(
            level + 1, _Subtree(hashlib.sha256(digests.encode()).hexdigest(), witnesses)
        )


def _build_block_tree(
    block: pa.Table, shape: TreeShape
) -> tuple[str, list[list[WitnessStep]]]:
    """Return the block's root and each node's witness up to that root. The block must be sorted by position."""
    accumulator = Accumulator(shape.arity, shape.levels(block["nodes"][0].as_py()))
    witnesses = [accumulator.append(digest) for digest in block["digest"].to_pylist()]
    return accumulator.close(), witnesses


def _compute_block_root(block: pa.Table, shape: TreeShape) -> pa.Table:
    root, _ = _build_block_tree(block.sort_by("position"), shape)
    return (
        block.slice(0, 1)
        .select([*_BLOCK_KEYS, "nodes"])
        .append_column("digest", pa.array([root]))
    )


def _compute_block_witnesses(
    block: pa.Table, parent: pa.Table, shape: TreeShape
) -> pa.Table:
    block = block.sort_by("position")
    (parent_witness,) = parent["witness"].to_pylist()
    parent_witness = [(step["before"], step["after"]) for step in parent_witness]
    _, local_witnesses = _build_block_tree(block, shape)
    batches = (
        local_witnesses[i : i + ROW_BATCH_SIZE]
        for i in range(0, len(local_witnesses), ROW_BATCH_SIZE)
    )
    witnesses = pa.chunked_array(
        [
            pa.array(
                [witness + parent_witness for witness in batch], _WITNESS_ARROW_TYPE
            )
            for batch in batches
        ]
    )
    parent_columns = {
        name: pa.repeat(parent[name][0], len(block)) for name in ("subroot", "root")
    }
    return pa.table(
        {
            **dict(zip(block.column_names, block.columns)),
            "witness": witnesses,
            **parent_columns,
        }
    )


def _assign_blocks(tier: DataFrame, shape: TreeShape) -> DataFrame:
    return tier.withColumn("block", expr(f"position DIV {shape.block_size}"))


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build tiers bottom-up from `nodes`, reducing each block to its root until every tree has a single node.

    Each node has a `tree` key, a zero-based `position`, the tree's node count in that tier (`nodes`) and a `digest`.
    """
    tiers = [nodes]
    max_nodes = nodes.agg(F.max("nodes")).first()[0] or 0
    while max_nodes > 1 or len(tiers) == 1:
        blocks = _assign_blocks(
            tiers[-1].select("tree", "position", "nodes", "digest"), shape
        )
        schema = blocks.select(*_BLOCK_KEYS, "nodes", "digest").schema
        roots = blocks.groupBy(_BLOCK_KEYS).applyInArrow(
            lambda block: _compute_block_root(block, shape), schema
        )
        count_expr = f"(nodes - 1) DIV {shape.block_size} + 1 AS nodes"
        tiers.append(
            materialize(
                roots.selectExpr("tree", "block AS position", count_expr, "digest"),
                "block-roots",
            )
        )
        max_nodes = (max_nodes - 1) // shape.block_size + 1
    return tiers


def _propagate_witnesses(
    tiers: list[DataFrame], with_witnesses: DataFrame, shape: TreeShape
) -> DataFrame:
    """Propagate `witness`, `subroot` and `root` down from the top tier (`with_witnesses`); return the bottom tier."""
    for tier in reversed(tiers[:-1]):
        blocks = _assign_blocks(tier, shape)
        parents = with_witnesses.selectExpr(
            "tree", "position AS block", "witness", "subroot", "root"
        )
        schema = f"{blocks.schema.toNullable().toDDL()}, witness {WITNESS_TYPE}, subroot string, root string"
        cogrouped = blocks.groupBy(_BLOCK_KEYS).cogroup(parents.groupBy(_BLOCK_KEYS))
        with_witnesses = cogrouped.applyInArrow(
            lambda block, parent: _compute_block_witnesses(block, parent, shape), schema
        ).drop("block")
    return with_witnesses


def _assign_positions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    ranked = add_running_total(df, ["tree"], order_by, lit(1))
    return ranked.selectExpr(
        "tree", "running - 1 AS position", "total AS nodes", "digest", "entry"
    )


def leaf_digest(fields: Sequence[Column | str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 of a row's `fields`, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null.

    Length prefixes make field boundaries unambiguous, and null is distinct from an empty string. Values are never
    truncated.
    """
    texts = (as_column(field).cast("string") for field in fields)
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def _build_leaves(
    df: DataFrame, digest: Column, carry: Sequence[str] = ()
) -> DataFrame:
    reserved = ("doc_id", "source", "leaf", "subroot", "root", "witness")
    entry = struct(
        "doc_id", *(as_column(name) for name in carry if name.lower() not in reserved)
    ).alias("entry")
    return df.select(
        col("source").cast("string").alias("tree"),
        "doc_id",
        digest.alias("digest"),
        entry,
    )


def _build_trees(
    leaves: DataFrame, shape: TreeShape
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build the tiers of the per-source trees and of the top-level tree over their subroots."""
    # The `copy` sort key only spreads identical rows across tasks; their relative order does not affect the result.
    materialized = materialize(
        leaves.withColumn("copy", monotonically_increasing_id()), "leaves"
    )
    source_tiers = _build_tiers(
        _assign_positions(materialized, ["doc_id", "digest", "copy"]), shape
    )
    return source_tiers, _build_tiers(
        _assign_positions(
            source_tiers[-1].selectExpr("'' AS tree", "digest", "tree AS entry"),
            ["entry"],
        ),
        shape,
    )


def _attach_witnesses(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    (source_tiers, top_tiers), empty_witness = (
        _build_trees(leaves, shape),
        f"CAST(array() AS {WITNESS_TYPE}) AS witness",
    )
    root = top_tiers[-1].selectExpr(
        "*", empty_witness, "digest AS subroot", "digest AS root"
    )
    subroots = _propagate_witnesses(top_tiers, root, shape).selectExpr(
        "entry AS tree", "0L AS position", "witness", "digest AS subroot", "root"
    )
    rows = _propagate_witnesses(source_tiers, subroots, shape)
    return rows.selectExpr(
        "entry.*", "tree AS source", "digest AS leaf", "subroot", "root", "witness"
    )


def build_manifest(
    docs: DataFrame, shape: TreeShape = TreeShape(), carry: Sequence[str] = ()
) -> DataFrame:
    """Build a manifest with one row per document: `doc_id`, `source`, `leaf`, source `subroot`, `root` and `witness`.

    Leaves are sorted within each source by `doc_id` (nulls first), then by digest. Sources are sorted by their UTF-8
    bytes (nulls first). The result is therefore independent of row order and partitioning. Duplicate rows each get
    their own leaf and witness. Columns in `carry` are passed through unless they collide with an output column; other
    columns are ignored. Empty input returns no rows.
    """
    return _attach_witnesses(_build_leaves(docs, leaf_digest(), carry), shape)


def extend_manifest(
    manifest: DataFrame, docs: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Add `docs` to an existing `manifest`. Equivalent to calling `build_manifest` on the combined documents.

    Only the new texts are read and hashed; existing rows reuse their ids, sources and leaf digests. New rows may sort
    anywhere and are not deduplicated against the manifest. Either input may be empty.
    """
    return _attach_witnesses(
        _build_leaves(manifest, col("leaf")).union(_build_leaves(docs, leaf_digest())),
        shape,
    )


def recompute_root(manifest: DataFrame, shape: TreeShape = TreeShape()) -> str | None:
    """Recompute the root from the leaves in `manifest`, or return None if it is empty.

    A witness proves inclusion but not completeness. This root matches the published one only if no rows are missing.
    """
    _, top_tiers = _build_trees(_build_leaves(manifest, col("leaf")), shape)
    return top_tiers[-1].agg(F.max("digest")).first()[0]


def compute_root_from_witness(
    leaf: Column | str, witness: Column | str = "witness"
) -> Column:
    """Compute the root from a `leaf` and its `witness`. It matches the manifest's root only for the original leaf."""
    return aggregate(
        witness,
        leaf,
        lambda node, step: sha2(concat(step.before, node, step.after), 256),
    )


def proof_digest(witness: Column | str = "witness") -> Column:
    """Return the SHA-256 of all sibling digests in a `witness`, concatenated level by level from left to right."""
    return sha2(
        array_join(
            transform(witness, lambda step: concat(step.before, step.after)), ""
        ),
        256,
    )


def verify_documents(docs: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Verify `docs` against a stored `manifest`, trusting only the published `root`.

    Returns one row per `doc_id` in either input, including null, with a `status`. In order of precedence: `unproven`
    (a witness does not hash to the root), `missing` (only in the manifest), `added` (only in `docs`), `changed` (a
    field or the row count differs) or `verified`. Rows absent from both inputs are only detected by `recompute_root`.
    """
    expected = manifest.select(
        "doc_id",
        "leaf",
        lit(True).alias("listed"),
        compute_root_from_witness("leaf").eqNullSafe(root).alias("proven"),
    )
    combined = expected.unionByName(
        docs.select("doc_id", leaf_digest().alias("leaf")), allowMissingColumns=True
    )
    leaf_counts = combined.groupBy("doc_id", "leaf").agg(
        expr("count(listed) AS listed"),
        expr("count_if(listed IS NULL) AS found"),
        expr("every(proven) AS proven"),
    )
    status = """CASE WHEN NOT every(proven) THEN 'unproven' WHEN sum(found) = 0 THEN 'missing'
        WHEN sum(listed) = 0 THEN 'added' WHEN every(listed = found) THEN 'verified' ELSE 'changed' END AS status"""
    return leaf_counts.groupBy("doc_id").agg(expr(status))
