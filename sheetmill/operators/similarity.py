"""Edit-distance matching that uses equi-joins to avoid an all-pairs comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    left,
    levenshtein,
    lit,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from sheetmill.operators.joins import join_on

# Blocks with at most this many known texts are compared by brute force, which bounds the work per probe.
SMALL_BLOCK_SIZE = 64

# Known texts up to this length are indexed by deletion variants, longer ones by segments.
SHORT_TEXT_LENGTH = 40


def _deletion_hashes(text: Column, max_edits: int) -> Column:
    """Hash every variant of `text` produced by deleting up to `max_edits` characters.

    Two texts within that edit distance share a variant (Bocek, Hunt and Stiller, "Fast Similarity Search").
    """

    def generate_deletions(variant: Column) -> Column:
        positions = sequence(lit(0), F.length(variant))
        return transform(
            positions, lambda pos: concat(left(variant, pos), substr(variant, pos + 2))
        )

    variants = array(text)
    for _ in range(max_edits):
        variants = array_distinct(flatten(transform(variants, generate_deletions)))
    return transform(variants, lambda variant: xxhash64(variant))


def _segment_hashes(text: Column, max_edits: int, tolerance: int) -> Column:
    """Hash the `max_edits + 1` segments of `text` for every length and position offset within `tolerance`.

    At least one segment of a known text survives the edits, shifted by at most `max_edits` positions (Li, Deng,
    Wang and Feng, "Pass-Join"). Unlike the number of deletion variants, the segment count is independent of length.
    """
    num_parts = max_edits + 1
    offsets = lit(list(range(-tolerance, tolerance + 1)))

    def hash_segment(length: Column, part: Column, shift: Column) -> Column:
        start = floor(length * part / num_parts)
        end = floor(length * (part + 1) / num_parts)
        return xxhash64(
            length,
            part,
            substr(text, (start + shift + 1).cast("int"), (end - start).cast("int")),
        )

    def hash_segment_variants(part: Column) -> Column:
        lengths = transform(offsets, lambda delta: F.length(text) + delta)
        return flatten(
            transform(
                lengths,
                lambda n: transform(
                    offsets, lambda shift: hash_segment(n, part, shift)
                ),
            )
        )

    return array_distinct(
        flatten(transform(lit(list(range(num_parts))), hash_segment_variants))
    )


def fuzzy_join(
    probes: DataFrame,
    known: DataFrame,
    block_keys: Sequence[str],
    max_edits: int,
    small_block_size: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Join `probes` to `known` on `block_keys` and a Levenshtein distance of at most `max_edits`.

    The compared columns are `probe` and `known`, and known texts must be unique per block. The result has the
    columns of both inputs plus `distance`. Matching is exact, but the result may contain duplicate pairs.
    """
    block_sizes = known.groupBy(*block_keys).count()
    large_blocks = block_sizes.filter(col("count") > small_block_size).select(
        *block_keys, lit(True).alias("_large")
    )
    empty = array().cast("array<bigint>")

    def add_signatures(df: DataFrame, text_col: str, tolerance: int) -> DataFrame:
        text = col(text_col)
        signatures = concat(
            when(
                F.length(text) <= SHORT_TEXT_LENGTH + tolerance,
                _deletion_hashes(text, max_edits),
            ).otherwise(empty),
            when(
                F.length(text) > SHORT_TEXT_LENGTH - tolerance,
                _segment_hashes(text, max_edits, tolerance),
            ).otherwise(empty),
        )
        join_signatures = when(col("_large"), signatures).otherwise(expr("array(0L)"))
        flagged = join_on(df.filter(text.isNotNull()), large_blocks, block_keys, "left")
        return flagged.withColumn("_signature", explode(join_signatures)).drop("_large")

    pairs = join_on(
        add_signatures(probes, "probe", max_edits),
        add_signatures(known, "known", 0),
        [*block_keys, "_signature"],
    )
    scored_pairs = pairs.withColumn(
        "distance", levenshtein("probe", "known", max_edits)
    )
    return scored_pairs.filter("distance >= 0").drop("_signature")


def build_single_edit_edges(texts: DataFrame) -> DataFrame:
    """Build edges (`src`, `dst`) connecting `node`s whose `text`s are one insertion, deletion or substitution apart.

    Two texts are within one edit if and only if they share a prefix and suffix around a gap of at most one
    character. All texts in such a group are within one edit of each other, so linking each to the minimum node
    gives the same connected components as emitting every pair. Prefixes and suffixes are represented by running
    hashes of their characters and positions, so the work is linear rather than quadratic in text length.
    """
    with_length = texts.withColumn("length", F.length("text"))
    characters = with_length.selectExpr(
        "node", "length", "posexplode(split(text, '') || array('')) AS (at, character)"
    )
    asc_window, desc_window = (
        Window.partitionBy("node").orderBy(order) for order in (asc("at"), desc("at"))
    )
    prefix_hash, suffix_hash = (
        expr(f"bit_xor(xxhash64({pos}, character))") for pos in ("at", "length - at")
    )
    prefix = prefix_hash.over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    suffixes = [
        suffix_hash.over(desc_window.rowsBetween(Window.unboundedPreceding, -gap_size))
        for gap_size in (0, 1)
    ]
    hashed = characters.select(
        "node", prefix.alias("head"), array(*suffixes).alias("tails")
    )
    signatures = hashed.selectExpr("node", "head", "explode(tails) AS tail")
    groups = signatures.groupBy("head", "tail").agg(
        F.min("node").alias("dst"), count("*").alias("texts")
    )
    edges = join_on(signatures, groups.filter("texts > 1"), ["head", "tail"])
    return edges.filter("node <> dst").selectExpr("node AS src", "dst")
