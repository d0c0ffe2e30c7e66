"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

Each set is sorted by ascending shingle frequency. If two sets share `overlap` shingles, their first `m` common shingles
lie within the first `size - overlap + m` of each. A longer prefix scans more postings but yields fewer false positives,
so each document picks the `m` with the lowest estimated cost (Wang, Li and Feng, "Can We Beat the Prefix Filtering?").
Candidate pairs are then verified against their full sets.

Python is only used to compute 64-bit shingle hashes; results are exact barring hash collisions. Three optimizations
reduce the size of the join without losing matches:

1. Documents with identical sets are deduplicated to a single representative.
2. Sets with too many unique shingles to reach the similarity threshold are pruned. This eliminates most documents.
3. When only clusters are needed, documents in the same connected component are not compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from sheetmill.llm.words import compute_shingle_hashes, iter_text_slices
from sheetmill.operators.graphs import connected_components
from sheetmill.operators.joins import broadcast_if_small, fan_out_join, join_on
from sheetmill.scratch import materialize

# Fraction of the hash space scanned for unique shingles, as a multiple of the maximum allowed Jaccard distance.
SCREEN_MARGIN = 1.7

# Cost of verifying one shingle of a candidate, relative to scanning one posting list entry.
VERIFY_COST = 0.25

# Probe leaders first while the active posting lists contain more than this many pairs per entry.
PAIRS_PER_ENTRY = 2

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ENTRY_STRUCT = "struct(size, set_id, after, matches, component)"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of `width`-word shingles have a Jaccard similarity of at least `percent`%.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than `width` words yields a single
    shingle. `max_matches` caps the number of prefix matches a document can require; it does not affect results.
    """

    width: int = 5
    percent: int = 80
    max_matches: int = 8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100 or self.max_matches < 1:
            raise ValueError(
                f"Width and matches must be positive, and percent from 1 to 100: {self}"
            )


class JaccardJoinResult(NamedTuple):
    """`members` (doc_id, n_shingles, representative) and representatives' `links` (doc_a, doc_b, shared, total)."""

    members: DataFrame
    links: DataFrame


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each step is materialized instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def _build_shingle_sets(docs: DataFrame, width: int, hash_fraction: float) -> DataFrame:
    """Return each row's set `size`, digest (`set_id`, `set_check`) and `shingles` in the lowest `hash_fraction`."""
    schema = StructType.fromDDL(
        "doc_id long, size long, set_id long, set_check long, shingles array<long>"
    )
    max_hash = min(int(hash_fraction * 2**64), 2**64 - 1) - 2**63

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                sets = compute_shingle_hashes(texts, width)
                digests = np.frombuffer(
                    b"".join(hashlib.sha256(hashes).digest() for hashes in sets), "<i8"
                )
                sampled = [
                    hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
                ]
                columns = [
                    batch["doc_id"][rows],
                    [*map(len, sets)],
                    digests[0::4],
                    digests[1::4],
                ]
                yield pa.record_batch(
                    [*columns, pa.array(sampled, pa.list_(pa.int64()))],
                    names=schema.names,
                )

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return texts.mapInArrow(hash_batches, schema)


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign each row a `representative`: the smallest `doc_id` with an identical shingle set."""
    digests = materialize(
        _build_shingle_sets(docs, similarity.width, 0).drop("shingles"), "digests"
    )
    min_ids = digests.groupBy("set_id", "set_check").agg(F.min("doc_id").alias("first"))
    members = join_on(digests, min_ids, ["set_id", "set_check"]).selectExpr(
        "doc_id",
        "size",
        "set_id",
        "IF(size > 0 AND doc_id IS NOT NULL, first, doc_id) AS representative",
    )
    return materialize(members, "members")


def _filter_candidate_sets(
    docs: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the full shingle sets of the representatives that could match another set.

    A shingle unique to one set lowers its similarity to every other set. Unique shingles are counted across all
    documents within one hash range. A set is pruned only if that count alone rules out a match, so the filter has no
    false negatives.
    """
    max_distance_pct = 100 - similarity.percent
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    sampled_sets = _build_shingle_sets(
        docs, similarity.width, SCREEN_MARGIN * max_distance_pct / 100
    )
    by_shingle = sampled_sets.selectExpr(
        "set_id", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        expr("min(set_id) AS set_id"), expr("max(set_id) AS last")
    ).filter("set_id = last")
    representatives = members.filter("doc_id = representative AND size > 0")
    candidates = join_on(
        representatives,
        unique_shingles.groupBy("set_id").count(),
        "set_id",
        "anti",
        f"100 * count > {max_distance_pct} * size",
    )
    ids = broadcast_if_small(materialize(candidates.select("doc_id"), "linkable"))
    sets = _build_shingle_sets(
        join_on(docs, ids, "doc_id", "semi"), similarity.width, 1
    ).groupBy("set_id", "set_check")
    distinct_sets = sets.agg(expr("min(struct(doc_id, size, shingles)) AS one"))
    # Replace the digest with a compact surrogate key to reduce shuffle size.
    return materialize(
        distinct_sets.selectExpr("monotonically_increasing_id() AS set_id", "one.*"),
        "sets",
    )


def _build_prefix_entries(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Build one posting list entry per `shingle` in each set's longest prefix, skipping shingles unique to that set.

    `after` is the number of shingles from this position to the end of the set. `matches` is the number of prefix
    matches the set requires. Scanning its posting lists reads `visits` entries and leaves at most `visits / matches`
    candidates, so `matches` is chosen to minimize the combined scan and verification cost. `reach` is the mean length
    of its posting lists. A set is `dense` if it has enough non-unique shingles to match a set of equal or greater size.
    """
    entries = sets.selectExpr(
        "set_id", "int(size) AS size", "explode(shingles) AS shingle"
    )
    frequencies = (
        entries.groupBy("shingle")
        .agg(expr("count(*) - 1 AS others"))
        .filter("others > 0")
    )
    percent = similarity.percent
    frequency_window = "PARTITION BY set_id ORDER BY others DESC, shingle DESC"
    ranked = join_on(entries, frequencies, "shingle").selectExpr(
        "*", f"row_number() OVER ({frequency_window}) AS after"
    )
    # `level` is the smallest required match count whose prefix includes this shingle.
    with_levels = ranked.selectExpr(
        "*", f"({percent}L * size + 99) DIV 100 - after + 1 AS level"
    )
    with_visits = with_levels.filter(f"level <= {similarity.max_matches}").selectExpr(
        "*",
        f"sum(others) OVER (PARTITION BY set_id) - sum(others) OVER ({frequency_window}) + others AS visits",
    )
    cost = f"IF(level > 0, struct(visits * (1 + {VERIFY_COST}D * size / level) AS cost, level), NULL)"
    prefixes = with_visits.selectExpr(
        "shingle",
        "set_id",
        "size",
        "after",
        f"int(nvl((min({cost}) OVER (PARTITION BY set_id)).level, 1)) AS matches",
        "float(sum(others) OVER (PARTITION BY set_id) / (size - min(after) OVER (PARTITION BY set_id) + 1)) AS reach",
        f"{100 + percent}L * max(after) OVER (PARTITION BY set_id) >= {2 * percent}L * size AS dense",
    )
    return materialize(
        prefixes.join(sets.select("set_id", "doc_id"), "set_id"), "prefixes"
    )


def _build_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the members, candidate sets and prefix entries of `docs`."""
    with _eager_shuffle_cleanup(docs.sparkSession):
        members = _assign_representatives(docs, similarity)
        sets = _filter_candidate_sets(docs, members, similarity)
        return members, sets, _build_prefix_entries(sets, similarity)


def _as_join_side(entries: DataFrame, alias: str, *extra_exprs: str) -> DataFrame:
    """Project entries as one side of a join. The top-level copy of `set_id` is used to distribute hot keys."""
    return entries.selectExpr(
        "shingle",
        f"set_id AS dealt_{alias}",
        f"{_ENTRY_STRUCT} AS {alias}",
        *extra_exprs,
    )


def _pair_entries(entries: DataFrame) -> DataFrame:
    """Return each posting list's unordered pairs in which at least one entry is `outside` and at least one is `dense`.

    The smaller set of a matching pair is always dense. Two non-dense entries never share a `lane` join key, so texts
    that only have a template in common generate no pairs, regardless of their number.
    """
    probe_side = _as_join_side(entries.filter("outside"), "a", "dense AS lane")
    index_side = _as_join_side(
        entries,
        "b",
        "outside",
        "explode(IF(dense, array(true, false), array(true))) AS lane",
    )
    return fan_out_join(probe_side, index_side, ["shingle", "lane"], "inner").filter(
        "NOT outside OR a.set_id < b.set_id"
    )


def _find_candidate_pairs(
    entry_pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the set pairs whose entries `a` and `b` co-occur in as many posting lists as the larger set requires."""
    percent = similarity.percent
    eligible_pairs = entry_pairs.filter(
        f"a.component <> b.component AND 100L * least(a.size, b.size) >= {percent}L * greatest(a.size, b.size)"
    ).selectExpr(
        "a.set_id AS set_a",
        "least(a.set_id, b.set_id) AS low",
        "greatest(a.set_id, b.set_id) AS high",
        "greatest(a, b).matches AS matches",
        "least(a.after, b.after) AS after",
        f"({percent}L * a.size + {percent}L * b.size + {99 + percent}) DIV {100 + percent} AS overlap",
    )
    by_pair = eligible_pairs.filter("after > overlap - matches").groupBy(
        "low", "high", "matches"
    )
    pair_matches = by_pair.agg(
        expr("count(*) >= matches AS enough"), expr("min(set_a) AS set_a")
    )
    return pair_matches.filter("enough").selectExpr(
        "set_a", "IF(set_a = low, high, low) AS set_b"
    )


def _verify_candidates(
    candidates: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold.

    `set_a` can be heavily skewed, so it is joined last. This avoids shuffling its shingles once per pair, and the
    shingles of `set_b` make a hot key's partition large enough for adaptive query execution to split it.
    """
    pairs = candidates = materialize(candidates, "candidates")
    for side in "ba":
        key = f"set_{side}"
        side_sets = sets.selectExpr(
            f"set_id AS {key}", f"doc_id AS id_{side}", f"shingles AS {side}"
        )
        pairs = join_on(
            pairs,
            join_on(side_sets, broadcast_if_small(candidates.select(key)), key, "semi"),
            key,
        )
    # Wrap the intersection size in explode() so that the filter below does not evaluate it a second time.
    overlaps = pairs.selectExpr(
        "id_a",
        "id_b",
        "bigint(size(a)) + size(b) AS sizes",
        "explode(array(size(array_intersect(a, b)))) AS shared",
    )
    links = overlaps.selectExpr(
        "least(id_a, id_b) AS doc_a",
        "greatest(id_a, id_b) AS doc_b",
        "bigint(shared)",
        "sizes - shared AS total",
    )
    return materialize(
        links.filter(f"100 * shared >= {similarity.percent} * total"), "links"
    )


def _find_active_posting_lists(entries: DataFrame) -> tuple[DataFrame, float]:
    """Return the entries of posting lists that could still merge components, and the estimated cross-component pairs.

    Each entry is annotated with its list's `leader` and whether it is `outside` the list's majority component (the
    largest one, unless it has only one set). The leader is the dense set with the longest posting lists among those in
    the smallest components. This is the set most others overlap with, such as the original of many near-duplicates.
    """
    component_stats = entries.groupBy("shingle", "component").agg(
        expr("count(*) AS members"),
        expr("bool_or(dense) AS any_dense"),
        expr(f"max(struct(dense, reach, {_ENTRY_STRUCT} AS entry)) AS best"),
    )
    list_stats = component_stats.groupBy("shingle").agg(
        expr(
            "IF(max(members) > 1, max(struct(members, component)).component, NULL) AS majority"
        ),
        expr("max(struct(any_dense, -members, best)).best.entry AS leader"),
        expr("sum(members) - sum(pow(members, 2)) / sum(members) AS strangers"),
        expr("count(*) > 1 AND bool_or(any_dense) AS open"),
    )
    observation = Observation()
    active = join_on(entries, list_stats.filter("open"), "shingle").observe(
        observation, expr("sum(strangers) / 2 AS n")
    )
    annotated = active.selectExpr(
        *entries.columns, "leader", "NOT component <=> majority AS outside"
    )
    return materialize(annotated, "open-lists"), observation.get.get("n") or 0


def _find_spanning_links(
    sets: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find a subset of links that yields the same connected components, skipping already connected documents.

    Comparing each posting list against only its leader takes linear time and merges a cluster of near-duplicates into
    one component. Once that is no longer cost-effective, each entry outside a list's majority component is compared
    with all entries of other components, so no link that could merge two components is missed.
    """
    links = sets.selectExpr("doc_id AS src", "doc_id AS dst").limit(0)

    def add_verified_links(entry_pairs: DataFrame) -> DataFrame:
        return links.union(
            _verify_candidates(
                _find_candidate_pairs(entry_pairs, similarity), sets, similarity
            ).select("doc_a", "doc_b")
        )

    pair_budget = PAIRS_PER_ENTRY * prefixes.count()
    prev_pair_count = float("inf")
    entries, pair_count = _find_active_posting_lists(
        prefixes.withColumn("component", col("doc_id"))
    )
    while pair_budget < pair_count < prev_pair_count / 2:
        links = add_verified_links(_as_join_side(entries, "b", "leader AS a"))
        with_roots = join_on(
            entries,
            connected_components(links).toDF("doc_id", "root"),
            "doc_id",
            "left",
        )
        prev_pair_count = pair_count
        entries, pair_count = _find_active_posting_lists(
            with_roots.selectExpr(*prefixes.columns, "nvl(root, doc_id) AS component")
        )
    return add_verified_links(_pair_entries(entries))


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Return each row's representative and all links between the representatives of distinct shingle sets.

    A cluster of `n` near-duplicates has about `n * n / 2` links; use `cluster_near_duplicates` if only the clusters are
    needed. See that function for the handling of nulls, empty texts and duplicate ids.
    """
    members, sets, prefixes = _build_index(docs, similarity)
    entry_pairs = _pair_entries(
        prefixes.selectExpr("*", "doc_id AS component", "true AS outside")
    )
    links = _verify_candidates(
        _find_candidate_pairs(entry_pairs, similarity), sets, similarity
    )
    return JaccardJoinResult(
        members.selectExpr("doc_id", "size AS n_shingles", "representative"), links
    )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows (`doc_id`, `text`) by similarity, returning `doc_id`, `n_shingles` and `component_id` for each.

    `component_id` is the smallest id in the connected component. Texts are compared in full. A text that is null or has
    no words matches nothing. A row with a null id also matches nothing and gets a null component. Rows with the same id
    are treated as one document: all are returned and their links are combined. Other columns are ignored, and empty
    input returns no rows.
    """
    members, sets, prefixes = _build_index(docs, similarity)
    links = _find_spanning_links(sets, prefixes, similarity)
    roots = connected_components(
        links.union(members.select("doc_id", "representative"))
    ).toDF("doc_id", "root")
    clustered = join_on(members, roots, "doc_id", "left")
    return clustered.selectExpr(
        "doc_id", "size AS n_shingles", "nvl(root, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each cluster from `cluster_near_duplicates`, with all columns.

    Rows with no words or a null id are not clustered and are retained. If several rows share a retained id, the one
    whose text sorts last is kept.
    """
    by_doc = (
        cluster_near_duplicates(docs, similarity)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    doc_status = by_doc.agg(
        expr("doc_id = min(component_id) AS kept"), expr("count(*) AS times")
    )
    duplicates = materialize(doc_status.filter("NOT kept OR times > 1"), "duplicates")
    rows = docs.select("doc_id", struct("*").alias("whole"))
    deduped = join_on(
        rows, broadcast_if_small(duplicates.select("doc_id")), "doc_id", "anti"
    ).select("whole")
    if not (repeated_ids := duplicates.filter("kept").select("doc_id")).isEmpty():
        versions = join_on(
            rows, broadcast_if_small(repeated_ids), "doc_id", "semi"
        ).groupBy("doc_id")
        deduped = deduped.union(
            versions.agg(expr("max_by(whole, struct(whole.text))")).drop("doc_id")
        )
    return deduped.select("whole.*")
