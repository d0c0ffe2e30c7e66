"""Tests for the generic operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from sheetmill.operators import graphs, joins, ordering, similarity
from tests.support.compare import assert_rows_equal


def reference_connected_components(edges: list[tuple]) -> list[tuple]:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return [(node, label) for node, label in labels.items() if node != label]


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "😀", ":"])
            + text[pos + rng.randrange(2) :]
        )
    return text


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(300, 500)),
        (7, 7),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(130)
    ]
    assert_rows_equal(
        graphs.connected_components(
            spark.createDataFrame(edges + edges[:9], "src int, dst int")
        ),
        reference_connected_components(edges),
    )


def test_find_roots_handles_long_chains_and_cycles(spark):
    parents = {
        0: None,
        **{node: node - 1 for node in range(1, 70)},
        100: 555,
        101: 100,
        200: 200,
        201: 200,
        300: 301,
        301: 302,
        302: 300,
    }
    expected = [(node, 0, node, None) for node in range(70)] + [
        (100, 100, 0, 555),
        (101, 100, 1, 555),
    ]
    expected += [(node, None, None, None) for node in parents if node >= 200]
    assert_rows_equal(
        graphs.find_roots(
            spark.createDataFrame(parents.items(), "node int, parent int")
        ),
        expected,
    )


def test_running_total_handles_group_spanning_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sizes = {"hot": 900, None: 60, "one": 1}
    rows = [(group, step) for group, size in sizes.items() for step in range(size)]
    totals_df = ordering.add_running_total(
        spark.createDataFrame(rows[::-1], "name string, step int"),
        ["name"],
        ["step"],
        col("step"),
    )
    assert_rows_equal(
        totals_df,
        [
            (group, step, sum(range(step + 1)), sum(range(sizes[group])))
            for group, step in rows
        ],
    )


@pytest.mark.parametrize("block", [1, 4, 1000])
def test_consecutive_runs_are_merged_across_blocks(spark, block):
    rng = random.Random(5)
    steps = {
        group: [step for step in range(90) if rng.random() < density]
        for group, density in {"a": 0.5, "b": 0.9, None: 1}.items()
    }
    expected = []
    for group, group_steps in steps.items():
        for _, run in itertools.groupby(
            enumerate(group_steps), lambda pair: pair[1] - pair[0]
        ):
            run_steps = [step for _, step in run]
            expected.append((group, run_steps[0], run_steps[-1]))
    df = spark.createDataFrame(
        [(group, step) for group in steps for step in steps[group]],
        "name string, step int",
    )
    assert_rows_equal(
        ordering.find_consecutive_runs(df, ["name"], "step", block), expected
    )


@pytest.mark.parametrize("small_block", [0, 1000])
def test_fuzzy_join_finds_all_pairs_within_max_distance(spark, small_block):
    rng = random.Random(11)
    lengths = [
        0,
        1,
        2,
        7,
        *range(similarity.SHORT_TEXT_LENGTH - 1, similarity.SHORT_TEXT_LENGTH + 3),
        70,
    ]
    base_texts = ["".join(rng.choices("abcé", k=length)) for length in lengths]
    probes, candidates = (
        {(rng.choice([1, None]), add_typos(rng, base)) for base in base_texts * 14}
        for _ in range(2)
    )
    expected = [
        (block, probe, text, distance)
        for (block, probe), (other_block, text) in itertools.product(probes, candidates)
        if block == other_block
        and abs(len(probe) - len(text)) <= 2
        and (distance := edit_distance(probe, text)) <= 2
    ]
    pairs_df = similarity.fuzzy_join(
        spark.createDataFrame([*probes, (1, None)], "block int, probe string"),
        spark.createDataFrame([*candidates, (1, None)], "block int, known string"),
        ["block"],
        2,
        small_block,
    )
    assert len(expected) > 100
    assert_rows_equal(
        pairs_df.select("block", "probe", "known", "distance").distinct(), expected
    )


def test_single_edit_edges_give_same_components_as_all_pairs(spark):
    rng = random.Random(13)
    texts = sorted(
        {
            add_typos(rng, base)
            for base in ["analyst", "1:a", "aaaa", "x" * 50, "designer"] * 25
        }
        - {""}
    )
    pairs = [
        (a, b)
        for (a, left), (b, right) in itertools.combinations(enumerate(texts), 2)
        if edit_distance(left, right) == 1
    ]
    edges = [
        tuple(row)
        for row in similarity.build_single_edit_edges(
            spark.createDataFrame(enumerate(texts), "node int, text string")
        ).collect()
    ]
    assert {(dst, src) for src, dst in edges} <= set(pairs)
    assert_rows_equal(
        reference_connected_components(edges), reference_connected_components(pairs)
    )


@pytest.mark.parametrize("pairs_per_tile", [1, 25, 1000])
def test_salting_hot_key_preserves_join_result(
    spark, monkeypatch, settings, pairs_per_tile
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", pairs_per_tile)
    lines = list(enumerate(["hot", "hot", None, "cold", "absent"]))
    rates = [
        (key, i % 70)
        for i, key in enumerate(["hot"] * 200 + [None] * 60 + ["cold", "unused"])
    ]
    joined_df = joins.fan_out_join(
        spark.createDataFrame(lines, "line int, `a.key` string"),
        spark.createDataFrame(rates, "`a.key` string, rate int"),
        ["a.key"],
    )
    assert_rows_equal(
        joined_df,
        [
            (*line, rate)
            for line in lines
            for rate in [rate for key, rate in rates if key == line[1]] or [None]
        ],
    )


def test_hot_key_join_is_distributed_across_partitions(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df = spark.range(2).selectExpr("1 AS key")
    rates_df = spark.range(200_000).selectExpr("1L AS key", "id")
    partition_counts = (
        joins.fan_out_join(lines_df, rates_df, ["key"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(row["count"] for row in partition_counts)
        == 400_000
        > 4 * max(row["count"] for row in partition_counts)
    )


def test_single_edit_is_detected_at_end_of_long_text(spark):
    prefix = "lead designer " * 5_000
    texts_df = spark.createDataFrame(
        enumerate([prefix + "a", prefix + "b", prefix + "cde"]), "node int, text string"
    )
    assert_rows_equal(similarity.build_single_edit_edges(texts_df), [(1, 0)])
