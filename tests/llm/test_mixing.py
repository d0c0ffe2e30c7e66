"""Test water-filling against hand-computed targets, and check how closely sampled word counts match targets."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from sheetmill.llm import mixing, queries, recipe
from tests.support.compare import assert_rows_equal

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = spark.createDataFrame(
        [(1, "a", 10), (2, "b", 90), (3, "c", 400), (4, "d", 500), (5, "e", 0)],
        DOC_SIZES_SCHEMA,
    )
    weights = spark.createDataFrame(
        zip("abcde", (5, 2, 1, 1, 1)), "source string, weight int"
    )
    # Source b starts with 200 of 1,000 words and exceeds its cap of 270 only after receiving excess from a and e.
    plan = mixing.plan_mixture(sizes, weights)
    assert_rows_equal(
        plan.select("source", "target"), zip("abcde", (30.0, 270.0, 350.0, 350.0, 0.0))
    )
    over_capacity_plan = mixing.plan_mixture(
        sizes, weights.where("source <> 'd'"), share=4, max_epochs=2
    )
    assert_rows_equal(
        mixing.apply_mixture(sizes, over_capacity_plan).select("source", "copies"),
        zip("abcde", (2, 2, 2, 0, 0)),
    )


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = [
        "",
        "B",
        "a",
        "src10",
        "src2",
        "\N{FULLWIDTH LATIN SMALL LETTER Z}",
        "😀",
        None,
    ]
    sizes = spark.createDataFrame(
        [(1, name, 1) for name in names[::-1] * 2], DOC_SIZES_SCHEMA
    )
    assert_rows_equal(
        mixing.assign_cyclic_weights(sizes, (5, 2, 1)), zip(names, (5.0, 2.0, 1.0) * 3)
    )


def test_each_source_is_within_half_a_document_of_its_target(spark):
    rng = random.Random(3)
    names = rng.choices(["hot", "b", "c", None, "rare"], [50, 20, 15, 14, 1], k=3000)
    sizes = spark.createDataFrame(
        [(doc_id, name, rng.randrange(100)) for doc_id, name in enumerate(names)],
        DOC_SIZES_SCHEMA,
    )

    def sample_mixture(df, seed):
        plan = mixing.plan_mixture(
            df, mixing.assign_cyclic_weights(df, (5, 2, 1)), seed=seed
        )
        return mixing.apply_mixture(df, plan).toPandas().sort_values("doc_id")

    baseline = sample_mixture(sizes, 1)
    by_source = baseline.assign(taken=baseline["size"] * baseline.copies).groupby(
        "source", dropna=False
    )
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 50
    assert by_source.target.first().sum() == pytest.approx(baseline["size"].sum())
    assert (
        baseline.copies.max() == 3
        and (by_source.copies.max() - by_source.copies.min()).max() == 1
    )
    assert (
        list(sample_mixture(sizes.repartition(5), 1).copies)
        == list(baseline.copies)
        != list(sample_mixture(sizes, 2).copies)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", ""),
        (3, "b", "x\N{NO-BREAK SPACE}y\x0bz"),
        (None, None, "w " * 200_000),
    ]
    rows = [(*row, None, "x") for row in [*rows, rows[2]]]
    docs = spark.createDataFrame(
        rows, "doc_id int, source string, text string, copies int, seed string"
    )
    sizes = mixing.document_sizes(docs)
    assert_rows_equal(
        sizes,
        [(1, "a", 0), (2, "a", 0), (3, "b", 2), (3, "b", 2), (None, None, 200_000)],
    )
    plan = recipe.build_mixture_plan(sizes)
    assert_rows_equal(mixing.resample_documents(docs, plan), [rows[2]] * 6 + [rows[3]])
    assert_rows_equal(
        mixing.apply_mixture(docs, plan).where("doc_id = 3").select("copies", "seed"),
        [(3, "x")] * 2,
    )
    assert mixing.resample_documents(
        docs, recipe.build_mixture_plan(sizes.limit(0))
    ).isEmpty()


def test_source_mixture_query_matches_reference_without_python_udfs(
    spark, medium_folder
):
    docs = pq.read_table(f"{medium_folder}/documents.parquet").to_pandas()
    docs["size"] = [len(text.encode().split()) for text in docs.text]
    totals = docs.groupby("source")["size"].sum()
    weights, targets = dict(zip(totals.index, (5, 2, 1) * len(totals))), {}
    while True:
        level = (totals.sum() - sum(targets.values())) / sum(weights.values())
        if not (
            over_cap := [
                name for name in weights if weights[name] * level > 3 * totals[name]
            ]
        ):
            break
        targets |= {name: 3.0 * totals[name] for name in over_cap if weights.pop(name)}
    targets |= {name: weight * level for name, weight in weights.items()}
    mixture = queries.source_mixture(spark, medium_folder)
    expected = [
        (row.doc_id, row.size, int(totals[row.source]), targets[row.source])
        for row in docs.itertuples()
    ]
    assert_rows_equal(
        mixture.select("doc_id", "size", "source_size", "target"), expected
    )
    assert not re.search(
        "Python|Arrow|Pandas", mixture._jdf.queryExecution().executedPlan().toString()
    )
