"""Mix data sources according to target weights, with a cap on the number of epochs per source.

A mixture plan has one row per source. It is applied row by row, so texts are never sorted or grouped, and a given plan
selects the same documents regardless of partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    least,
    lit,
    regexp_count,
    struct,
    when,
)

from sheetmill.operators.joins import join_on
from sheetmill.operators.ordering import add_running_total
from sheetmill.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _random_key_sql(seed: str) -> str:
    """Return the SQL expression for a document's seeded pseudorandom sort key in [0, 1)."""
    return f"shiftrightunsigned(xxhash64(bigint(doc_id), {seed}), 11) / {2**53}D"


def word_count(text_col: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` in words, so that planning does not rescan the text."""
    return materialize(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )


def assign_cyclic_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` by cycling through `weights`, with sources in code point order, nulls last."""
    sources = sizes.selectExpr("source", "source IS NULL AS unnamed").distinct()
    ranked = add_running_total(
        sources.withColumn("all", lit(0)), ["all"], ["unnamed", "source"], lit(1)
    )
    return ranked.select(
        "source",
        lit([*map(float, weights)])[(col("running") - 1) % len(weights)].alias(
            "weight"
        ),
    )


def _water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` by water-filling: its weight times a common level, limited to its cap.

    Each iteration clamps the sources that exceed their caps and raises the level to redistribute the excess.
    """
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * level > cap
        num_capped, total_size, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(weight * level, cap))
        level = (share * total_size - (capped_size or 0.0)) / uncapped_weight
        prev_num_capped = num_capped


def _find_cutoff_rows(df: DataFrame, order_by: str) -> DataFrame:
    """Find the row per source where the running total of `size` reaches `wanted`, and set `wanted` to the remainder."""
    preceding_size = f"sum(size) OVER (PARTITION BY source ORDER BY {order_by}) - size"
    return df.withColumn("wanted", expr(f"wanted - ({preceding_size})")).filter(
        "wanted > 0 AND wanted <= size"
    )


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Allocate a budget of `share` times the total of `sizes` across sources by `weights` (`source`, `weight`).

    Returns each `source` with its `source_size`, `target`, number of full `epochs` and a cutoff (`cut`). Documents
    whose random key is below the cutoff get one extra copy. The cutoff is derived from cumulative word counts rather
    than a sampling probability, so each source is within half a document of its target, counting rows with the same
    `doc_id` as one document. The search first finds the slice of the key range containing the cutoff and then searches
    within it, so a task sorts only about the square root of a source's row count.

    Null is treated as a regular source. A source with no positive weight or no words gets a target of 0, and one with
    multiple weights uses the largest. If the budget exceeds the combined caps, every source stays at its cap.
    """
    totals = sizes.groupBy("source").agg(
        expr("nvl(sum(size), 0) AS source_size"), expr("count(*) AS documents")
    )
    weighted = join_on(
        totals,
        weights.groupBy("source").agg(F.max("weight").alias("weight")),
        "source",
        "left",
    )
    sources = materialize(
        weighted.withColumn("weight", expr("greatest(double(weight), 0D)")), "sources"
    )
    targets = _water_fill(sources, share, max_epochs).selectExpr(
        "*",
        "nvl(floor(try_divide(target, source_size)), 0) AS epochs",
        f"{seed:d}L AS seed",
    )
    remainders = targets.selectExpr(
        "source",
        "target - epochs * source_size AS wanted",
        "ceil(sqrt(documents)) AS slices",
    )
    keyed = sizes.selectExpr(
        "source", "nvl(size, 0) AS size", f"{_random_key_sql(f'{seed:d}L')} AS draw"
    )
    sliced = join_on(keyed, remainders.filter("wanted > 0"), "source").withColumn(
        "slice", expr("floor(draw * slices)")
    )
    slice_sizes = sliced.groupBy("source", "wanted", "slice").agg(
        F.sum("size").alias("size")
    )
    cutoff_slices = join_on(
        sliced.drop("wanted"),
        _find_cutoff_rows(slice_sizes, "slice").drop("size"),
        ["source", "slice"],
    )
    cutoff_rows = _find_cutoff_rows(
        cutoff_slices.groupBy("source", "wanted", "draw").agg(
            F.sum("size").alias("size")
        ),
        "draw",
    )
    cutoffs = cutoff_rows.selectExpr(
        "source", f"IF(2 * wanted >= size, draw + 1 / {2**53}D, draw) AS cut"
    )
    return materialize(
        join_on(targets, cutoffs, "source", "left").fillna(0.0, ["cut"]), "mixture"
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Annotate each row (`doc_id`, `source`) with its source's `source_size` and `target`, and its number of `copies`.

    Existing columns with these names are overwritten; all others are preserved. Within a source, rows with the same
    `doc_id`, including null, get the same number of copies. Documents are never truncated. Sources missing from the
    plan get 0 copies, and empty input returns no rows.
    """
    docs_df = docs.alias("row")
    plan_df = plan.alias("plan")
    copies_expr = f"nvl(plan.epochs + int({_random_key_sql('plan.seed')} < plan.cut), 0) AS copies"
    joined = docs_df.drop("source_size", "target", "copies").join(
        plan_df, expr("row.source <=> plan.source"), "left"
    )
    return joined.selectExpr("row.*", "plan.source_size", "plan.target", copies_expr)


def resample_documents(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Resample `docs` by emitting each row, unchanged, as many times as `plan` specifies."""
    with_copies = apply_mixture(
        docs.select("doc_id", "source", struct("*").alias("whole")), plan
    )
    return with_copies.selectExpr(
        "whole", "explode(array_repeat(0, int(copies)))"
    ).select("whole.*")
