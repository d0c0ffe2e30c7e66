"""Revision history of a project's workbooks: the latest revision and the changes between consecutive revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, lit, when

from sheetmill.layout import KEYS, WORKBOOK_KEYS
from sheetmill.operators import billing, pricing
from sheetmill.operators.joins import join_on
from sheetmill.operators.ordering import (
    find_consecutive_runs,
    last_by,
    add_running_total,
)
from sheetmill.scratch import materialize

# Revisions are ordered by event time (the author's save time), not arrival time. Null timestamps sort first.
REVISION_ORDER = ("saved_at", "workbook_id")

# Tolerance for comparing floating-point sums of hours.
CHANGE_TOLERANCE = 0.001


def latest_revisions(plan_books: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return each project's latest workbook with its client and title, plus `extra_aggs` over all its revisions."""
    metadata = pricing.extract_workbook_metadata(plan_books).select(
        "project_id", "workbook_id", "saved_at", *pricing.METADATA_COLUMNS
    )
    return last_by(metadata, ["project_id"], REVISION_ORDER, **extra_aggs)


def number_revisions(plan_books: DataFrame) -> DataFrame:
    """Assign each workbook a one-based `revision` number within its project, and the project's total `revisions`."""
    numbered = add_running_total(
        plan_books.select("project_id", *REVISION_ORDER),
        ["project_id"],
        REVISION_ORDER,
        lit(1),
    )
    return numbered.withColumnsRenamed({"running": "revision", "total": "revisions"})


def diff_revision_hours(plan_books: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the keys and weeks whose planned hours were added, removed or changed by each revision.

    Every line is emitted twice, as the new side of its own revision and as the old side of the next. A single
    aggregation then compares the two sides, whereas a self-join would shuffle the weeks twice more.
    """
    numbered = number_revisions(plan_books)
    previous = numbered.selectExpr(
        "project_id", "revision + 1 AS revision", "workbook_id AS previous_id"
    )
    revision_pairs = join_on(
        numbered, previous, ["project_id", "revision"]
    ).withColumnRenamed("workbook_id", "revised_id")
    pair_keys = ["project_id", "revised_id", "previous_id"]
    sides = revision_pairs.selectExpr(
        *pair_keys,
        "stack(2, revised_id, true, previous_id, false) AS (workbook_id, is_new)",
    )
    tagged_lines = join_on(
        lines.select(*WORKBOOK_KEYS, "weeks"),
        materialize(sides, "revision-sides"),
        "workbook_id",
    )
    comparison = (
        pricing.unpivot_hours(tagged_lines)
        .groupBy(*pair_keys, *KEYS, "week")
        .agg(
            expr("sum(IF(is_new, NULL, hours)) AS old_hours"),
            expr("sum(IF(is_new, hours, NULL)) AS new_hours"),
        )
    )
    change_type = (
        when(isnull("old_hours"), "added")
        .when(isnull("new_hours"), "removed")
        .when(expr("abs(new_hours - old_hours)") > CHANGE_TOLERANCE, "changed")
    )
    return (
        comparison.withColumn("change", change_type)
        .filter("change IS NOT NULL")
        .selectExpr(
            "project_id",
            "revised_id AS workbook_id",
            "previous_id",
            *KEYS,
            "week",
            "change",
            "old_hours",
            "new_hours",
        )
    )


def build_rate_history(plan_books: DataFrame, rate_card: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per project, key and level: one row per run of consecutive revisions at one rate.

    A run is valid from its first revision's `saved_at` to that of the revision after its last. A revision
    without the rate ends the run, and a new run starts if the rate reappears.
    """
    rate_keys = (*KEYS, "level")
    numbered = materialize(number_revisions(plan_books), "revisions")
    rates = billing.aggregate_rate_card(rate_card, ("workbook_id", *rate_keys)).filter(
        "first_rate IS NOT NULL"
    )
    rates_by_revision = join_on(
        rates.selectExpr("workbook_id", *rate_keys, "first_rate AS rate"),
        numbered,
        "workbook_id",
    )
    runs = find_consecutive_runs(
        rates_by_revision, ["project_id", *rate_keys, "rate"], "revision"
    )
    starts = numbered.selectExpr(
        "project_id", "revision AS first", "saved_at AS valid_from", "revisions"
    )
    ends = numbered.selectExpr(
        "project_id", "revision - 1 AS last", "saved_at AS valid_to"
    )
    intervals = join_on(
        join_on(runs, starts, ["project_id", "first"]),
        ends,
        ["project_id", "last"],
        "left",
    )
    return intervals.selectExpr(
        "project_id",
        *rate_keys,
        "int(first) AS first_revision",
        "int(last) AS last_revision",
        "rate",
        "valid_from",
        "valid_to",
        "last = revisions AS is_current",
    )
