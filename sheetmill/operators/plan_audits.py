"""Data quality checks for plans: unparseable cells, mismatched totals, overbooked staff and duplicate workbooks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    exists,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.cells import (
    counts_as_hours,
    decimal,
    decimals,
    label,
    number,
    null_if_missing,
)
from sheetmill.operators import pricing
from sheetmill.operators.joins import join_on
from sheetmill.operators.partitioning import detect_key_skew, compute_num_tasks
from sheetmill.scratch import materialize

# Tolerances for comparing floating-point sums of hours.
BOOKING_TOLERANCE = 0.001
STATED_TOTAL_TOLERANCE = 0.01

# 2**14 registers give a standard error of 0.8% at 16 kB per HyperLogLog sketch.
SKETCH_BITS = 14

# Number of lines whose weekly sums one task holds in memory.
LINES_PER_TASK = 100_000


def profile_numeric_coercion(plan_lines: DataFrame, rate_lines: DataFrame) -> DataFrame:
    """Return each distinct raw hours or rate string with its frequency and numeric parsing result."""
    hours = plan_lines.selectExpr("'hours' AS source", "explode(weeks.cell) AS raw")
    rates = rate_lines.selectExpr("'rate' AS source", "rate AS raw")
    value_counts = (
        hours.union(rates).groupBy("source", "raw").agg(expr("count(*) AS cells"))
    )
    outcome = (
        when(null_if_missing("raw").isNull(), "missing")
        .when(isnull("value"), "rejected")
        .otherwise("number")
    )
    return value_counts.withColumn("value", number("raw")).select(
        "source", "raw", outcome.alias("outcome"), "value", "cells"
    )


def find_mismatched_totals(lines: DataFrame) -> DataFrame:
    """Return lines whose stated total differs from the sum of their weekly hours, with a count of unparseable cells."""
    cells = lines.selectExpr(
        "workbook_id", "row_idx", "stated_hours", "weeks.cell AS cells"
    )
    total = aggregate(
        F.filter(decimals("cells"), counts_as_hours),
        lit(0.0),
        lambda acc, hours: acc + hours,
    )
    # Explode a single-element array so that the sum is not inlined into the filter and computed twice.
    totals = cells.withColumn("stated_hours", number("stated_hours")).withColumn(
        "summed_hours", explode(array(total))
    )
    mismatches = totals.filter(
        expr("abs(stated_hours - summed_hours)") > STATED_TOTAL_TOLERANCE
    )
    rejected_cells = F.filter(
        "cells", lambda cell: null_if_missing(cell).isNotNull() & number(cell).isNull()
    )
    return mismatches.withColumn(
        "rejected_cells", size(rejected_cells).cast("bigint")
    ).drop("cells")


def _duplicate_week_positions() -> Column:
    """Return the positions whose week label already has hours earlier in the same line. Almost always empty."""

    def position_if_duplicate(entry: Column, index: Column) -> Column:
        earlier_entries = F.slice("weeks", 1, index)
        already_booked = exists(
            earlier_entries,
            lambda other: (other["week"] == entry["week"])
            & counts_as_hours(decimal(other["cell"])),
        )
        return when(already_booked, index)

    has_duplicates = expr("size(array_distinct(weeks.week)) < size(weeks)")
    return when(
        has_duplicates, array_compact(transform("weeks", position_if_duplicate))
    ).otherwise(array())


def find_overbooked_weeks(lines: DataFrame, max_hours: float = 40.0) -> DataFrame:
    """Return the weeks in which a plan books a named person for more than `max_hours`, with the number of `lines`.

    Lines are repartitioned by workbook and person before unpivoting, and the partition count scales with the input
    to bound partition size. Only skewed keys are partially aggregated across partitions and then merged by week.
    """

    def aggregate_by_week(df: DataFrame) -> DataFrame:
        return (
            pricing.unpivot_hours(df)
            .groupBy(*keys, "week")
            .agg(
                *sums_or_zero("hours"),
                expr("count_if(NOT array_contains(repeats, week_pos)) AS lines"),
            )
        )

    keys = "workbook_id", "person"
    assigned_lines = lines.select(
        "workbook_id", label("staff_name").alias("person"), "weeks"
    ).filter("person <> 'tbd'")
    line_count, is_skewed = detect_key_skew(assigned_lines, keys, LINES_PER_TASK)
    num_tasks = compute_num_tasks(lines.sparkSession, line_count, LINES_PER_TASK)
    # Flagging duplicate labels within a line makes `lines` a plain count; a distinct count would shuffle twice.
    flagged = pricing.compact_weeks(
        assigned_lines.withColumn("repeats", _duplicate_week_positions())
    )
    if is_skewed is None:
        weekly_hours = aggregate_by_week(flagged.repartition(num_tasks, *keys))
    else:
        non_skewed = flagged.filter(~is_skewed).repartition(num_tasks, *keys)
        skewed = flagged.filter(is_skewed).repartition(num_tasks)
        weekly_hours = aggregate_by_week(non_skewed).union(aggregate_by_week(skewed))
    return weekly_hours.filter(col("hours") > max_hours + BOOKING_TOLERANCE)


def _hash_rows(df: DataFrame) -> DataFrame:
    """Return each row's SHA-256, excluding `workbook_id`, as four numbers. JSON distinguishes null from any string."""
    row_json = to_json(struct(*(name for name in df.columns if name != "workbook_id")))
    digests = df.select("workbook_id", sha2(row_json, 256).alias("digest"))
    part_exprs = [
        f"CAST(conv(substr(digest, {16 * part + 1}, 15), 16, 10) AS decimal(20)) AS part_{part}"
        for part in range(4)
    ]
    return digests.selectExpr("workbook_id", *part_exprs)


def find_duplicate_workbooks(plan_lines: DataFrame, rate_lines: DataFrame) -> DataFrame:
    """For each workbook, return the lowest workbook ID with identical raw rows and the number of copies.

    A workbook's fingerprint is the sum of its row digests. A sum is order-independent and supports partial
    aggregation, so a workbook's rows never need to be collected or sorted.
    """
    digests = _hash_rows(plan_lines).union(_hash_rows(rate_lines))
    hash_cols = digests.columns[1:]
    fingerprints = materialize(
        digests.groupBy("workbook_id").agg(*sums_or_zero(*hash_cols)), "fingerprints"
    )
    groups = fingerprints.groupBy(*hash_cols).agg(
        expr("min(workbook_id) AS first_copy"), expr("count(*) AS copies")
    )
    return join_on(fingerprints, groups, hash_cols).selectExpr(
        "workbook_id", "first_copy", "copies", "first_copy <> workbook_id AS resent"
    )


def estimate_market_cardinalities(lines: DataFrame) -> DataFrame:
    """Estimate distinct counts of roles, people and workbooks on lines with hours, per market and overall."""
    metric_cols = {"roles": "role", "people": "staff_name", "workbooks": "workbook_id"}
    sketches = (
        lines.filter(pricing.has_hours())
        .groupBy("market_region")
        .agg(
            expr("count(*) AS lines"),
            *(
                hll_sketch_agg(column, SKETCH_BITS).alias(name)
                for name, column in metric_cols.items()
            ),
        )
    )
    overall = sketches.agg(
        lit("all").alias("scope"),
        *sums_or_zero("lines"),
        *(hll_union_agg(name).alias(name) for name in metric_cols),
    )
    combined = sketches.withColumn("scope", lit("market")).unionByName(
        overall, allowMissingColumns=True
    )
    return combined.select(
        "scope",
        "market_region",
        "lines",
        *(hll_sketch_estimate(name).alias(name) for name in metric_cols),
    )
