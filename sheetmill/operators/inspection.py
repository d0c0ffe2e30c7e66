"""Diagnostic views of raw sheets, for debugging workbooks that fail to load or load incompletely."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    explode,
    expr,
    size,
    transform,
    when,
)

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.cells import folded, number, present_cells
from sheetmill.functions.headers import resolve_alias, texts, used_width
from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.operators import sheets, validation
from sheetmill.operators.joins import join_on
from sheetmill.operators.partitioning import spread

PREVIEW_ROWS = 35

# Patterns for headers that look like weeks but are not recognized by pricing, keyed by the reported reason.
WEEK_LIKE_PATTERNS = {
    "date": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "dotted": r"\A[0-9]+\.[0-9]+\z",
    "worded": r"\A(week|wk) ?[0-9]+\z",
}

_SHEET_KEY = ("workbook_id", "sheet_idx", "sheet_name")


def _sheet_count() -> Column:
    """Count the sheets in each workbook. Assumes one row per sheet."""
    return (
        count("sheet_idx")
        .over(Window.partitionBy("workbook_id"))
        .cast("int")
        .alias("sheet_count")
    )


def list_sheets(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per sheet, with its `tag` and the index of its last non-empty row."""
    last_row = expr(
        "coalesce(max(IF(exists(cells, cell -> cell <> ''), row_idx, NULL)), 0) AS last_row"
    )
    sheet_stats = sheet_rows.groupBy(*_SHEET_KEY).agg(last_row)
    return sheet_stats.select(
        *_SHEET_KEY, sheets.sheet_tag(layout).alias("tag"), _sheet_count(), "last_row"
    )


def preview_sheets(
    sheet_rows: DataFrame, num_rows: int = PREVIEW_ROWS, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return each sheet's first `num_rows` rows, assuming no header. Drops empty rows and trailing empty cells."""
    top_rows = sheet_rows.filter(col("row_idx").between(1, num_rows))
    # Exploding a single-element array creates a separate column, so the filter does not re-evaluate the expression.
    cleaned = top_rows.select(
        *_SHEET_KEY,
        "row_idx",
        explode(array(present_cells(layout.missing_markers))).alias("cells"),
    )
    non_empty = cleaned.filter("exists(cells, cell -> cell IS NOT NULL)")
    return non_empty.withColumn("cells", F.slice("cells", 1, used_width("cells")))


def get_preview_sizes(top_rows: DataFrame) -> DataFrame:
    """Return the dimensions of each sheet's preview. An unreadable file produces a single row of nulls."""
    sizes = top_rows.groupBy(*_SHEET_KEY).agg(
        expr("int(coalesce(max(row_idx), 0)) AS preview_rows"),
        expr("max(size(cells)) AS preview_cols"),
        expr("sum(size(array_compact(cells))) AS preview_cells"),
    )
    metrics = [
        expr(f"IF(sheet_idx IS NULL, NULL, {name}) AS {name}")
        for name in sizes.columns[len(_SHEET_KEY) :]
    ]
    return sizes.select(*_SHEET_KEY, _sheet_count(), *metrics)


def _get_all_data_rows(sheet_rows: DataFrame, layout: Layout) -> DataFrame:
    """Return the data rows of all sheets with their `sheet` tag, replacing missing values in `cells` with null."""
    rows = sheet_rows.filter(col("row_idx") > sheets.header_row(layout))
    return rows.withColumns(
        {
            "sheet": sheets.sheet_tag(layout),
            "cells": present_cells(layout.missing_markers),
        }
    )


def _explode_cells(rows: DataFrame) -> DataFrame:
    """Explode `cells` into one row per non-null cell, adding its `col_idx`, `value` and `kind`."""
    cells = rows.selectExpr("*", "posexplode_outer(cells) AS (col_idx, value)").filter(
        "value IS NOT NULL"
    )
    return cells.withColumn("kind", expr("get(kinds, col_idx)"))


def get_data_cells(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return one row per `value` below a sheet's header. `sheet` is null for sheets without a header."""
    rows = _get_all_data_rows(spread(sheet_rows, "workbook_id", "row_idx"), layout)
    return _explode_cells(rows).select(
        "workbook_id", "sheet_idx", "sheet", "row_idx", "col_idx", "value", "kind"
    )


def get_named_cells(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return every value below the header of a rate or plan sheet, with its column `name`."""
    rows = _get_all_data_rows(
        sheets.filter_by_sheet_names(sheet_rows, layout.rate_sheet, layout.plan_sheet),
        layout,
    )
    with_headers = join_on(
        rows,
        sheets.get_sheet_headers(sheet_rows, layout),
        ["workbook_id", "sheet"],
        "left",
    )
    return _explode_cells(with_headers).selectExpr(
        "workbook_id",
        "sheet",
        "row_idx",
        "col_idx",
        "names[col_idx] AS name",
        "value",
        "kind",
    )


def profile_columns(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Profile each non-empty column: its name, non-null count, distinct count and cell types."""
    column_key = ["workbook_id", "sheet_idx", "sheet", "col_idx"]
    value_counts = (
        get_data_cells(sheet_rows, layout).groupBy(*column_key, "value", "kind").count()
    )
    profile = value_counts.groupBy(*column_key).agg(
        expr("sum(count) AS filled"),
        expr("count(DISTINCT value) AS distinct_values"),
        expr("sort_array(collect_set(kind)) AS kinds"),
    )
    with_headers = join_on(
        profile,
        sheets.get_header_columns(sheet_rows, layout),
        ["workbook_id", "sheet", "col_idx"],
        "left",
    )
    inferred_type = "IF(size(kinds) = 1, kinds[0], 'mixed') AS inferred"
    return with_headers.selectExpr(
        "workbook_id",
        "sheet_idx",
        "col_idx",
        "name",
        "filled",
        "distinct_values",
        "kinds",
        inferred_type,
    )


def locate_headers(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Find the first row with all key headers in each rate and plan sheet, and its offset from the expected row."""
    rows = sheets.filter_by_sheet_names(
        sheet_rows, layout.rate_sheet, layout.plan_sheet
    ).withColumns(
        {
            "sheet": sheets.sheet_tag(layout),
            "expected_row": sheets.header_row(layout).cast("bigint"),
        }
    )
    normalized = transform("cells", folded)
    names = when(
        col("sheet") == "rate",
        transform(normalized, lambda name: resolve_alias(name, layout.rate_aliases)),
    )
    names = names.otherwise(
        transform(normalized, lambda name: resolve_alias(name, layout.plan_aliases))
    )
    is_header = size(array_except(texts(layout.keys), names)) == 0
    header_rows = rows.groupBy("workbook_id", "sheet", "expected_row").agg(
        F.min(when(is_header, col("row_idx"))).alias("found_row")
    )
    return header_rows.withColumn("shift", expr("found_row - expected_row"))


def summarize_plan_templates(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per distinct list of non-week plan columns, with total and valid workbook counts."""
    plans = sheets.split_periods(
        validation.verdicts(sheet_rows, layout).filter("plan_names IS NOT NULL")
    )
    return plans.groupBy(col("dimensions").alias("layout")).agg(
        expr("count(*) AS workbooks"),
        expr("count_if(rule IS NULL) AS valid_workbooks"),
        expr("min(week_count) AS min_weeks"),
        expr("max(week_count) AS max_weeks"),
        expr("min(workbook_id) AS example_id"),
    )


def find_week_like_columns(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Find plan columns with an unrecognized week-like header and sum their unpriced hours."""
    name = col("name")
    reason = coalesce(
        *(
            when(name.rlike(pattern), label)
            for label, pattern in WEEK_LIKE_PATTERNS.items()
        )
    )
    columns = sheets.build_plan_outlines(sheet_rows, layout).selectExpr(
        "workbook_id", "posexplode_outer(plan_names) AS (col_idx, name)"
    )
    week_like_columns = columns.withColumn("reason", reason).filter(
        "reason IS NOT NULL"
    )
    # Pre-aggregating every column shuffles far less data than joining each row to its header.
    cell_hours = get_data_cells(
        sheets.filter_by_sheet_names(sheet_rows, layout.plan_sheet), layout
    ).withColumn("hours", number("value"))
    column_totals = cell_hours.groupBy("workbook_id", "col_idx").agg(
        expr("count_if(hours <> 0) AS cells"), *sums_or_zero("hours")
    )
    return week_like_columns.join(
        column_totals, ["workbook_id", "col_idx"], "left"
    ).fillna(0, ["cells", "hours"])
