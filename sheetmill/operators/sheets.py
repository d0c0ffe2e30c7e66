"""Parse raw sheet rows into rate cards and plan lines, allowing column order to vary between workbooks.

A workbook's *outline* is a single row describing its schema and metadata: the normalized column names of its
two sheets, and its client and project. Data rows are joined to the outline and their cells are looked up by
position, so no step needs to collect a workbook's rows into one partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    broadcast,
    col,
    concat,
    expr,
    first,
    get,
    lit,
    reverse,
    size,
    struct,
    transform,
    when,
)

from sheetmill.functions.cells import present_cells, strip_or_default
from sheetmill.functions.headers import (
    UNNAMED_PREFIX,
    normalize_headers,
    is_week,
    zip_with_index,
    used_width,
)
from sheetmill.layout import DEFAULT_LAYOUT, Layout, field_name
from sheetmill.operators.joins import join_on
from sheetmill.operators.partitioning import fits_broadcast
from sheetmill.operators.pricing import METADATA_COLUMNS, is_card_row

_SHEET_ROW_COLUMNS = (
    "workbook_id",
    "sheet_idx",
    "sheet_name",
    "row_idx",
    "cells",
    "kinds",
)


@cache
def sheet_tag(layout: Layout) -> Column:
    """Return `rate` or `plan` for the two sheets used in pricing, and null otherwise. Names must match exactly."""
    name = col("sheet_name")
    return when(name == layout.rate_sheet, "rate").when(
        name == layout.plan_sheet, "plan"
    )


@cache
def header_row(layout: Layout) -> Column:
    """Return a sheet's header row number, or 0 for sheets without a header."""
    name = col("sheet_name")
    return (
        when(name == layout.rate_sheet, layout.rate_header_row)
        .when(name == layout.plan_sheet, layout.plan_header_row)
        .otherwise(0)
    )


def filter_by_sheet_names(sheet_rows: DataFrame, *sheet_names: str) -> DataFrame:
    """Return the rows that belong to the given sheets."""
    return sheet_rows.filter(col("sheet_name").isin(*sheet_names))


def get_data_rows(
    sheet_rows: DataFrame, sheet_name: str, header_row_idx: int, layout: Layout
) -> DataFrame:
    """Return the rows below a sheet's header, with missing values in `cells` replaced by null."""
    data_rows = filter_by_sheet_names(sheet_rows, sheet_name).filter(
        col("row_idx") > header_row_idx
    )
    return data_rows.select(
        "workbook_id", "row_idx", present_cells(layout.missing_markers).alias("cells")
    )


@cache
def _standard_names(sheet: str, layout: Layout) -> Column:
    cells, kinds, width = (
        col(f"{sheet}_{field}") for field in ("header.cells", "header.kinds", "width")
    )
    aliases = layout.rate_aliases if sheet == "rate" else layout.plan_aliases
    return normalize_headers(cells, kinds, width, aliases).alias(f"{sheet}_names")


def build_outlines(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Build one row per workbook with its `sheet_names` in tab order, column names, raw headers, client and project.

    `rate_names` and `plan_names` extend to the sheet's last non-empty column, and are null if the workbook
    lacks that sheet. `rate_header` and `plan_header` are the raw header rows. File-level columns added by
    the scan, such as `path` and `error`, are passed through.
    """
    passthrough_cols = [
        name for name in sheet_rows.columns if name not in _SHEET_ROW_COLUMNS
    ]
    column_b = get(present_cells(layout.missing_markers), 1)
    # Reduce data rows to their width to minimize the input to the aggregation.
    row_summaries = sheet_rows.withColumn("sheet", sheet_tag(layout)).select(
        "workbook_id",
        *passthrough_cols,
        "sheet",
        "row_idx",
        expr("IF(sheet_idx IS NULL, NULL, struct(sheet_idx, sheet_name)) AS tab"),
        when(expr("sheet IS NOT NULL"), used_width("cells")).alias("width"),
        when(col("row_idx") == header_row(layout), struct("cells", "kinds")).alias(
            "header"
        ),
        when(expr("sheet = 'plan' AND row_idx <= 2"), column_b).alias("column_b"),
    )
    sheet_aggs = [
        expr(f"max(IF(sheet = '{sheet}', {field}, NULL)) AS {sheet}_{field}")
        for sheet in ("rate", "plan")
        for field in ("width", "header")
    ]
    workbooks = row_summaries.groupBy("workbook_id").agg(
        *sheet_aggs,
        expr("array_compact(sort_array(collect_set(tab)).sheet_name) AS sheet_names"),
        expr("max(IF(row_idx = 1, column_b, NULL)) AS client"),
        expr("max(IF(row_idx = 2, column_b, NULL)) AS project"),
        *(first(name).alias(name) for name in passthrough_cols),
    )
    return workbooks.select(
        "workbook_id",
        *passthrough_cols,
        "sheet_names",
        _standard_names("rate", layout),
        _standard_names("plan", layout),
        expr("rate_header.cells AS rate_header"),
        expr("plan_header.cells AS plan_header"),
        strip_or_default("client", layout.unknown_client).alias("client_name"),
        strip_or_default("project", layout.unknown_project).alias("project_title"),
    )


def build_plan_outlines(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Build the outline of each workbook that has a plan sheet, using only that sheet."""
    return build_outlines(filter_by_sheet_names(sheet_rows, layout.plan_sheet), layout)


def get_sheet_headers(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per rate or plan `sheet`, with its raw `header` row and its column `names`."""
    outlines = build_outlines(
        filter_by_sheet_names(sheet_rows, layout.rate_sheet, layout.plan_sheet), layout
    )
    unpivot_expr = "stack(2, 'rate', rate_header, rate_names, 'plan', plan_header, plan_names) AS (sheet, header, names)"
    return outlines.selectExpr("workbook_id", unpivot_expr).filter("names IS NOT NULL")


def get_header_columns(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per column of each rate and plan sheet, with its `raw` header and normalized `name`."""
    columns = get_sheet_headers(sheet_rows, layout).selectExpr(
        "*", "posexplode(names) AS (col_idx, name)"
    )
    return columns.selectExpr(
        "workbook_id",
        "sheet",
        "col_idx",
        "nullif(get(header, col_idx), '') AS raw",
        "name",
    )


def split_periods(outlines: DataFrame) -> DataFrame:
    """Split each outline's plan columns into `weeks` and non-week `dimensions`, both in sheet order."""
    return outlines.withColumns(
        {
            "weeks": F.filter("plan_names", is_week),
            "dimensions": F.filter("plan_names", lambda name: ~is_week(name)),
        }
    ).withColumn("week_count", size("weeks"))


def _header_positions(names_col: str, headers: Iterable[str]) -> list[Column]:
    """Return the zero-based position of each header in `names_col`, aliased to the header's field name."""
    return [
        (array_position(names_col, name) - 1).cast("int").alias(field_name(name))
        for name in headers
    ]


def _cell_select_exprs(fields: Iterable[str]) -> list[str]:
    return [f"get(cells, `{name}`) AS `{name}`" for name in fields]


def rate_rows(
    sheet_rows: DataFrame, outlines: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Extract the rate card columns from every rate sheet row of the workbooks in `outlines`, including empty rows."""
    data_rows = get_data_rows(
        sheet_rows, layout.rate_sheet, layout.rate_header_row, layout
    )
    positions = outlines.select(
        "workbook_id", *_header_positions("rate_names", layout.rate_columns)
    )
    rows_with_positions = join_on(data_rows, positions, "workbook_id")
    return rows_with_positions.selectExpr(
        "workbook_id", "row_idx AS rate_row", *_cell_select_exprs(layout.card_fields)
    )


def parse_rate_cards(
    sheet_rows: DataFrame, outlines: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Parse the rate cards of the workbooks in `outlines`. Rows with only a note outside the card count as empty."""
    return rate_rows(sheet_rows, outlines, layout).filter(is_card_row(layout))


def parse_plan_lines(
    sheet_rows: DataFrame,
    outlines: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    passthrough_cols: Sequence[str] = (),
    sparse: bool = False,
) -> DataFrame:
    """Parse the plan lines of the workbooks in `outlines`, with their client, project and `passthrough_cols`.

    Each entry of `weeks` also has the `col_idx` of its cell. `attrs` holds the name and value of every other
    column in sheet order, because a DataFrame's schema cannot vary by workbook.

    If `sparse` is set, unnamed columns come last and are included only where the line has a value. A stray cell at the
    edge of a sheet then affects only its own line, instead of widening every line to sixteen thousand columns.
    """
    data_rows = get_data_rows(
        sheet_rows, layout.plan_sheet, layout.plan_header_row, layout
    )
    columns = zip_with_index("plan_names")
    reserved_names = [*layout.keys, *METADATA_COLUMNS]

    def has_header(column: Column) -> Column:
        return (
            column["name"]
            != concat(lit(UNNAMED_PREFIX), column["col_idx"].cast("string"))
            if sparse
            else lit(True)
        )

    def is_attribute(column: Column) -> Column:
        return (
            has_header(column)
            & ~is_week(column["name"])
            & ~column["name"].isin(reserved_names)
        )

    # The mask is copied to every line, so truncate it after the last header and use null if all columns have a header.
    header_mask = transform(columns, has_header)
    truncated_mask = F.slice(
        header_mask,
        1,
        (size("plan_names") + 1 - array_position(reverse(header_mask), True)).cast(
            "int"
        ),
    )
    positions = outlines.select(
        "workbook_id",
        *METADATA_COLUMNS,
        *passthrough_cols,
        *_header_positions("plan_names", layout.keys),
        F.filter(columns, lambda column: is_week(column["name"])).alias("week_columns"),
        F.filter(columns, is_attribute).alias("others"),
        when(array_contains(header_mask, False), truncated_mask).alias("headed"),
    )
    named_attrs = (
        "transform(others, c -> struct(c.name AS name, get(cells, c.col_idx) AS value))"
    )
    unnamed_attr = f"IF(cell IS NULL OR get(headed, at), NULL, struct('{UNNAMED_PREFIX}' || string(at) AS name, cell AS value))"
    return join_on(
        data_rows,
        broadcast(positions) if fits_broadcast(outlines) else positions,
        "workbook_id",
    ).selectExpr(
        "workbook_id",
        "row_idx",
        *_cell_select_exprs(layout.key_fields),
        *METADATA_COLUMNS,
        *passthrough_cols,
        f"concat({named_attrs}, nvl2(headed, array_compact(transform(cells, (cell, at) -> {unnamed_attr})), array())) AS attrs",
        "transform(week_columns, c -> struct(c.col_idx, c.name AS week, get(cells, c.col_idx) AS cell)) AS weeks",
    )
