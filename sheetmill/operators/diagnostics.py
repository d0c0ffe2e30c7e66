"""Load diagnostics for senders: why files were rejected and which hours had no matching rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    when,
    zip_with,
)

from sheetmill.functions.aggregates import sums_or_zero
from sheetmill.functions.cells import as_column, counts_as_hours, decimals
from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.operators.flatten import normalize_lineage_names
from sheetmill.operators.ordering import top_n
from sheetmill.operators.validation import find_column_errors

MAX_LISTED_KEYS = 10

# Plan entries are in column-major order: by week, then by row.
_FIRST_POSITION_AGG = "min(struct(col_idx, row_idx)) AS at"


def _weekly_row_count() -> Column:
    return size(F.filter(decimals("weeks.cell"), counts_as_hours))


def unmatched_aggregates(layout: Layout = DEFAULT_LAYOUT) -> list[Column]:
    """Return aggregates over rated lines: the `unmatched_rows` count and the most frequent `unmatched_keys` as JSON.

    Both use bounded memory, so they can be collected as observed metrics during a write.
    """
    unmatched_count = when(isnull("rate_row"), _weekly_row_count())
    key_json = when(unmatched_count > 0, to_json(array(*layout.key_fields)))
    top_keys = array_compact(
        call_function("approx_top_k", key_json, lit(MAX_LISTED_KEYS + 1))["item"]
    )
    return [
        coalesce(F.sum(unmatched_count), lit(0)).alias("unmatched_rows"),
        sort_array(F.slice(top_keys, 1, MAX_LISTED_KEYS)).alias("unmatched_keys"),
    ]


def _collect_first_keys(keys: DataFrame, layout: Layout) -> DataFrame:
    """Collect each workbook's first `MAX_LISTED_KEYS` keys as `unmatched_keys`, ordered by first occurrence (`at`)."""
    sorted_keys = sort_array(
        collect_list(struct("position", struct(*layout.key_fields).alias("key")))
    ).key
    first_keys = top_n(keys, ["workbook_id"], ["at"], MAX_LISTED_KEYS)
    return first_keys.groupBy("workbook_id").agg(sorted_keys.alias("unmatched_keys"))


def summarize_unmatched_by_workbook(
    priced: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return `unmatched_rows` and the first unmatched keys per affected workbook in stored `priced` rows, flat or nested.

    Reads only the key and lineage columns, and predicate pushdown skips Parquet row groups with no unmatched rows.
    """
    key_cols = {
        field: as_column(name)
        for name, field in zip(layout.keys, layout.key_fields)
        if name in priced.columns
    }
    unmatched = (
        normalize_lineage_names(priced).withColumns(key_cols).filter("rate_row IS NULL")
    )
    key_stats = unmatched.groupBy(*layout.match_fields).agg(
        expr("count(*) AS rows"), expr(_FIRST_POSITION_AGG)
    )
    counts = key_stats.groupBy("workbook_id").agg(*sums_or_zero(unmatched_rows="rows"))
    return counts.join(_collect_first_keys(key_stats, layout), "workbook_id")


def _select_validation_errors(
    validation_results: DataFrame, layout: Layout
) -> DataFrame:
    def select_for_invalid_sheet(rate_value: Column, plan_value: Column) -> Column:
        rule = col("rule")
        return when(rule == "rate_columns", rate_value).when(
            rule.isin("no_weeks", "plan_columns"), plan_value
        )

    names_by_sheet = {sheet: col(f"{sheet}_names") for sheet in ("rate", "plan")}
    missing = (
        find_column_errors(sheet, names, layout)["missing"]
        for sheet, names in names_by_sheet.items()
    )
    return validation_results.select(
        "workbook_id",
        "rule",
        "detail",
        expr("IF(size(sheet_names) > 0, sheet_names, NULL) AS available_sheets"),
        select_for_invalid_sheet(*missing).alias("missing_columns"),
        select_for_invalid_sheet(*names_by_sheet.values()).alias("available_columns"),
    )


def build_file_diagnostics(
    validation_results: DataFrame,
    rated_lines: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build one diagnostics row per file in `validation_results`, using the `rated_lines` of the loaded files.

    Rejected files report the failed `rule`, its `detail`, the available sheets, and the available and missing columns.
    Loaded files report `rows_loaded`, the `unmatched_rows` among them, and the first `unmatched_keys` in week order.
    """
    planned_col_indices = zip_with(
        decimals("weeks.cell"),
        "weeks.col_idx",
        lambda hours, idx: when(counts_as_hours(hours), idx),
    )
    lines = rated_lines.withColumns(
        {"rows": _weekly_row_count(), "col_idx": array_min(planned_col_indices)}
    )
    counts = lines.groupBy("workbook_id").agg(
        *sums_or_zero(rows_loaded="rows", unmatched_rows="nvl2(rate_row, 0, rows)")
    )
    unmatched = lines.filter("rate_row IS NULL AND rows > 0").groupBy(
        *layout.match_fields
    )
    joined = counts.join(
        _collect_first_keys(unmatched.agg(expr(_FIRST_POSITION_AGG)), layout),
        "workbook_id",
        "left",
    )
    load_stats = joined.withColumn(
        "unmatched_keys", expr("nvl(unmatched_keys, array())")
    )
    return _select_validation_errors(validation_results, layout).join(
        load_stats, "workbook_id", "left"
    )
