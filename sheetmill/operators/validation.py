"""Structural validation of workbooks. Errors are returned as rows, not raised, so one bad file cannot fail the batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    expr,
    format_string,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from sheetmill.functions.cells import DECIMAL_PATTERN, counts_as_hours
from sheetmill.functions.headers import (
    is_week,
    zip_with_index,
    find_duplicate_names,
    texts,
)
from sheetmill.layout import DEFAULT_LAYOUT, RESERVED_HEADERS, Layout
from sheetmill.operators.sheets import (
    build_outlines,
    build_plan_outlines,
    filter_by_sheet_names,
    get_sheet_headers,
)


@dataclass(frozen=True)
class ValidationRule:
    """A check on a workbook outline, with its failure condition (`broken`) and message for the sender (`detail`)."""

    name: str
    broken: Column
    detail: Column


def find_column_errors(
    sheet_type: str, names: Column, layout: Layout
) -> dict[str, Column]:
    """Return arrays of the `missing`, `repeated` and `reserved` column names for a sheet's header `names`.

    Rate sheets retain only the card columns, so only those must be unique. Plan sheets retain every column.
    """
    if sheet_type == "rate":
        required = texts(layout.rate_columns)
        duplicates = array_intersect(find_duplicate_names(names), required)
        reserved = texts([])
    else:
        required = texts(layout.keys)
        duplicates = find_duplicate_names(names)
        reserved = array_intersect(texts(RESERVED_HEADERS), names)
    return {
        "missing": array_except(required, names),
        "repeated": duplicates,
        "reserved": reserved,
    }


def _build_column_rule(sheet_type: str, layout: Layout) -> ValidationRule:
    names = col(f"{sheet_type}_names")
    errors = find_column_errors(sheet_type, names, layout)
    messages = [
        when(size(columns) > 0, format_string(f"{kind} columns: %s", to_json(columns)))
        for kind, columns in {**errors, "available": names}.items()
    ]
    return ValidationRule(
        f"{sheet_type}_columns",
        size(concat(*errors.values())) > 0,
        concat_ws("; ", *messages),
    )


def _build_sheet_rule(sheet_type: str, sheet_name: str) -> ValidationRule:
    detail = concat(
        lit(f"No sheet is named exactly '{sheet_name}'; available sheets: "),
        to_json("sheet_names"),
    )
    return ValidationRule(
        f"{sheet_type}_sheet_missing", isnull(f"{sheet_type}_names"), detail
    )


def rate_rules(layout: Layout) -> list[ValidationRule]:
    """Return the rules a rate sheet must pass before its rate card can be parsed."""
    return [_build_column_rule("rate", layout)]


def plan_rules(layout: Layout) -> list[ValidationRule]:
    """Return the rules a plan sheet must pass before unpivoting. The last rule requires `with_hour_columns`."""
    header_row = layout.plan_header_row
    has_hours = exists(
        zip_with_index("plan_names"),
        lambda column: is_week(column["name"])
        & array_contains("hour_columns", column["col_idx"]),
    )
    return [
        ValidationRule(
            "no_weeks",
            ~exists("plan_names", is_week),
            lit(f"No header in row {header_row} is a week number"),
        ),
        _build_column_rule("plan", layout),
        ValidationRule(
            "no_hours",
            ~has_hours,
            lit(
                f"Every week cell below row {header_row} is empty, zero or not a number"
            ),
        ),
    ]


def workbook_rules(layout: Layout) -> list[ValidationRule]:
    """Return all rules a workbook must pass before pricing, in the order violations are reported."""
    collision_detail = lit(
        "The plan has a column named 'rate', which would hide the rate from the card"
    )
    return [
        _build_sheet_rule("rate", layout.rate_sheet),
        _build_sheet_rule("plan", layout.plan_sheet),
        *rate_rules(layout),
        *plan_rules(layout),
        ValidationRule(
            "rate_collision", array_contains("plan_names", "rate"), collision_detail
        ),
    ]


def with_hour_columns(
    outlines: DataFrame, sheet_rows: DataFrame, layout: Layout
) -> DataFrame:
    """Add `hour_columns` to each outline: the indexes of plan columns with a non-zero number below the header.

    This does not depend on the header values, so data rows are reduced map-side to a few indexes per
    workbook and are never shuffled.
    """
    data_rows = filter_by_sheet_names(sheet_rows, layout.plan_sheet).filter(
        col("row_idx") > layout.plan_header_row
    )
    cell = col("cell")
    hour_cells = data_rows.selectExpr(
        "workbook_id", "kinds", "posexplode(cells) AS (col_idx, cell)"
    ).filter(
        cell.rlike(DECIMAL_PATTERN)
        & counts_as_hours(cell.try_cast("double"))
        & expr("NOT get(kinds, col_idx) <=> 'error'")
    )
    column_indexes = hour_cells.select("workbook_id", "col_idx").distinct()
    hour_columns = column_indexes.groupBy("workbook_id").agg(
        collect_list("col_idx").alias("hour_columns")
    )
    return outlines.join(hour_columns, "workbook_id", "left").withColumn(
        "hour_columns", expr("nvl(hour_columns, array())")
    )


@cache
def _first_violation(
    rules: Callable[[Layout], list[ValidationRule]], layout: Layout
) -> Column:
    violations = (
        when(
            rule.broken,
            struct(lit(rule.name).alias("rule"), rule.detail.alias("detail")),
        )
        for rule in rules(layout)
    )
    return coalesce(*violations)


def apply_rules(
    outlines: DataFrame, rules: Callable[[Layout], list[ValidationRule]], layout: Layout
) -> DataFrame:
    """Add the first violated `rule` and its `detail` to each outline. Both are null for a valid workbook.

    For an unreadable file, the scan's `error` is reported as the rule.
    """
    violations = [_first_violation(rules, layout)]
    if "error" in outlines.columns:
        violations.insert(
            0,
            expr(
                "IF(error IS NULL, NULL, struct(error AS rule, error_detail AS detail))"
            ),
        )
    validated = outlines.withColumn("_fault", coalesce(*violations))
    return validated.select("*", "_fault.*").drop("_fault", "error", "error_detail")


def verdicts(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Return each workbook's outline with its first violated `rule` and `detail`, if any."""
    outlines = with_hour_columns(build_outlines(sheet_rows, layout), sheet_rows, layout)
    return apply_rules(outlines, workbook_rules, layout).drop(
        "rate_header", "plan_header", "hour_columns"
    )


def sheet_checks(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Report each workbook's `missing` required sheets and its `available` sheets in tab order."""
    sheets = sheet_rows.select("workbook_id", "sheet_idx", "sheet_name").distinct()
    available = sheets.groupBy("workbook_id").agg(
        expr(
            "array_compact(sort_array(collect_list(struct(sheet_idx, sheet_name))).sheet_name) AS available"
        )
    )
    results = available.withColumn(
        "missing",
        array_except(texts([layout.rate_sheet, layout.plan_sheet]), "available"),
    )
    return results.selectExpr(
        "workbook_id", "size(missing) = 0 AS passed", "missing", "available"
    )


def column_checks(sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Report the missing, duplicate, reserved and available column names of each rate and plan sheet."""
    names = col("names")
    is_rate = col("sheet") == "rate"
    rate_errors = find_column_errors("rate", names, layout)
    plan_errors = find_column_errors("plan", names, layout)
    plan_errors["reserved"] = array_intersect(
        texts(sorted([*RESERVED_HEADERS, "rate"])), names
    )
    results = get_sheet_headers(sheet_rows, layout).withColumns(
        {
            kind: when(is_rate, rate_errors[kind]).otherwise(plan_errors[kind])
            for kind in rate_errors
        }
    )
    passed_expr = "size(concat(missing, repeated, reserved)) = 0 AS passed"
    return results.selectExpr(
        "workbook_id",
        "sheet",
        passed_expr,
        "missing",
        "repeated",
        "reserved",
        "names AS available",
    )


def check_plan_hours(
    sheet_rows: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Check that each plan sheet has hours, and list the weeks without any in `empty_weeks`."""
    outlines = with_hour_columns(
        build_plan_outlines(sheet_rows, layout), sheet_rows, layout
    )
    weeks = outlines.withColumn(
        "weeks",
        F.filter(zip_with_index("plan_names"), lambda column: is_week(column["name"])),
    )
    return weeks.selectExpr(
        "workbook_id",
        "arrays_overlap(weeks.col_idx, hour_columns) AS passed",
        "filter(weeks, week -> NOT array_contains(hour_columns, week.col_idx)).name AS empty_weeks",
    )
