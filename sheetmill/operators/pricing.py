"""Join plan lines to rate cards to produce one priced row per line, week and matching rate card row.

A *line* is an allocation row of a plan. Its `weeks` array holds one *entry* per week column: a struct of the
`week` label and the raw `cell`. Lines are joined to the rate card before they are unpivoted, so each line is
shuffled once rather than once per week, with its weeks in a *compact* encoding.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    exists,
    expr,
    lit,
    posexplode_outer,
    split,
    when,
)
from pyspark.sql.types import StructType

from sheetmill.functions.cells import (
    DECIMAL_PATTERN,
    counts_as_hours,
    decimal,
    decimals,
    number,
    null_if_missing,
    strip_or_default,
)
from sheetmill.layout import DEFAULT_LAYOUT, Layout, field_name
from sheetmill.operators.columns import (
    nullify_missing_values,
    require_columns,
    suffix_shared_columns,
)
from sheetmill.operators.joins import fan_out_join, is_hot_key, join_on, key_counts
from sheetmill.operators.partitioning import fits_broadcast
from sheetmill.scratch import materialize

METADATA_COLUMNS = ("client_name", "project_title")

# Suffixes for columns shared by the plan and the rate card. Rate card columns always keep their names.
PLAN_SUFFIX_ONLY = ("_x", "")

# Delimiter for the labels and cells of compact weeks. It never appears in a number.
SEPARATOR = ";"
_ENTRIES = "array<struct<week:string,cell:string>>"


def priced_columns(position_col: str, layout: Layout = DEFAULT_LAYOUT) -> list[str]:
    """Return the columns common to all priced rows. `position_col` holds the week's position within its line."""
    card_cols = [field_name(name) for name in layout.card_values]
    lineage_cols = ["workbook_id", "row_idx", position_col, "rate_row"]
    return [
        *lineage_cols,
        *layout.key_fields,
        "week",
        "hours",
        *METADATA_COLUMNS,
        *card_cols,
        "total_fees",
    ]


def clean_lines(plan_lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Replace missing-value markers in raw plan lines with null. Raises `ColumnError` if a key column is absent."""
    require_columns(plan_lines, [*layout.key_fields, "weeks"], "plan")
    return nullify_missing_values(
        plan_lines, layout.missing_markers, keep=["workbook_id"]
    )


def clean_rates(rate_lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Replace missing-value markers in raw rate rows with null. Raises `ColumnError` if a card column is absent."""
    require_columns(rate_lines, layout.card_fields, "rate card")
    return nullify_missing_values(
        rate_lines, layout.missing_markers, keep=["workbook_id"]
    )


def is_card_row(layout: Layout = DEFAULT_LAYOUT) -> Column:
    """Return whether a cleaned rate row is non-empty. An empty row would match every line with null keys."""
    return coalesce(
        *(col(name).cast("string") for name in layout.card_fields)
    ).isNotNull()


def card_rows(rate_lines: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Build the rate card by cleaning raw rate rows and dropping empty ones. Duplicate keys are kept."""
    return clean_rates(rate_lines, layout).filter(is_card_row(layout))


def extract_workbook_metadata(
    plan_books: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Replace each workbook's raw client and title cells with `client_name` and `project_title`."""
    metadata_exprs = {
        "client_name": strip_or_default(
            null_if_missing("client_cell", layout.missing_markers),
            layout.unknown_client,
        ),
        "project_title": strip_or_default(
            null_if_missing("title_cell", layout.missing_markers),
            layout.unknown_project,
        ),
    }
    return plan_books.withColumns(metadata_exprs).drop("client_cell", "title_cell")


def attach_metadata(
    df: DataFrame, metadata: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Join each workbook's client and project to its rows, replacing existing columns with the same names."""
    enriched = join_on(
        df.drop(*METADATA_COLUMNS),
        metadata.select("workbook_id", *METADATA_COLUMNS),
        "workbook_id",
        "left",
    )
    return fill_default_metadata(enriched, layout)


def fill_default_metadata(df: DataFrame, layout: Layout = DEFAULT_LAYOUT) -> DataFrame:
    """Fill in the default client and project for rows with no matching workbook metadata."""
    return df.withColumns(
        {
            "client_name": coalesce("client_name", lit(layout.unknown_client)),
            "project_title": coalesce("project_title", lit(layout.unknown_project)),
        }
    )


def has_hours() -> Column:
    """Return whether a line has planned hours in any week. Short-circuits on the first match."""
    return coalesce(
        exists("weeks.cell", lambda cell: counts_as_hours(decimal(cell))), lit(False)
    )


def sum_hours(lines: DataFrame) -> DataFrame:
    """Replace each line's `weeks` with the number of `entries` with planned hours and the sum of their `hours`."""
    with_hours = lines.withColumn(
        "_hours", F.filter(decimals("weeks.cell"), counts_as_hours)
    )
    return with_hours.withColumns(
        {
            "entries": expr("bigint(size(_hours))"),
            "hours": expr("aggregate(_hours, 0D, (total, hours) -> total + hours)"),
        }
    ).drop("weeks", "_hours")


def compact_weeks_expr(
    labels: str, cells: str, entries: str = f"CAST(NULL AS {_ENTRIES})"
) -> Column:
    """Build a compact weeks struct from SQL for `SEPARATOR`-delimited `labels` and `cells`, or fallback `entries`."""
    return expr(f"struct({labels} AS labels, {cells} AS cells, {entries} AS entries)")


def compact_weeks(lines: DataFrame) -> DataFrame:
    """Encode `weeks` in a compact form that is cheap to shuffle and store, and that `unpivot_hours` can read.

    In Spark's row format, an entry takes about 48 bytes for a few characters, so labels and cells are each packed into
    one delimited string. Lines this would corrupt (a null label or a value containing `SEPARATOR`) keep their entries.
    """
    if lines.schema["weeks"].dataType.simpleString() != _ENTRIES:
        return lines
    sep_sql = f"'{SEPARATOR}'"
    is_lossy = expr(
        f"contains(array_join(weeks.week, '', {sep_sql}) || array_join(weeks.cell, ''), {sep_sql})"
    )
    encoded = compact_weeks_expr(
        f"array_join(weeks.week, {sep_sql})", f"array_join(weeks.cell, {sep_sql}, '')"
    )
    return lines.withColumn(
        "weeks",
        when(~is_lossy, encoded).otherwise(compact_weeks_expr("''", "''", "weeks")),
    )


def _unpack_week_entries(lines: DataFrame, weeks_col: str) -> Column:
    if not isinstance(lines.schema[weeks_col].dataType, StructType):
        return col(weeks_col)
    labels, cells = (
        split(col(weeks_col)[name], SEPARATOR) for name in ("labels", "cells")
    )
    return coalesce(
        col(weeks_col)["entries"], arrays_zip(labels.alias("week"), cells.alias("cell"))
    )


def compact_for_join(lines: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Apply `compact_weeks` unless all `other_dfs` can be broadcast, in which case the lines are not shuffled."""
    return lines if all(map(fits_broadcast, other_dfs)) else compact_weeks(lines)


def unpivot_hours(
    lines: DataFrame, weeks_col: str = "weeks", position_col: str = "week_pos"
) -> DataFrame:
    """Unpivot `weeks_col` into one row per entry with planned hours, with its zero-based position, label and `hours`.

    Blank, zero and non-numeric cells are dropped. The line's other columns are repeated. `weeks_col` may be compact.
    """
    # A non-outer explode makes Spark infer a filter for empty arrays, which would recompute a derived `weeks_col`.
    entries = lines.select(
        "*",
        posexplode_outer(_unpack_week_entries(lines, weeks_col)).alias(
            position_col, "_entry"
        ),
    ).drop(weeks_col)
    cell = col("_entry.cell")
    hours = cell.try_cast("double")
    label_cols = [
        f"_entry.{name}"
        for name in entries.schema["_entry"].dataType.names
        if name != "cell"
    ]
    valid_entries = entries.filter(cell.rlike(DECIMAL_PATTERN) & counts_as_hours(hours))
    return valid_entries.select("*", *label_cols, hours.alias("hours")).drop("_entry")


def match_rates(
    lines: DataFrame,
    rate_card: DataFrame,
    join_keys: Sequence[str],
    suffixes: tuple[str, str] = PLAN_SUFFIX_ONLY,
) -> DataFrame:
    """Left join lines to the rate card on `join_keys`.

    Key comparison is exact and null-safe. A duplicate rate card key, such as one listed at two levels, yields one row
    per match. Other shared columns get `suffixes`; by default the rate card's columns keep their names.
    """
    require_columns(lines, join_keys, "plan")
    require_columns(rate_card, join_keys, "rate card")
    return fan_out_join(
        *suffix_shared_columns(lines, rate_card, join_keys, suffixes), join_keys
    )


def match_indicator() -> Column:
    """Return `both` for rows that matched a rate card row, regardless of its rate, and `left_only` otherwise."""
    return when(col("rate_row").isNotNull(), "both").otherwise("left_only")


def numeric_rates(rate_card: DataFrame) -> DataFrame:
    """Parse the rate card's `rate` as a number. Non-numeric values become null."""
    return rate_card.withColumn("rate", number("rate"))


def add_fees(df: DataFrame) -> DataFrame:
    """Add `total_fees`: hours times the rate card's rate, unrounded. Overrides and discounts are not applied."""
    return df.withColumn("total_fees", expr("hours * rate"))


def rated_lines(
    lines: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Join cleaned lines to their workbook's rate card, returning one row per line and matching card row."""
    return match_rates(lines, numeric_rates(rate_card), layout.match_fields)


def rate_lines_with_metadata(
    lines: DataFrame,
    rate_card: DataFrame,
    metadata: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return `rated_lines` enriched with the client, project and any other columns of the workbook `metadata`.

    Lines are wide, and joining them by workbook and again by key would shuffle them twice. Unless the metadata
    can be broadcast, it is joined to the rate card instead, which gets a placeholder row for every missing key.
    A single count of both sides finds the missing keys and the hot keys. The result's `weeks` may be compact.
    """

    def join_metadata(df: DataFrame) -> DataFrame:
        return fill_default_metadata(
            join_on(df, metadata, "workbook_id", "left"), layout
        )

    join_keys = layout.match_fields
    lines = compact_for_join(lines.drop(*METADATA_COLUMNS), rate_card, metadata)
    if fits_broadcast(metadata):
        return rated_lines(join_metadata(lines), rate_card, layout)
    counts = materialize(
        key_counts(lines, rate_card, join_keys).filter(
            is_hot_key() | expr("right_rows = 0")
        ),
        "key-counts",
    )
    missing_keys = counts.filter("right_rows = 0").select(*join_keys)
    enriched_card = join_metadata(
        numeric_rates(rate_card).unionByName(missing_keys, allowMissingColumns=True)
    )
    return fan_out_join(
        *suffix_shared_columns(lines, enriched_card, join_keys, PLAN_SUFFIX_ONLY),
        join_keys,
        counts=counts,
    )


def compute_weekly_fees(lines_with_rates: DataFrame) -> DataFrame:
    """Unpivot the output of `rated_lines` into one priced row per week with hours."""
    return add_fees(unpivot_hours(lines_with_rates))


def price(
    lines: DataFrame, rate_card: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Price cleaned lines against their workbook's rate card, keeping all columns from both inputs."""
    return compute_weekly_fees(
        rated_lines(compact_for_join(lines, rate_card), rate_card, layout)
    )
