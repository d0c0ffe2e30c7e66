"""Pricing for plans supplied as wide-format tables, with raw column names and one column per week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sheetmill.errors import ColumnError
from sheetmill.functions.cells import as_column, quoted
from sheetmill.layout import DEFAULT_LAYOUT, RESERVED_HEADERS, Layout
from sheetmill.operators import pricing
from sheetmill.operators.columns import (
    clean_column_names,
    nullify_missing_values,
    require_columns,
    week_columns,
)


def _cast_to_string(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: as_column(name).cast("string") for name in columns})


def normalize_rate_card(
    card: DataFrame, layout: Layout = DEFAULT_LAYOUT, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Standardize a rate card's column names, select the card columns and `id_cols`, and drop empty rows."""
    renamed = clean_column_names(card, layout.rate_aliases)
    required_cols = [*id_cols, *layout.rate_columns]
    require_columns(renamed, required_cols, "rate card")
    projected = _cast_to_string(
        renamed.select([quoted(name) for name in required_cols]), [*layout.keys, "rate"]
    )
    cleaned = nullify_missing_values(projected, layout.missing_markers, id_cols)
    return cleaned.dropna(
        how="all", subset=[quoted(name) for name in layout.rate_columns]
    )


def normalize_wide_plan(
    plan: DataFrame, layout: Layout = DEFAULT_LAYOUT, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert a wide table to plan lines with standard column names and non-null weeks packed into `_weeks`.

    Week columns may have mixed types. The columns in `id_cols` identify rows and pass through unchanged.
    """
    renamed = clean_column_names(plan, layout.plan_aliases)
    week_cols = week_columns(renamed)
    if not week_cols:
        raise ColumnError(
            f"The plan has no week column; its columns are {renamed.columns}"
        )
    require_columns(renamed, [*layout.keys, *renamed.columns], "plan")
    reserved = sorted({*RESERVED_HEADERS, "rate"} & set(renamed.columns))
    if reserved:
        raise ColumnError(f"The plan uses the reserved names {reserved}")
    # Wide tables are sparse, so omitting null cells keeps rows small for the join.
    separator = f"'{pricing.SEPARATOR}'"
    labels = ", ".join(f"IF(`{week}` IS NULL, NULL, '{week}')" for week in week_cols)
    # Replacing the separator with a comma is safe: a cell that contains it is non-numeric either way.
    cells = ", ".join(
        f"replace(string(`{week}`), {separator}, ',')" for week in week_cols
    )
    compact_weeks = pricing.compact_weeks_expr(
        f"concat_ws({separator}, {labels})", f"concat_ws({separator}, {cells})"
    )
    other_cols = [quoted(name) for name in renamed.columns if name not in week_cols]
    packed = renamed.select(*other_cols, compact_weeks.alias("_weeks"))
    return nullify_missing_values(
        _cast_to_string(packed, layout.keys), layout.missing_markers, id_cols
    )


def price_wide(
    plan: DataFrame,
    card: DataFrame,
    layout: Layout = DEFAULT_LAYOUT,
    extra_join_keys: Sequence[str] = (),
    card_id_cols: Sequence[str] = (),
    client_name: str | None = None,
    project_title: str | None = None,
) -> DataFrame:
    """Price a wide plan against a rate card. Both may come from any source.

    `extra_join_keys` lists additional columns to join on, such as `workbook_id` when the tables span multiple
    workbooks. `card_id_cols` lists card columns to pass through, such as the row number. The result has the
    plan's non-week columns, `week`, `hours`, client and project, the card's values and `total_fees`. Conflicting
    column names are suffixed with `_x` for the plan and `_y` for the card.
    """
    metadata = {
        "client_name": lit(
            layout.unknown_client if client_name is None else client_name
        ),
        "project_title": lit(
            layout.unknown_project if project_title is None else project_title
        ),
    }
    lines = normalize_wide_plan(plan, layout, extra_join_keys)
    rates = pricing.numeric_rates(
        normalize_rate_card(card, layout, [*extra_join_keys, *card_id_cols])
    )
    matched = pricing.match_rates(
        lines, rates, [*extra_join_keys, *layout.keys], suffixes=("_x", "_y")
    )
    weeks_idx = matched.columns.index("_weeks")
    output_cols = [
        *matched.columns[:weeks_idx],
        "week",
        "hours",
        *metadata,
        *matched.columns[weeks_idx + 1 :],
        "total_fees",
    ]
    priced = pricing.add_fees(
        pricing.unpivot_hours(matched, "_weeks", "_position").withColumns(metadata)
    )
    return priced.select([quoted(name) for name in dict.fromkeys(output_cols)])
