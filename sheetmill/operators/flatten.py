"""Flatten priced rows into a wide table for analysts, with one table column per plan column."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_repeat,
    col,
    concat,
    count,
    expr,
    lit,
    map_contains_key,
    map_filter,
    map_from_arrays,
    map_from_entries,
    map_keys,
    map_values,
    map_zip_with,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StringType, StructField, StructType

from sheetmill.functions.cells import as_column, cast_or_null
from sheetmill.functions.headers import UNNAMED_PREFIX, is_week, texts
from sheetmill.layout import DEFAULT_LAYOUT, Layout, field_name
from sheetmill.operators import pricing
from sheetmill.scratch import materialize
from sheetmill.sinks.schemas import LOAD_COLUMN, align_to_schema

# Cleaned headers are lowercase and rarely start with an underscore, so these names are unlikely to collide.
LINEAGE_COLUMNS = {
    "workbook_id": "_workbook_id",
    "row_idx": "_row_idx",
    "col_idx": "_col_idx",
    "rate_row": "_rate_row",
}

# Column names must be unique. This map column holds values whose name collides with another in the same row.
OVERFLOW_COLUMN = "_other_columns"

_RESERVED_COLUMNS = (OVERFLOW_COLUMN, LOAD_COLUMN, *LINEAGE_COLUMNS.values())


@dataclass(frozen=True)
class SparseRows:
    """A table's full `schema` and its rows (`filled`), which omit the columns known to be entirely null."""

    filled: DataFrame
    schema: StructType

    def widened(self) -> DataFrame:
        """Align the rows to the full schema in a single step."""
        return align_to_schema(self.filled, self.schema)


def _output_name(name: Column, layout: Layout) -> Column:
    """Return a plan column's output name, suffixed with `_x` if it collides with a rate card column."""
    return when(name.isin(layout.card_values), concat(name, lit("_x"))).otherwise(name)


def get_output_columns(
    workbooks: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """List each accepted workbook's output columns: 1-based `position`, `column_name` and `source`.

    Names shared by the plan and the rate card get `_x` and `_y` suffixes. A derived column replaces a plan column
    of the same name in place. A workbook's column names never depend on the other workbooks in its batch.
    """
    overwritten_names = [*pricing.METADATA_COLUMNS, "total_fees"]

    def describe_column(name: Column, source: Column | str) -> Column:
        return struct(name.alias("column_name"), lit(source).alias("source"))

    def describe_derived_columns(*names: str) -> Column:
        return transform(
            array_except(texts(names), "plan_names"),
            lambda name: describe_column(name, "derived"),
        )

    def describe_card_column(name: Column) -> Column:
        suffix = when(array_contains("plan_names", name), "_y").otherwise("")
        return describe_column(concat(name, suffix), "card")

    def describe_plan_column(name: Column) -> Column:
        return describe_column(
            _output_name(name, layout),
            when(name.isin(overwritten_names), "derived").otherwise("plan"),
        )

    columns = concat(
        transform(
            F.filter("plan_names", lambda name: ~is_week(name)), describe_plan_column
        ),
        describe_derived_columns("week", "hours", *pricing.METADATA_COLUMNS),
        transform(texts(layout.card_values), describe_card_column),
        describe_derived_columns("total_fees"),
    )
    exploded = workbooks.select("*", posexplode(columns).alias("_index", "_column"))
    return exploded.selectExpr("*", "_index + 1 AS position", "_column.*").drop(
        "_index", "_column"
    )


def _collect_column_names(
    workbooks: DataFrame, layout: Layout
) -> tuple[list[str], bool]:
    """Return the output column names in table order, and whether any row has a name collision."""
    column_stats = (
        get_output_columns(workbooks.select("workbook_id", "plan_names"), layout)
        .groupBy("column_name")
        .agg(
            expr("avg(position) AS position"),
            expr("count(*) > count(DISTINCT workbook_id) AS repeated"),
        )
    )
    rows = sorted(
        column_stats.collect(), key=lambda row: (row.position, row.column_name)
    )
    names = [
        row.column_name for row in rows if row.column_name not in _RESERVED_COLUMNS
    ]
    return names, len(names) < len(rows) or any(row.repeated for row in rows)


def _build_schema(
    names: Sequence[str], populated_schema: StructType, layout: Layout
) -> StructType:
    types = {name: DataType.fromDDL(ddl) for name, ddl in layout.column_types.items()}
    types |= {field.name: field.dataType for field in populated_schema}
    return StructType(
        [
            StructField(name, types.get(name, StringType()))
            for name in [*LINEAGE_COLUMNS.values(), *names]
        ]
    )


def build_sparse_rows(
    rated_lines: DataFrame, workbooks: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> SparseRows:
    """Build priced rows for the accepted `workbooks`, with `LINEAGE_COLUMNS` and all output columns.

    Every plan column becomes a table column, with no limit, so a workbook has the same columns alone or in any batch.
    Types come from the layout and are never inferred, and a column is null for workbooks that lack it. Only headers
    that collide with a lineage or suffixed name, such as `level_x` alongside `level`, go into `OVERFLOW_COLUMN`.

    A single stray cell at the edge of a sheet can add 16,000 columns with no header or values.
    These are declared in the schema but never computed.
    """
    all_names, has_overflow = _collect_column_names(workbooks, layout)
    names = all_names
    if any(name.startswith(UNNAMED_PREFIX) for name in all_names):
        rated_lines = materialize(rated_lines, "rated-lines")
        populated_columns = (
            rated_lines.selectExpr("inline(attrs)")
            .filter("value IS NOT NULL")
            .select("name")
            .distinct()
        )
        populated_names = {row.name for row in populated_columns.collect()}
        names = [
            name
            for name in all_names
            if name in populated_names or not name.startswith(UNNAMED_PREFIX)
        ]
    rows = _compute_priced_rows(rated_lines, names, has_overflow, layout)
    return SparseRows(
        rows,
        _build_schema(
            [*all_names, *[OVERFLOW_COLUMN] * has_overflow], rows.schema, layout
        ),
    )


def build_flat_rows(
    rated_lines: DataFrame, workbooks: DataFrame, layout: Layout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return the result of `build_sparse_rows` as a single DataFrame with the full schema."""
    return build_sparse_rows(rated_lines, workbooks, layout).widened()


def _compute_priced_rows(
    lines: DataFrame, names: list[str], has_overflow: bool, layout: Layout
) -> DataFrame:
    """Compute priced rows with `LINEAGE_COLUMNS`, the output columns in `names` and, if needed, `OVERFLOW_COLUMN`."""
    lines = lines.withColumn("own", map_from_entries("attrs")).drop("attrs")
    # Map lookups are linear scans, so arrange the values in column order once and access them by index.
    template_map = map_from_arrays(texts(names), array_repeat(lit(0), len(names)))
    lines = lines.withColumn(
        "in_order",
        map_values(map_zip_with(template_map, "own", lambda name, _, value: value)),
    )

    standard_cols = {
        name: col(field_name(name))
        for name in [*layout.keys, *pricing.METADATA_COLUMNS, "rate"]
    }
    for name in set(layout.card_values) - {"rate"}:
        is_shared, value = map_contains_key("own", name), col(field_name(name))
        standard_cols[name] = when(~is_shared, value)
        standard_cols[f"{name}_x"] = when(is_shared, col("own")[name]).otherwise(
            col("own")[f"{name}_x"]
        )
        standard_cols[f"{name}_y"] = when(is_shared, value).otherwise(
            col("own")[f"{name}_y"]
        )
    line_cols = {
        name: (
            standard_cols[name]
            if name in standard_cols
            else expr(f"in_order[{position}]")
        )
        for position, name in enumerate(names)
        if name not in ("week", "hours", "total_fees")
    }
    for name in line_cols.keys() & layout.column_types.keys():
        line_cols[name] = cast_or_null(line_cols[name], layout.column_types[name])
    if has_overflow:
        line_cols[OVERFLOW_COLUMN] = map_filter(
            "own", lambda name, _: _has_name_collision(name, layout)
        )
        names = [*names, OVERFLOW_COLUMN]

    # Project the values once per line, before the unpivot, using temporary aliases that are safe for any header.
    aliases = {name: f"_slot_{index}" for index, name in enumerate(line_cols)}
    aliased_cols = (value.alias(aliases[name]) for name, value in line_cols.items())
    projected = lines.select(
        "workbook_id", "row_idx", "rate_row", "weeks", "rate", *aliased_cols
    )
    priced = pricing.compute_weekly_fees(projected).selectExpr(
        *LINEAGE_COLUMNS, *(aliases.get(name, name) for name in names)
    )
    return priced.toDF(*LINEAGE_COLUMNS.values(), *names)


def _has_name_collision(name: Column, layout: Layout) -> Column:
    """Check whether the plan column `name` collides with a reserved or suffixed name."""
    base_name = regexp_extract(name, r"(?s)\A(.*)_[xy]\z", 1)
    return name.isin(*_RESERVED_COLUMNS) | (
        base_name.isin(layout.card_values) & array_contains(map_keys("own"), base_name)
    )


def normalize_lineage_names(rows: DataFrame) -> DataFrame:
    """Expose the lineage columns of flat or nested priced rows under the names used by the nested schema."""
    return rows.withColumns(
        {
            name: col(flat_name)
            for name, flat_name in LINEAGE_COLUMNS.items()
            if flat_name in rows.columns
        }
    )


def non_null_counts(table: DataFrame) -> Column:
    """Build an aggregate that maps each output column of a `build_flat_rows` table to its non-null count."""
    names = [name for name in table.columns if name not in _RESERVED_COLUMNS]
    counts = array(*(count(as_column(name)) for name in names))
    return map_from_arrays(lit(names), counts).cast("map<string, bigint>")


def profile_completeness(table: DataFrame) -> DataFrame:
    """Count the non-null and null rows in each output column of a `build_flat_rows` table."""
    totals = table.agg(
        non_null_counts(table).alias("counts"), expr("count(*) AS all_rows")
    )
    column_counts = totals.selectExpr(
        "explode(counts) AS (column_name, filled_rows)", "all_rows"
    )
    return column_counts.selectExpr(
        "column_name", "filled_rows", "all_rows - filled_rows AS null_rows"
    )
