"""Column expressions for header names, which are stored in arrays because columns vary by workbook."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from sheetmill.functions.cells import as_column, folded

# A column without a header is named with this prefix followed by its index.
UNNAMED_PREFIX = "unnamed: "


def texts(values: Iterable[str]) -> Column:
    """Build a string array literal, which may be empty."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def used_width(cells: Column | str) -> Column:
    """Return the number of cells, excluding trailing null or empty ones."""
    nonempty_positions = transform(
        cells, lambda cell, index: when(cell != "", index + 1)
    )
    return coalesce(array_max(nonempty_positions), lit(0))


def resolve_alias(name: Column, aliases: Mapping[str, str]) -> Column:
    """Map a cleaned header to its canonical name."""
    return coalesce(
        *(when(name == alias, canonical) for alias, canonical in aliases.items()), name
    )


def normalize_headers(
    cells: Column, kinds: Column, width: Column, aliases: Mapping[str, str]
) -> Column:
    """Return the canonical names of a sheet's first `width` columns, given its header row (null if absent).

    Blank headers are named by position, the n-th duplicate gets the suffix `.n`, and dates drop their time
    component. Names are then stripped, lowercased and aliased, which can reintroduce duplicates.
    """

    def build_unique_name(index: Column) -> Column:
        text = get(cells, index)
        kind = get(kinds, index)
        prior_count = size(
            F.filter(
                F.slice(cells, 1, index),
                lambda other, i: (other == text) & get(kinds, i).eqNullSafe(kind),
            )
        )
        # The cheap position check short-circuits the count for nearly every header.
        is_duplicate = (array_position(cells, text) <= index) & (prior_count > 0)
        return (
            when(
                text.isNull() | (text == ""),
                concat(lit(UNNAMED_PREFIX), index.cast("string")),
            )
            .when(is_duplicate, concat_ws(".", text, prior_count.cast("string")))
            .when(kind == "date", substring_index(text, " ", 1))
            .otherwise(text)
        )

    cleaned = transform(
        array_repeat(lit(0), width), lambda _, index: folded(build_unique_name(index))
    )
    return transform(cleaned, lambda name: resolve_alias(name, aliases))


def is_week(name: Column) -> Column:
    """Return whether a cleaned header is a week label: ASCII digits only, so dates and `week 4` do not match."""
    return name.rlike(r"\A[0-9]+\z")


def week_sort_keys(week: Column | str) -> list[Column]:
    """Return sort keys that order week labels of any length numerically, then lexicographically."""
    digits = regexp_replace(week, r"\A0+", "")
    return [length(digits), digits, as_column(week)]


def find_duplicate_names(names: Column) -> Column:
    """Return the names that occur more than once, in ascending order."""

    def find_adjacent_duplicates(sorted_names: Column) -> Column:
        return F.filter(
            sorted_names, lambda name, index: name == get(sorted_names, index - 1)
        )

    # Bind the sorted names through a one-element array so the sort runs once instead of once per name.
    return array_distinct(
        transform(array(sort_array(names)), find_adjacent_duplicates)[0]
    )


def zip_with_index(names: Column | str) -> Column:
    """Convert names to structs of `col_idx` and `name`, so their positions are preserved after filtering."""
    return transform(
        names, lambda name, index: struct(index.alias("col_idx"), name.alias("name"))
    )
