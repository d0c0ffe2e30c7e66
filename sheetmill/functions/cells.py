"""Column expressions for parsing and normalizing spreadsheet cell text."""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    transform,
    when,
    zip_with,
)

from sheetmill.layout import MISSING_MARKERS

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal, optionally padded with ASCII whitespace. A cast alone would also accept `8d`, `0x1p3` and `NaN`.
# Possessive quantifiers prevent backtracking on long runs of digits.
DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def quoted(name: str) -> str:
    """Quote `name` as a Spark identifier, so dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(cell: Column | str) -> Column:
    """Convert an exact column name to a Column, or return a Column unchanged."""
    return col(quoted(cell)) if isinstance(cell, str) else cell


@cache
def _null_if_missing_by_name(name: str, markers: tuple[str, ...]) -> Column:
    return null_if_missing(as_column(name), markers)


def null_if_missing(
    cell: Column | str, markers: tuple[str, ...] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null, leaving other text unchanged."""
    if isinstance(cell, str):
        return _null_if_missing_by_name(cell, markers)
    return when(~cell.isin(*markers), cell)


@cache
def present_cells(markers: tuple[str, ...] = MISSING_MARKERS) -> Column:
    """Return the `cells` of a sheet row with blanks, errors and missing-value markers replaced by null."""
    return zip_with(
        "cells",
        "kinds",
        lambda cell, kind: when(
            ~kind.eqNullSafe("error"), null_if_missing(cell, ("", *markers))
        ),
    )


def decimal(cell: Column | str) -> Column:
    """Parse a plain decimal string as a double, or return null if invalid. Overflow yields infinity."""
    text = as_column(cell)
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def decimals(cells: Column | str) -> Column:
    """Apply `decimal` to each string in an array.

    Nearly all rows contain only digits, decimal points and minus signs, which a cast parses correctly. This fast
    path needs one regex match per row instead of one per cell.
    """
    safe_to_cast = array_join(cells, "").rlike(r"\A[0-9.-]*+\z")
    cast_values = transform(cells, lambda cell: cell.try_cast("double"))
    return when(safe_to_cast, cast_values).otherwise(transform(cells, decimal))


def number(cell: Column | str) -> Column:
    """Parse text as a finite number, or return null. Formatting is not stripped: `$5` and `1,000` are null."""
    text = as_column(cell)
    value = text.try_cast("double")
    # Adding zero normalizes -0.0 to 0.0.
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value + 0.0)


def cast_or_null(cell: Column, data_type: str) -> Column:
    """Cast text to `data_type`, or return null if invalid. Doubles are parsed with `number`."""
    return number(cell) if data_type.lower() == "double" else cell.try_cast(data_type)


def counts_as_hours(value: Column) -> Column:
    """Return whether a `decimal` value counts as planned hours: finite and nonzero, including negative corrections."""
    return ~F.abs(value).isin(0.0, math.inf)


def strip_whitespace(cell: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return btrim(as_column(cell), lit(WHITE_SPACE))


def folded(cell: Column | str) -> Column:
    """Strip and lowercase user-entered text for comparison."""
    return lower(strip_whitespace(cell))


def label(cell: Column | str) -> Column:
    """Normalize text with `folded`, returning null if the result is empty."""
    return nullif(folded(cell), lit(""))


def strip_or_default(cell: Column | str, default: str) -> Column:
    """Return the stripped text, or `default` for null. A whitespace-only cell yields an empty string."""
    return coalesce(strip_whitespace(cell), lit(default))
