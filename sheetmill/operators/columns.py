"""Column name validation and renaming for plain DataFrames."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from sheetmill.errors import ColumnError
from sheetmill.functions.cells import WHITE_SPACE, null_if_missing

_TIMESTAMP = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2}) [0-9]{2}:[0-9]{2}:[0-9]{2}")


def require_columns(df: DataFrame, required: Iterable[str], context: str) -> None:
    """Raise `ColumnError` unless `df` has each of the `required` columns exactly once."""
    counts = Counter(df.columns)
    missing = [name for name in required if not counts[name]]
    duplicates = sorted({name for name in required if counts[name] > 1})
    if missing or duplicates:
        reason = f"lacks {missing}" if missing else f"repeats {duplicates}"
        raise ColumnError(f"The {context} {reason}; its columns are {df.columns}")


def clean_column_names(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Normalize column names: truncate timestamps to dates, strip and lowercase, then map aliases to standard names."""
    names = (
        match[1] if (match := _TIMESTAMP.fullmatch(name)) else name
        for name in df.columns
    )
    cleaned = (name.strip(WHITE_SPACE).lower() for name in names)
    return df.toDF(*(aliases.get(name, name) for name in cleaned))


def week_columns(df: DataFrame) -> list[str]:
    """Return the weekly hours columns, whose names contain only ASCII digits."""
    return [name for name in df.columns if re.fullmatch("[0-9]+", name)]


def nullify_missing_values(
    df: DataFrame, markers: tuple[str, ...], keep: Collection[str] = ()
) -> DataFrame:
    """Replace missing-value markers with null in all string columns except those in `keep`."""
    string_cols = [
        field.name
        for field in df.schema
        if field.dataType == StringType() and field.name not in keep
    ]
    return df.withColumns(
        {name: null_if_missing(name, markers) for name in string_cols}
    )


def suffix_shared_columns(
    left: DataFrame,
    right: DataFrame,
    join_keys: Collection[str],
    suffixes: tuple[str, str],
) -> tuple[DataFrame, DataFrame]:
    """Add suffixes to the non-key columns present on both sides to disambiguate them before a join."""
    shared = set(left.columns) & set(right.columns) - set(join_keys)
    return (
        left.withColumnsRenamed({name: name + suffixes[0] for name in shared}),
        right.withColumnsRenamed({name: name + suffixes[1] for name in shared}),
    )
