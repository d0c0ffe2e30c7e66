"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def sums_or_zero(*columns: str, **expressions: str) -> list[Column]:
    """Build sum aggregates that return 0 instead of null when there are no values.

    `sums_or_zero("hours", fees="hours * rate")` sums a column under its own name and an expression aliased as `fees`.
    """
    exprs_by_alias = {**{name: name for name in columns}, **expressions}
    return [
        expr(f"coalesce(sum({expression}), 0) AS {name}")
        for name, expression in exprs_by_alias.items()
    ]
