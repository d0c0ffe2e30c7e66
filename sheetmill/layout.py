"""Sheet, header and column layout of a planning workbook."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from sheetmill.errors import SheetmillError

# Strings that spreadsheets and their exporters use for missing values. They are read as null.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Column names reserved for pricing, which a plan may not use as headers.
RESERVED_HEADERS = ("_merge", "hours", "week")


def field_name(header: str) -> str:
    """Convert a header to the column name used by the operators, e.g. `cost rate` to `cost_rate`."""
    return re.sub(r"\W", "_", header)


@dataclass(frozen=True)
class Layout:
    """The template that workbooks are expected to follow. The defaults describe the standard one.

    Row numbers are 1-based, as in a spreadsheet. Header names are given in normalized form,
    stripped and lowercased. Pass-through columns remain strings in a flat table, unless
    `column_types` maps their output name to a Spark type, as in `{"total hours": "double"}`.
    """

    rate_sheet: str = "x_Rate Card (Master Rates)"
    plan_sheet: str = "Plan (Allocations)"
    rate_header_row: int = 4
    plan_header_row: int = 29
    rate_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"title": "role"}, hash=False
    )
    plan_aliases: Mapping[str, str] = field(
        default_factory=lambda: {"market": "market_region"}, hash=False
    )
    keys: tuple[str, ...] = ("market_region", "department", "role")
    rate_columns: tuple[str, ...] = (
        "market_region",
        "department",
        "level",
        "role",
        "rate",
        "cost rate",
    )
    missing_markers: tuple[str, ...] = MISSING_MARKERS
    column_types: Mapping[str, str] = field(default_factory=dict, hash=False)
    unknown_client: str = "Unknown Client"
    unknown_project: str = "Unknown Project"

    def __post_init__(self) -> None:
        for name in ("keys", "rate_columns", "missing_markers"):
            object.__setattr__(self, name, tuple(getattr(self, name)))
        missing_columns = [
            name for name in (*self.keys, "rate") if name not in self.rate_columns
        ]
        if missing_columns or not self.keys:
            raise SheetmillError(
                f"A layout needs keys, and rate_columns must hold them and 'rate': {missing_columns}"
            )

    @property
    def key_fields(self) -> list[str]:
        """The join keys that match a plan line to its rate."""
        return [field_name(name) for name in self.keys]

    @property
    def match_fields(self) -> tuple[str, ...]:
        """The join keys scoped by `workbook_id`, so a line never matches another workbook's rate card."""
        return ("workbook_id", *self.key_fields)

    @property
    def card_fields(self) -> list[str]:
        """All columns of a rate card."""
        return [field_name(name) for name in self.rate_columns]

    @property
    def card_values(self) -> list[str]:
        """The non-key rate card headers, whose values the join adds to a plan line."""
        return [name for name in self.rate_columns if name not in self.keys]


DEFAULT_LAYOUT = Layout()

# Join keys of the standard template, without and with `workbook_id`.
KEYS = tuple(DEFAULT_LAYOUT.key_fields)
WORKBOOK_KEYS = DEFAULT_LAYOUT.match_fields
