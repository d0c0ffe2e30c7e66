"""Spark jobs for pricing staffing-plan workbooks and for ingesting and searching clinic documents."""

from sheetmill.layout import DEFAULT_LAYOUT, Layout
from sheetmill.session import build_session

__all__ = ["DEFAULT_LAYOUT", "Layout", "build_session"]
