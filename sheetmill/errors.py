"""Exceptions for invalid input or requests, as opposed to cluster failures."""

from pyspark.sql import DataFrame


class SheetmillError(ValueError):
    """Base class for this library's exceptions."""


class ColumnError(SheetmillError):
    """A table is missing a required column, or has a duplicate or reserved column name."""


class InvalidWorkbookError(SheetmillError):
    """A strict load found invalid workbooks. The message lists a sample; `violations` contains all of them."""

    def __init__(self, message: str, violations: DataFrame) -> None:
        super().__init__(message)
        self.violations = violations


class EmptyLoadError(SheetmillError):
    """A load has no rows, which almost always indicates upstream data loss."""


class SchemaChangeError(SheetmillError):
    """A load would change the type of an existing column in the target."""


class UnreadableLoadError(SheetmillError):
    """The rows written by a load cannot be read back from the target."""


class WithdrawalError(SheetmillError):
    """A load cannot be rolled back because it does not exist or its rows cannot be identified."""


class ConcurrentWriteError(SheetmillError):
    """Another writer changed a store while a commit was being prepared."""
