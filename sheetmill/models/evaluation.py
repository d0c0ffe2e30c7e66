"""The result type shared by all models, and fold assignment for cross-validation."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's `predictions` and its `metrics` on held-out data."""

    predictions: DataFrame
    metrics: dict[str, float | None]

    @classmethod
    def report(
        cls, name: str, predictions: DataFrame, summary: DataFrame
    ) -> EvaluationResult:
        """Compute and log the metrics in the one-row `summary`."""
        metrics = summary.first().asDict()
        log.info("%s, on held-out data: %s", name, metrics)
        return cls(predictions, metrics)


def assign_fold(group_col: str, num_folds: int) -> Column:
    """Assign each row a `fold` by hashing `group_col`, so rows with the same value are held out together."""
    return pmod(xxhash64(group_col), lit(num_folds)).cast("int").alias("fold")
