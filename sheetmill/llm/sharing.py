"""Broadcast a bounded-size model to the executors once instead of serializing it with every task."""

from __future__ import annotations

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


class _PickleByValue:
    """Unpickles as `value` itself. A plain broadcast pickles the class by reference, and executors may not have it."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of a class defined in this package."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
