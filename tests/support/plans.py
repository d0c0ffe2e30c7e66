"""Helpers for capturing the Spark physical plans that a block of code executes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager


@contextmanager
def executed_plans(spark) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query and write in the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_executions_newest_first() -> Iterator:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    last_execution_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= last_execution_id:
            break
        plans.insert(0, execution.physicalPlanDescription())


def extract_write_plans(plans: list[str]) -> list[str]:
    """Return the initial (pre-AQE) operator tree of each plan that writes files."""
    return [
        plan.partition("\n\n")[0].rpartition("== Initial Plan ==")[2]
        for plan in plans
        if "WriteFiles" in plan
    ]
