"""Fixtures for the shared Spark session and the input table directories used by the queries."""

from __future__ import annotations

import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from sheetmill import build_session
from sheetmill.operators.partitioning import LARGE_INPUT_SETTINGS
from tests.support.odd_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "sheetmill-tests",
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def side_by_side():
    """Return a function that runs a test's check for its `name` parameter and re-raises any exception.

    On small tables, single-threaded query planning dominates Spark's runtime. The first call therefore runs
    all selected cases of the test in a thread pool, and later calls only report the cached results.
    """
    futures: dict[str, Future] = {}

    def run_check(request, check) -> None:
        if request.node.nodeid not in futures:
            selected = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(4) as pool:
                futures.update(
                    {
                        item.nodeid: pool.submit(check, item.callspec.params["name"])
                        for item in selected
                    }
                )
        futures[request.node.nodeid].result()

    return run_check


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def large_input(settings):
    """Force every job to use its large-input query plan."""
    settings({**LARGE_INPUT_SETTINGS, "spark.sql.maxMetadataStringLength": "10000"})
