"""Shared fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from contextlib import nullcontext
from pathlib import Path

import pytest

from shelfwright.session import build_session
from shelfwright.storage import Folder
from tests.odd_tables import make_edge_case_tables
from tests.support import Tables, as_on_large_data, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The suite's many short queries run faster with the C1 JIT compiler and the parallel GC.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crawl() -> Tables:
    """A realistic crawl and corpus."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> Tables:
    """A small crawl dataset of edge cases."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(params=["crawl", "odd", "odd-as-large"])
def tables(request, spark) -> Iterator[Tables]:
    """Each crawl dataset, plus the edge cases again with the query plans used for large data."""
    fixture_name, _, large_suffix = request.param.partition("-as-")
    with as_on_large_data(spark) if large_suffix else nullcontext():
        yield request.getfixturevalue(fixture_name)


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    """An empty folder for a job's output."""
    return Folder(spark, str(tmp_path))
