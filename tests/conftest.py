"""Shared fixtures: a small Spark session that retries failed tasks, and the test datasets."""

from __future__ import annotations

import os
import time
from collections.abc import Callable, Iterator
from contextlib import chdir
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from docklane.catalog import get_named_queries
from docklane.session import local_session
from docklane.storage.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.comparison import values
from tests.made_up import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Collected timestamps use this process's time zone, so it has to be UTC as well.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.master": "local[4, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "3",
    }
    # Start outside the repository so Python workers cannot import the package, as on a cluster.
    with chdir(tmp_path_factory.mktemp("elsewhere")):
        session = local_session(4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.exit(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(data_dir)


@pytest.fixture(scope="session")
def small_dir(samples: Path) -> str:
    return str(samples / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(tmp_path_factory: pytest.TempPathFactory, small_dir: str) -> str:
    """Write the small sample tables with added rows that cover boundary values and ties."""
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        on_top_of=small_dir,
        **generate_edge_case_tables(),
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def answer(spark: SparkSession, tmp_path: Path) -> Callable[..., list[tuple]]:
    """Return a helper that runs a named query on only the given raw rows and sorts the result."""

    def run_query(query: str, **tables: list[dict]) -> list[tuple]:
        return values(
            get_named_queries()[query](spark, write_tables(tmp_path, **tables))
        )

    return run_query
