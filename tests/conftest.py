"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from batchgate.operators import skew
from batchgate.session import get_session
from batchgate.storage.namespace import Namespace
from tests.awkward import generate_edge_case_tables
from tests.rows import session_settings, write_export


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The suite runs thousands of tiny jobs, so compilation dominates the runtime.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.driver.memory": "3g",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def ops(spark) -> Namespace:
    return Namespace.scratch(spark)


@pytest.fixture(scope="session")
def small_export() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_export() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_export(tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    tables = [(spec, []) for spec, _ in generate_edge_case_tables(seed=7)]
    return write_export(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def as_if_large(spark, monkeypatch) -> Iterator[None]:
    """Force the large-input code paths by disabling broadcast joins and splitting hot keys."""
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
