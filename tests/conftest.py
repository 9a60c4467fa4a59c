"""Shared pytest fixtures for Spark sessions and test data exports."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path
from uuid import uuid4

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests.awkward_rows import generate_edge_case_tables
from tests.support import SKEW_SETTINGS, create_session, write_export
from tidyroster import TableStore, build_session

# Each Hypothesis example runs a Spark job over a list of values, so a few examples are enough.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """Return a session that forces small tables through the code paths for large, skewed data."""
    return create_session(spark, SKEW_SETTINGS)


@pytest.fixture(scope="session", params=["plain", "spread"])
def either_spark(request: pytest.FixtureRequest) -> SparkSession:
    return request.getfixturevalue(
        "spark" if request.param == "plain" else "spread_spark"
    )


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_export() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_export() -> str:
    return _get_test_data_path("sf0.1")


@pytest.fixture(scope="session")
def make_export(tmp_path_factory: pytest.TempPathFactory) -> Callable[..., str]:
    """Return a factory that writes the given tables as an export, leaving all others empty."""
    return lambda **tables: write_export(tmp_path_factory.mktemp("export"), tables)


@pytest.fixture(scope="session")
def awkward_export(make_export: Callable[..., str]) -> str:
    return make_export(**generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_export(make_export: Callable[..., str]) -> str:
    return make_export()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> TableStore:
    return TableStore(spark, str(tmp_path / "store"))


@pytest.fixture
def catalog_db() -> str:
    """Return a unique catalog database name without creating the database."""
    return f"test_{uuid4().hex}"
