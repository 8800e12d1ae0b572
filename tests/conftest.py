"""Shared pytest fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import make_edge_case_tables
from tests.making import create_spark_session, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = create_spark_session()
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset, which covers one week of typical traffic."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a directory of small tables with ties, duplicates, nulls and edge-case values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
