"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_data import make_edge_case_tables
from tests.helpers import write_tables
from tillsight.session import build_session
from tillsight.sources.schemas import TABLE_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.log.level": "ERROR",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.crossJoin.enabled": "false",
            # A large UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    yield session
    session.stop()


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir():
    """Sample dataset with about 6,000 line items and on the order of 100 customers."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Sample dataset with about 60,000 line items and more than 1,000 customers."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Dataset with a few handwritten rows per table, covering edge cases and boundary values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which every table is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture(scope="session")
def models_only_dir(tmp_path_factory):
    """Dataset with saved models but no customers to score."""
    tables = make_edge_case_tables() | {"transactions_raw": []}
    return write_tables(tmp_path_factory.mktemp("models_only"), **tables)


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")
