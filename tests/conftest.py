"""Shared fixtures for the Spark session and test extract directories."""

from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from parcelyard.session import build_session
from parcelyard.sources.tables import Warehouse
from tests.helpers import write_extracts
from tests.messy_data import write_messy_copy


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with DST to expose results that incorrectly depend on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    """Extracts with typical data quality issues."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def messy(sample, tmp_path_factory) -> str:
    """Extracts with many nulls, near-duplicates, ties and hot keys."""
    return write_messy_copy(sample, tmp_path_factory.mktemp("messy"), seed=1)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Extracts with no rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def extracts(tmp_path):
    """Factory that writes the given rows to a directory of extracts."""
    return partial(write_extracts, tmp_path / "extracts")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
