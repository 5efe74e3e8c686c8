"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from kerbline.session import ROWS_PER_TASK, build_session
from tests.builders import write_tables
from tests.unruly_registry import generate_dirty_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # Every sort and aggregation allocates a full memory page, regardless of its row count.
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample registry data at three scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def unruly_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("unruly"), **generate_dirty_tables(seed=7)
    )


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes rows as registry tables and returns their folder."""
    return lambda **rows: write_tables(tmp_path / "data", **rows)


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["whole", "split"])
def either_size(request, configure):
    """Run a test twice: with the default task size, and with one that forces groups and graphs to split."""
    if request.param == "split":
        configure({ROWS_PER_TASK: 16})
