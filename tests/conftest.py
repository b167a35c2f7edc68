"""Shared fixtures for the Spark session and source tables."""

from __future__ import annotations

import pytest

from stockwright import build_session
from tests.messy_tables import messy_tables
from tests.support import LARGE_INPUT_CONF, sample_data, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # The JVM's optimising JIT compiler is not worth its overhead for hundreds of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
    }
    # Use all cores and retry each failed task once.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_data("sf0.01")


@pytest.fixture(scope="session")
def large_sample() -> str:
    return sample_data("sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables(seed=1))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_tables(tmp_path_factory):
    """Return a factory that writes rows as source tables in a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_CONF)
