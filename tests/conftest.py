"""Spark session and test data fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from blotter.session import build_session
from blotter.sources.tables import SCHEMAS
from tests import odd_tables
from tests.samples import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The optimizing JIT compiler is not worth its overhead for thousands of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # A half-hour UTC offset and daylight saving time expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Allow one task retry, since failed tasks are also retried on a cluster.
    session = build_session("local[*, 2]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample data {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd")
    for name in SCHEMAS:
        write_table(folder, name, getattr(odd_tables, name)())
    return str(folder)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    """Create a data folder in which every table except `model_versions` is empty."""
    folder = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_table(
            folder,
            name,
            odd_tables.model_versions() if name == "model_versions" else [],
        )
    return str(folder)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the rest of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
