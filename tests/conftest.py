"""Shared fixtures for the Spark session and the input data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from prizeledger.session import create_local_session
from tests.messy import generate_messy_tables
from tests.tables import write_input_tables

# Each example runs a Spark job, so property-based tests use a few large examples.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = create_local_session(8)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark config values for the duration of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key)
        if value is not None:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def large_dir(data_root: str) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def messy() -> dict[str, list[dict]]:
    return generate_messy_tables(seed=1)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory, messy: dict) -> str:
    return write_input_tables(tmp_path_factory.mktemp("messy"), **messy)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))
