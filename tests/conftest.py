import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from careframe.plans.definitions import RUN_DATE_ENV_VAR
from careframe.session import local_session
from tests.odd_rows import generate_edge_case_extracts
from tests.support import HOT_KEY_SETTINGS, write_extracts


@pytest.fixture(scope="session", autouse=True)
def sample_run_date() -> Iterator[None]:
    """Pin the run date to the sample data's snapshot date, matching the SQL specifications."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(RUN_DATE_ENV_VAR, "2024-07-01")
        yield


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(cores=4, shuffle_partitions=2)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_source() -> str:
    """Realistic extracts with a few thousand events."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples in sf0.01", False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    """Small edge-case extracts with many nulls, ties, duplicates and malformed values."""
    return write_extracts(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_extracts(seed=0)
    )


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    """Extracts without any rows."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source_of(tmp_path_factory) -> Callable[..., str]:
    """Factory that writes rows as extracts to a new directory; omitted tables are empty."""
    return lambda **tables: write_extracts(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def hot_keys(configure) -> None:
    """Configure skew detection to treat frequent keys in small tables as hot keys."""
    configure(HOT_KEY_SETTINGS)


@pytest.fixture(params=["ordinary keys", "hot keys"])
def both_routes(request) -> None:
    """Run a test with the default settings, and again with frequent keys treated as hot keys."""
    if request.param == "hot keys":
        request.getfixturevalue("hot_keys")
