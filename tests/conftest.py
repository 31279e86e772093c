import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import default_settings, start_session
from tallyhouse.sources.store import TableStore
from tests.datasets import make_messy_dataset, make_small_dataset, write_tables
from tests.support import LARGE_SCALE_CONF, NO_BROADCASTS


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Use a zone with daylight saving time, since results must not depend on the session zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = start_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """The folder that holds the sample inputs sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_root: Path) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def small_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("small"), **make_small_dataset())


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_messy_dataset())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def store(spark: SparkSession, target: str) -> TableStore:
    return TableStore(spark, target)


@pytest.fixture
def no_broadcasts(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, NO_BROADCASTS):
        yield


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, LARGE_SCALE_CONF):
        yield
