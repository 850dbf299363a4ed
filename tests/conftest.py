import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from motionmill.session import BLOCK_ROWS_KEY, build_session
from tests.awkward_study import write_edge_case_study


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST; results must not depend on the time zone."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "3g",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_blocks(configure: Callable[[str, object], None]) -> None:
    """Use seven-row blocks so that even small inputs cross many block boundaries."""
    configure(BLOCK_ROWS_KEY, 7)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the study at its three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of studies")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def study(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_study(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    study_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_study(study_dir)
    return str(study_dir)
