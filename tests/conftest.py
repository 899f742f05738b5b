import os
from pathlib import Path

import pytest

from staylens.session import build_session
from tests import messy_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_config = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # The suite runs thousands of tiny jobs, so planning and compilation dominate its runtime.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "1m",
        # DST changes at midnight here, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[*]", spark_config)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(sample_root) -> str:
    return str(sample_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return messy_data.write_tables(
        tmp_path_factory.mktemp("messy"), messy_data.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return messy_data.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def settings(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
