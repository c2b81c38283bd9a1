import os
from pathlib import Path

import pytest

from doorstep.operators import ordered
from doorstep.session import build_session, configured

# Disable AQE coalescing so that small inputs are spread over all shuffle partitions, like a large table.
MULTI_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session", autouse=True)
def small_windows():
    """Lower ``MAX_WINDOW_ROWS`` so that skewed groups exceed it even in the small test datasets."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MAX_WINDOW_ROWS", 25)
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def spread_out(spark):
    with configured(spark, MULTI_PARTITION_SETTINGS):
        yield
