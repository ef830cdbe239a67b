import os
import time
from pathlib import Path

import pytest

from fleetspark.session import build_session
from fleetspark.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are naive local times, so set the Python process time zone to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use an unusual UTC offset to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
