import os
from pathlib import Path

import pytest

from tallyward.session import build_session
from tallyward.sources.store import Store


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tallyward-tests", "local[4]", **{"spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def output(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "output"))
