import os

import pytest

from cellwake.operators.skew import HOT_KEY_ROWS_SETTING
from cellwake.session import build_session
from tests.awkward_warehouse import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a time zone with daylight saving, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained(spark):
    """A session that simulates large tables: low hot-key threshold, no auto-broadcast joins."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "20")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def scattered(spark):
    """A session with AQE partition coalescing disabled, so that work spans several tasks."""
    session = spark.newSession()
    session.conf.set(HOT_KEY_ROWS_SETTING, "100")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_warehouse(samples):
    return f"{samples}/sf0.001"


@pytest.fixture(scope="session")
def warehouse(samples):
    return f"{samples}/sf0.01"


@pytest.fixture(scope="session")
def large_warehouse(samples):
    return f"{samples}/sf0.1"


@pytest.fixture(scope="session")
def awkward_warehouse(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_warehouse(folder)
    return str(folder)
