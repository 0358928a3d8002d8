import os
from pathlib import Path

import pytest

from riskloom.session import create_session, settings
from riskloom.staging import ROWS_PER_TASK_SETTING

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_session(
        "riskloom tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def foreign_time_zone(spark):
    """Use a session time zone far from UTC, since results must be in UTC regardless of this setting."""
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")


@pytest.fixture
def small_tasks(spark):
    """Lower the rows-per-task limit so that operators split small inputs across tasks."""
    with settings(spark, {ROWS_PER_TASK_SETTING: "40"}):
        yield


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
