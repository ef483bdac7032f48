"""Fixtures for the Spark session and the input table directories used to test the built-in queries."""

import os
import time
from pathlib import Path

import pytest

from rosterforge.scale.groups import MIN_HOT_ROWS_SETTING
from rosterforge.session import build_session
from rosterforge.sinks.warehouse import Warehouse
from tests.hostile import write_hostile_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps are converted to the Python process's local time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_overrides(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def small_groups_are_hot(set_conf):
    """Lower the hot-key threshold so that small tables exercise the skew-handling path."""
    set_conf({MIN_HOT_ROWS_SETTING: 2})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(folder)


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def hostile_dir(sample_dir, tmp_path_factory) -> str:
    return write_hostile_tables(tmp_path_factory.mktemp("hostile"), sample_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "hostile", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over sample, adversarial (edge cases and hot keys) and empty input tables."""
    if request.param == "hostile":
        request.getfixturevalue("small_groups_are_hot")
    return request.getfixturevalue(f"{request.param}_dir")
