import os
from pathlib import Path

import pytest

from payledger.plans.books import JobContext
from payledger.session import build_session
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.stage.maxConsecutiveAttempts": "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of the test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing so that small inputs are partitioned like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def books_with(spark, tmp_path_factory):
    """Return a factory that builds a `JobContext` from rows. Contexts in a test share one store."""
    store_dir = tmp_path_factory.mktemp("store")

    def make_context(**tables: list[dict]) -> JobContext:
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **tables)
        return JobContext.from_folders(spark, data_dir, str(store_dir))

    return make_context
