import os
from pathlib import Path

import pytest

from callaudit.session import build_session
from tests.helpers import Snapshot
from tests.made_up import EdgeCaseTables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone far from UTC to expose time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "8g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


def pytest_generate_tests(metafunc):
    """Parametrize end-to-end query tests over the datasets in `TEST_TABLES`, defaulting to the module's `TABLES`."""
    if "snapshot" in metafunc.fixturenames:
        dataset_names = os.environ.get("TEST_TABLES", metafunc.module.TABLES).split(",")
        metafunc.parametrize("snapshot", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def snapshot(request, spark, data_root, tmp_path_factory) -> Snapshot:
    """Return generated edge cases for `built-<seed>`, empty tables for `empty`, or else the named sample dataset."""
    dataset_type, _, seed = request.param.partition("-")
    if dataset_type not in ("built", "empty"):
        return Snapshot(data_root / request.param)
    tables = {
        name: rows if dataset_type == "built" else []
        for name, rows in EdgeCaseTables(seed).all().items()
    }
    return Snapshot(write_tables(tmp_path_factory.mktemp(dataset_type), **tables))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so tiny inputs stay spread across shuffle partitions, like large ones."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
