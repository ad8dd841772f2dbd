import os
import tempfile

import pytest

from custodia import session as sessions
from custodia.session import build_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from the TEST_DATA_DIR variable."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="custodia-test-")
    session = build_session("local[4]", "custodia-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="custodia-case-")


@pytest.fixture()
def one_row_tasks(spark, monkeypatch):
    """Shuffles split as if a task could take only one row of a table."""
    monkeypatch.setattr(sessions, "TASK_ROWS", 1)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
