import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import made_up
from wearwatch.operators.blocks import BLOCK_ROWS_SETTING
from wearwatch.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local SparkSession that retries failed tasks, as a cluster would."""
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cutting_spark(spark):
    """SparkSession with a block size small enough to split even the short test series into multiple blocks."""
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_SETTING, "16")
    return session


@pytest.fixture(scope="session")
def small_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory, small_data):
    return made_up.write_edge_case_dataset(tmp_path_factory.mktemp("odd"), small_data)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory, small_data):
    return made_up.write_empty_dataset(tmp_path_factory.mktemp("empty"), small_data)


@pytest.fixture(scope="module")
def ahead():
    """Thread pool for running a module's slow Spark jobs concurrently, since small jobs spend most time waiting."""
    pool = ThreadPoolExecutor(max_workers=6)
    yield pool
    pool.shutdown(cancel_futures=True)
