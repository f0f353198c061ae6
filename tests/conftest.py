import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shopfloor.session import WORK_KEY, build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        master="local[4]", app_name="shopfloor-tests", shuffle_partitions=8,
        extra_conf={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.conf.set(WORK_KEY, tempfile.mkdtemp(prefix="shopfloor-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
