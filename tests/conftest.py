import os
import tempfile

import pytest

from scholarisk.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        app_name="scholarisk-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.checkpoint.dir": tempfile.mkdtemp(prefix="scholarisk-test-ckpt-"),
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
