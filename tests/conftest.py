import os
import tempfile

import pytest

from shelfline.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="shelfline-test-ckpt-")
    session = build_session("local[4]", extra={"spark.sql.shuffle.partitions": "4", "spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
