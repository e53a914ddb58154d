import os
import tempfile

import pytest

from heatwave.session import build_session


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="heatwave-tests-", dir="/tmp")
    session = build_session("local[4]", shuffle_partitions=8, checkpoint_dir=f"{work}/checkpoints")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def work_dir(spark):
    from heatwave.session import checkpoint_root

    return tempfile.mkdtemp(prefix="case-", dir=checkpoint_root(spark))
