import os
import tempfile

import pytest

from kalends.session import get_spark


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="kalends-tests-")
    session = get_spark("kalends-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
