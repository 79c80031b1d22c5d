import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    from tillpoint.session import build_session

    scratch = tempfile.mkdtemp(prefix="tillpoint-test-")
    session = build_session("local[4]", shuffle_partitions=4, checkpoint_dir=os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small():
    return data_root() + "/sf0.01"


@pytest.fixture(scope="session")
def sf_tiny():
    return data_root() + "/sf0.001"


@pytest.fixture(scope="session")
def odd_dir():
    path = data_root() + "/odd"
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root()), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows table folder next to the scale folders")
    return path
