import os

import pytest

from crashlens.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("crashlens-tests", master="local[4]", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def base_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
