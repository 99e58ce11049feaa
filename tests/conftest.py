import os

import pytest

from fleetrisk.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="fleetrisk-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    yield s
