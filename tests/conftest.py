import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from cardwatch.session import configure, local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session("cardwatch-tests", shuffle_partitions=8)
    yield configure(session)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")
