import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from streamgraph.session import local_session

    session = local_session(cores=8, shuffle_partitions=8, app="streamgraph-tests")
    yield session


@pytest.fixture(scope="session")
def small_dir():
    from oracle import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_dir():
    from oracle import data_dir

    return data_dir("sf0.01")
