import os

import pytest

from geotide.session import build_session


@pytest.fixture(scope="session")
def spark():
    return build_session("local[4]", app="geotide-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root):
    return os.path.join(data_root, "sf0.001")
