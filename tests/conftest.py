import os

import pytest

from gaugeflow.session import get_session


@pytest.fixture(scope="session")
def spark():
    s = get_session("local[4]", partitions=8, app="gaugeflow-tests")
    yield s


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ["TEST_DATA_DIR"]
    return root
