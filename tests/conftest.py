import os

import pytest

from tagtally.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(8, 8)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]
