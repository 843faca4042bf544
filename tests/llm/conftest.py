import os

import pytest


@pytest.fixture(scope="session")
def sf_large():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
