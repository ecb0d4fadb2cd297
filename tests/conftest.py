import os

import pytest

from cropwatch.runtime import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session(app_name="cropwatch-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    checkpoint_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path) -> str:
    return str(tmp_path)
