import os
import tempfile

import pytest

from baobab.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="baobab-tests-", dir="/tmp")
    session = build_session("local[*]", shuffle_partitions=8, checkpoint_dir=work)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    return os.path.join(data_root, "odd")
