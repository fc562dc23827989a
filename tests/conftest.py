import os
import tempfile

import pytest

from riskframe.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="riskframe-tests-", dir="/tmp")
    s = local_session(app="riskframe-tests", cores=8, checkpoint_dir=work)
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="riskframe-case-", dir="/tmp")
