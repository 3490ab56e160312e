import os
import tempfile

import pytest
from exports import data_root

from keyranges.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app_name="keyranges-tests")
    if not session.conf.get("keyranges.output.dir", None):
        session.conf.set("keyranges.output.dir", tempfile.mkdtemp(prefix="keyranges-out-"))
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
