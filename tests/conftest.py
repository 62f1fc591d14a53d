import os

import pytest

from adfold.session import local_session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf(data_dir):
    """The small scale folder most tests read."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = local_session(cores=4, shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir():
        # tests run on one machine, so a local checkpoint folder is what the cluster setting names
        s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def table_set(request, data_dir):
    """A normal table set and the one with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_dir, request.param)
