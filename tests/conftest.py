import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from seqgrid.session import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return local_session(cores=8, shuffle_partitions=8, app="seqgrid-tests",
                         checkpoint_dir=str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
