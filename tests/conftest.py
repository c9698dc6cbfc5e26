import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from tagflow.session import build_session  # noqa: E402


@pytest.fixture(scope="session")
def spark():
    # Checkpoints go to the session's spark.checkpoint.dir; the library makes a local folder
    # only when the session names none.
    s = build_session("local[4]", shuffle_partitions=4)
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="tagflow-test-")
