import os
import sys
from pathlib import Path

import pytest

ROOT = Path(__file__).resolve().parents[1]
if str(ROOT) not in sys.path:
    sys.path.insert(0, str(ROOT))

from salescope.session import local_session  # after the path setup above


@pytest.fixture(scope="session")
def spark():
    session = local_session("salescope-tests", cores="4", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given, there is no default."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
