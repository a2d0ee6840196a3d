import os
import sys
from pathlib import Path

import pytest

REPO = str(Path(__file__).resolve().parents[1])
sys.path.insert(0, REPO)
# Python workers need the package too; they inherit this environment.
os.environ["PYTHONPATH"] = os.pathsep.join([REPO] + [x for x in os.environ.get("PYTHONPATH", "").split(os.pathsep) if x])

from matchlake.session import build_session

from samples import data_dir


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app_name="matchlake-tests", shuffle_partitions=8)
    s.sparkContext.setLogLevel("ERROR")
    s.conf.set("matchlake.asOf", "2026-07-01")  # the day that the sample tables end on
    yield s


@pytest.fixture(scope="session")
def data_root() -> Path:
    return data_dir()


@pytest.fixture
def scratch() -> Path:
    """A new folder for one test; tests never delete folders."""
    import tempfile
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
