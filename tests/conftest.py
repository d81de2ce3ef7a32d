import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from carepulse.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", "carepulse-tests", shuffle_partitions=4,
                      extra_conf={"spark.ui.showConsoleProgress": "false"})
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="carepulse-tests-"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def testdata():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def out_dir(tmp_path):
    return str(tmp_path / "out")
