import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from repotrace.session import build_session
    scratch = tempfile.mkdtemp(prefix="repotrace-tests-")
    session = build_session("local[4]", app_name="repotrace-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": scratch + "/shared",
                                   "spark.sql.warehouse.dir": scratch + "/warehouse",
                                   "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
