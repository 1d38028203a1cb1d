import os
import tempfile

import pytest

from subscriber_analytics.session import build_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="subscriber-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
               "spark.driver.memory": "4g"})
    yield session
    session.stop()
