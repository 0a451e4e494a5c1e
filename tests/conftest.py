import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_folder(sf: str) -> str:
    """A folder of input tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` (nulls, copies, repeated keys)."""
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tidemart.session import build_session
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    s = build_session("local[4]", app_name="tidemart-tests", shuffle_partitions=4,
                      extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": checkpoints})
    yield s
    s.stop()
