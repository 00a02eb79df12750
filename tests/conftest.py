import os
import time

import pytest

# Timestamps collected to Python are rendered in the process zone; the jobs are UTC.
os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    from jobpulse.session import build_session
    session = build_session("jobpulse-tests", master="local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def scratch(spark):
    """A fresh folder under the session's checkpoint folder."""
    from jobpulse.session import new_scratch_dir
    return new_scratch_dir(spark, "test")
