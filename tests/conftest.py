import os
import tempfile

import pytest

from dugout.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(DATA_ROOT, sf)


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = build_session(
        "dugout-tests", master="local[8]",
        extra_conf={"spark.sql.shuffle.partitions": "8",
                    "spark.checkpoint.dir": os.path.join(work, "checkpoints"),
                    "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
