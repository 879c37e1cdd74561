import os
import tempfile

import pytest

from roadpulse.session import build_session


def data_dir(scale: str) -> str:
    """Folder of one scale's tables, below the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    extra = {}
    from pyspark import SparkConf
    if not SparkConf().get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="rp-test-")
    session = build_session("local[4]", shuffle_partitions=8, extra=extra)
    yield session


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
