import os
from pathlib import Path

import pytest

from studymart.session import build_session
from studymart.sources.warehouse import Warehouse
from tests import awkward

# Test queries are too short to benefit from the optimising (C2) JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a large UTC offset, as no result may depend on the time zone."""
    session = build_session(
        "tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a sample snapshot of about 135 learners."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_snapshot(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def snapshot_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
