import os

import pytest

from dialhouse.session import SCRATCH_SETTING, build_session
from dialhouse.warehouse.table import Warehouse
from tests.helpers import open_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession whose time zone is neither UTC nor local, so code that depends on it fails tests."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*, 2]",
        "spark.driver.memory": "4g",
        # No test runs long enough to benefit from the JVM's optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "3",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.ui.showConsoleProgress": "false",
        SCRATCH_SETTING: str(tmp_dir / "scratch"),
    }
    session = build_session("dialhouse tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def snapshot():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(snapshot):
    with open_snapshot(snapshot) as connection:
        yield connection


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)
