import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root(sf: str) -> str:
    """Folder of one scale of the marketplace tables, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("loomstar-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        # Tests run on a single machine, so a private scratch folder stands in for the
        # cluster's shared checkpoint folder.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="loomstar-test-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="loomstar-run-")
