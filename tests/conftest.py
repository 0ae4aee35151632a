import os
import tempfile
import uuid

import pytest
from pyspark.sql import SparkSession

TABLES = ["cme_analyses", "feed_responses", "cme_loaded", "run_requests", "threshold_rules"]


def data_dir(name: str) -> str:
    """A folder of test tables: sf0.001, sf0.01, sf0.1 or odd, under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def new_name() -> str:
    """A table name that no other test uses."""
    return f"t_{uuid.uuid4().hex}"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="obsload-tests-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("obsload-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="obsload-case-")
