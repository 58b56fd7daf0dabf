"""Shared fixtures: one local Spark session and the folder of sample tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1``; tests that read sample tables use its smallest scale.
"""

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from postwatch.tables import prepare_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="postwatch-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    prepare_session(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
