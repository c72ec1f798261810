from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from shipcheck.session import RECOMMENDED_CONF


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]").appName("shipcheck-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g"))
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    # Tests run without a cluster checkpoint folder, so they bring their own.
    builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="shipcheck-ckpt-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")
