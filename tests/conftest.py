"""Shared Spark session and table folders for the test suite.

TEST_DATA_DIR names the folder that holds the sf0.001, sf0.01 and sf0.1 table
sets (and the small `odd` set with nulls and repeated rows).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("claimguard-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimguard-ckpt-"))
    yield session


@pytest.fixture()
def scratch():
    """A fresh folder for a test's outputs."""
    return tempfile.mkdtemp(prefix="claimguard-test-")
