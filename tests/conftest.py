"""Shared fixtures: one local Spark session, the test-data folder and small extracts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from taskpulse.sources.schemas import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("taskpulse-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        configured = session.conf.get("spark.checkpoint.dir", None)
        session.sparkContext.setCheckpointDir(
            configured or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_extract(spark, folder: str, rows: dict[str, list[tuple]]) -> str:
    """Write a small extract: every table with its declared schema, rows where given."""
    for table, schema in SCHEMAS.items():
        spark.createDataFrame(rows.get(table, []), schema).write.mode("overwrite") \
            .parquet(f"{folder}/{table}.parquet")
    return folder
