"""Shared fixtures, including a local Spark session with dummy keys and a temp checkpoint dir."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.governance.keys import Keys
from orderloom.governance.sql import SAMPLE_KEYS
from orderloom.session import build_session
from orderloom.sources.files import Location
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # All keys are dummy values for testing.
    secrets = {**SAMPLE_KEYS, "encryption": "test-encryption-key"}
    settings = {
        f"spark.orderloom.secret.{purpose}": key for purpose, key in secrets.items()
    }
    settings["spark.checkpoint.dir"] = str(tmp_path_factory.mktemp("scratch"))
    session = build_session("orderloom-tests", local_cores=4, settings=settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001 and sf0.01", pytrace=False
        )
    return Path(data_dir)


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def keys(spark: SparkSession) -> Keys:
    return Keys.from_settings(spark)


@pytest.fixture
def without_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcasts to exercise the shuffle joins used for large tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield
