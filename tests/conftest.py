"""Fixtures for the shared SparkSession and the sample tables under TEST_DATA_DIR."""

import os
from pathlib import Path

import pytest

from quarterlens import Settings
from quarterlens.session import build_session
from quarterlens.sources.storage import Location
from quarterlens.sources.tables import create_local_dataframe

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    config = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # A half-hour UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def untidy_sample(sample) -> str:
    """Return the path of the sample with extra nulls and duplicate rows, falling back to the regular sample."""
    dirty_dir = Path(sample).with_name("odd")
    return str(dirty_dir) if dirty_dir.exists() else sample


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and tuples."""
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path / "out"))


@pytest.fixture
def lasting(folder) -> Settings:
    """Return settings with a fixed output directory, so a job's output persists across runs."""
    return Settings(output_dir=folder.path)
