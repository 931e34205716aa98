"""Shared fixtures: a local SparkSession and the sample table directories under TEST_DATA_DIR."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from datalathe.jobs.output import Output
from datalathe.operators import joins
from datalathe.runtime import build_session, create_literal_table, session_settings
from datalathe.sources.tables import SCHEMAS


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR must name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(sample_folder) -> str:
    return str(sample_folder / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(sample_folder) -> str:
    return str(sample_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_tables(sample_folder) -> str:
    """Return the sample data directory for models that need a few thousand training rows."""
    return str(sample_folder / "sf0.1")


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return lambda rows, schema: create_literal_table(spark, rows, schema)


@pytest.fixture
def tables_folder(spark, tmp_path):
    """Return a function that writes lists of dicts as Parquet tables and returns their directory. Missing keys are null."""

    def write_tables(**tables: list[dict]) -> str:
        for name, rows in tables.items():
            schema = to_arrow_schema(
                StructType.fromDDL(SCHEMAS[name]), timestamp_utc=False
            )
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


@pytest.fixture
def out(spark, tmp_path) -> Output:
    return Output(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force the large-input code paths: hot-key handling, no full-table broadcasts and no partition coalescing."""
    monkeypatch.setattr(joins, "HOT_ROWS", 1)
    settings = {
        joins.BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
