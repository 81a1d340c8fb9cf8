"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starloom.plans.warehouse.star import Warehouse
from starloom.session import build_session
from starloom.sources.landing import LandingFolder
from tests.awkward import generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # Use a time zone far from UTC to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On tables this small, the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    # Allow one retry per task, because some tests inject task failures.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class DataDirs(dict):
    """Data directories keyed by dataset name. Only tests that use the sample datasets need ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        if "TEST_DATA_DIR" not in os.environ:
            pytest.fail(
                "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
                pytrace=False,
            )
        return str(
            Path(
                os.environ["TEST_DATA_DIR"],
                {"small": "sf0.001", "sample": "sf0.01", "large": "sf0.1"}[name],
            )
        )


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Provide sample data at three scale factors, a generated edge-case dataset and an empty dataset."""
    edge_case_tables = generate_edge_case_tables()
    return DataDirs(
        awkward=write_tables(tmp_path_factory.mktemp("awkward"), **edge_case_tables),
        empty=write_tables(
            tmp_path_factory.mktemp("empty"), **dict.fromkeys(edge_case_tables, [])
        ),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Simulate query plans for large tables by preventing automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
