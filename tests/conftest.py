"""Shared pytest fixtures for Spark sessions and test data."""

import pytest
from pyspark.sql import SparkSession

from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_export, create_skew_test_session
from tillhouse import build_session


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def skewed(spark) -> SparkSession:
    return create_skew_test_session(spark)


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> str:
    return write_export(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
