"""Shared fixtures for the Spark session and test tables."""

from __future__ import annotations

import pytest

from aerolake.plans.lake import Lake
from aerolake.session import build_session
from tests import odd_tables
from tests.comparison import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # Use only the C1 JIT compiler, which is fastest for the thousands of tiny jobs that the tests run.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={scratch_dir}"
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": java_options,
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture(scope="session")
def folders(tmp_path_factory):
    """Return input directories for the ``sample`` data, generated edge cases (``odd``), and ``empty`` tables."""
    return {
        "sample": data_dir("sf0.001"),
        "odd": odd_tables.write(
            tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
        ),
        "empty": odd_tables.write(tmp_path_factory.mktemp("empty"), {}),
    }
