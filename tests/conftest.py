"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables at each scale."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from prodrome.session import build_session
from prodrome.sources.dataset import Dataset
from tests import clinic

pytest.register_assert_rewrite("tests.support")

_VERBOSE_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
    "SparkListenerJobStart",
    "SparkListenerStageSubmitted",
    "SparkListenerStageCompleted",
    "SparkListenerTaskStart",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Some tests count scans and rows in the event log.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_VERBOSE_EVENTS),
        "spark.sql.ui.explainMode": "simple",
        "spark.python.unix.domain.socket.enabled": "true",
        # Results must not depend on the session time zone or on Arrow batch boundaries.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def get_sample_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def clinic_dir(spark, tmp_path_factory) -> str:
    return clinic.write_data_dir(tmp_path_factory.mktemp("clinic"))


@pytest.fixture(scope="session")
def clinic_data(spark, clinic_dir) -> Dataset:
    return Dataset(spark, clinic_dir)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
