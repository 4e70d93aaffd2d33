"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tessitura-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tessitura-test-")


def _exchanges(node):
    """The shuffle exchanges of an executed plan."""
    name = node.getClass().getSimpleName()
    if name == "ShuffleExchangeExec":
        yield node
    inner = "executedPlan" if name == "AdaptiveSparkPlanExec" else "plan" if name.endswith("QueryStageExec") else None
    children = node.children()
    for child in [getattr(node, inner)()] if inner else [children.apply(i) for i in range(children.size())]:
        yield from _exchanges(child)


@pytest.fixture()
def shuffled():
    """Runs a frame and sums a metric over its shuffles: ``shuffleRecordsWritten`` or ``dataSize``."""

    def run(df, metric: str = "shuffleRecordsWritten") -> int:
        df.collect()
        return sum(e.metrics().apply(metric).value() for e in _exchanges(df._jdf.queryExecution().executedPlan()))

    return run
