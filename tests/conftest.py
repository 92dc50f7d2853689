"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from basketweave import build_session
from basketweave.plans import limits
from tests.support import tables

# Test inputs are too small to benefit from the optimising JIT compiler.
_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms4g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local Spark session that retries a failed task once, to mimic a cluster."""
    session = build_session(
        "local[8, 2]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _JAVA_OPTIONS,
            "spark.default.parallelism": "2",
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.maxPlanStringLength": "8000",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with limits low enough that tiny tables use the large-table code paths."""
    session = spark.newSession()
    for limit in (
        limits.BROADCAST_BYTES,
        limits.DICTIONARY_BYTES,
        limits.LITERAL_BYTES,
    ):
        session.conf.set(limit.key, "0")
    session.conf.set(limits.SERIAL_BYTES.key, "4000")
    session.conf.set(limits.TASK_BYTES.key, "16000")
    session.conf.set(limits.BASKET_COMBINATIONS.key, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request):
    """Run a test with both sessions. Limits select strategies and must never change results."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_tables():
    """Return the path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def training_tables():
    """Return the path to a sample dataset large enough for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Write small tables with nulls, duplicates, hot keys and edge-case items."""
    return tables.write(
        tmp_path_factory.mktemp("odd"), tables.generate_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Write an empty version of every table."""
    return tables.write(tmp_path_factory.mktemp("empty"), {})
