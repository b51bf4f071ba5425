"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadstead.operators.joins import BROADCAST_LIMIT_CONF_KEY
from roadstead.runtime import CHECKPOINT_DIR_CONF_KEY
from roadstead.sources.warehouse import Warehouse
from tests.awkward_archive import write_edge_case_archive
from tests.local_session import create_local_session

_UNLOGGED_EVENTS = (
    "SparkListenerTaskStart",
    "SparkListenerTaskEnd",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """A session whose time zone has DST and a 45-minute offset, which must not affect results."""
    config = {
        "spark.sql.session.timeZone": "Pacific/Chatham",
        CHECKPOINT_DIR_CONF_KEY: str(tmp_path_factory.mktemp("checkpoints")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(_UNLOGGED_EVENTS),
    }
    return create_local_session("tests", config)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The directory containing the sample archives."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def archive(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The smallest sample archive with edge-case rows added."""
    archive_dir = tmp_path_factory.mktemp("archive")
    write_edge_case_archive(data_dir / "sf0.001", archive_dir)
    return str(archive_dir)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """An empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings and restore them after the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Disable partition coalescing and broadcast joins to exercise large-data code paths."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(BROADCAST_LIMIT_CONF_KEY, -1)
