"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from ledgerloom.plans import staging
from ledgerloom.session import build_session
from tests.awkward_books import build_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "2m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root folder containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        spark, tmp_path_factory.mktemp("awkward"), **build_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create an empty folder whose name needs escaping in both URIs and glob patterns."""
    folder = tmp_path / "my {books} 100%+é"
    folder.mkdir()
    return folder


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Return a session that forces large-table plans: no broadcasts or partition coalescing."""
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(staging, "TASK_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session
