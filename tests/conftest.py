"""Shared fixtures: one Spark session for all tests, and their input and output directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators import footprint
from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.store import Store
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming.runner import Progress
from tests.odd_election import write_edge_case_election

# The tests run many tiny jobs, where JIT optimisation, large pages and extra files only add overhead.
_FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_SMALL_JOB_SETTINGS = {
    "spark.buffer.pageSize": "1m",
    "spark.default.parallelism": "3",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with a DST gap during the election, which must not affect results.

    Failed tasks are retried, as on a cluster.
    """
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{_FAST_JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "OFF",
            **_SMALL_JOB_SETTINGS,
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def recordings() -> Path:
    """Return the directory that holds the recorded elections sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_election(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_election(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["recorded", "odd"])
def data(request: pytest.FixtureRequest, recordings: Path, odd_election: str) -> str:
    """Parametrize a test over the largest recorded election and the edge-case election."""
    return odd_election if request.param == "odd" else str(recordings / "sf0.1")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    """Force large-data query plans by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(footprint, "BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> Workspace:
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def store(spark: SparkSession, out: Workspace) -> Store:
    return Store.open(spark, out.path("store"))


@pytest.fixture
def database_url(tmp_path: Path) -> str:
    """Return the URL of an empty Derby database embedded in the session's JVM (no server or port)."""
    return f"jdbc:derby:memory:{tmp_path.name};create=true"


@pytest.fixture
def progress(out: Workspace) -> Progress:
    return Progress(out.path("progress"))
