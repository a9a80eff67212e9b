"""Fault injection helpers for tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession


class SimulatedCrash(Exception):
    """Raised to simulate the process being killed."""


def crash(*_arguments) -> None:
    raise SimulatedCrash("killed on purpose")


@contextmanager
def killed_at(owner: object, method: str) -> Iterator[None]:
    """Patch ``method`` on ``owner`` to crash, and assert that the block fails with that crash."""
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="killed on purpose"
    ):
        patch.setattr(owner, method, crash)
        yield


def delete_last_commit(workspace: Path) -> None:
    """Delete each stream's last checkpoint commit, so its last batch is replayed as after a crash."""
    commit_dirs = list(workspace.rglob("commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(int(entry.name) for entry in commit_dir.glob("[0-9]*"))
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def drop_cached_blocks(spark: SparkSession) -> None:
    """Simulate executor loss by dropping every cached block without notifying the session."""
    persisted_rdds = spark.sparkContext._jsc.getPersistentRDDs()
    assert persisted_rdds
    for rdd_id in persisted_rdds:
        spark.sparkContext._jsc.env().blockManager().master().removeRdd(rdd_id, True)


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task's first attempt fail after emitting its output."""

    def yield_then_fail(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)
