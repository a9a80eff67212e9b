"""Start streaming queries, process their micro-batches as named loads, and await termination."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.keyed import shuffle_partitions
from tallyhouse.session import session_settings
from tallyhouse.sources.folders import Folder

# Takes a micro-batch and its load name. Returns False if it did not consume the batch.
BatchHandler = Callable[[DataFrame, str], bool | None]

_SMALL_STATE_PARTITIONS = 16
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"

# On a local filesystem, Spark's default checkpoint manager spawns several subprocesses per file commit.
_FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
_FS_FILE_MANAGER_CLASS = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
_POLL_SECONDS = 0.05


class StateSize(Enum):
    """State cardinality of a streaming aggregate, which determines its state store settings.

    Per-candidate state is small and uses few partitions, since each writes a file in every batch.
    Per-voter state is stored in RocksDB with changelog checkpointing, so only changes are uploaded.
    """

    PER_CANDIDATE = auto()
    PER_PERIOD = auto()
    PER_VOTER = auto()


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger settings for a streaming query.

    With an ``interval`` such as "5 seconds", the query runs until stopped. Otherwise it processes
    the available data and terminates; the next run resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def child(self, name: str) -> "Progress":
        """Return a copy that checkpoints to a subdirectory, since each query needs its own."""
        return replace(self, folder=f"{self.folder}/{name}")


def start_foreach_batch(
    stream_df: DataFrame, handler: BatchHandler, progress: Progress
) -> StreamingQuery:
    """Start a stateless query that passes each micro-batch to ``handler``."""
    return _start_query(stream_df, handler, progress, "append", {})


def start_aggregate(
    aggregate_df: DataFrame,
    handler: BatchHandler,
    progress: Progress,
    state_size: StateSize,
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a streaming aggregation that passes each micro-batch's output to ``handler``."""

    def handle_or_drain(batch_df: DataFrame, load: str) -> None:
        # State is committed as the batch is read, so even a replayed batch must be fully consumed.
        if handler(batch_df, load) is False:
            batch_df.write.format("noop").mode("append").save()

    # No-data micro-batches can only finalize windows, which only append mode waits for.
    settings = {_NO_DATA_BATCHES_KEY: str(output_mode == "append")}
    if state_size is StateSize.PER_CANDIDATE:
        num_partitions = min(shuffle_partitions(aggregate_df), _SMALL_STATE_PARTITIONS)
        settings["spark.sql.shuffle.partitions"] = str(num_partitions)
    elif state_size is StateSize.PER_VOTER:
        settings |= _LARGE_STATE_SETTINGS
    return _start_query(aggregate_df, handle_or_drain, progress, output_mode, settings)


def _start_query(
    stream_df: DataFrame,
    handler: BatchHandler,
    progress: Progress,
    output_mode: str,
    settings: dict[str, str],
) -> StreamingQuery:
    spark = stream_df.sparkSession
    if Folder(spark, progress.folder).is_local() and not spark.conf.get(
        _FILE_MANAGER_KEY, None
    ):
        settings = {**settings, _FILE_MANAGER_KEY: _FS_FILE_MANAGER_CLASS}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Losing the checkpoint resets batch IDs but also changes the query ID, so load names stay unique.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "streaming jobs need PySpark's pinned thread mode, the default"
            )
        handler(batch_df, f"{query_id}-{batch_id}")

    trigger = (
        {"processingTime": progress.interval}
        if progress.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with session_settings(spark, settings):
        return writer.start(checkpointLocation=progress.folder)


def is_first_batch(load: str) -> bool:
    """Return whether ``load`` is a query's first batch, which invalidates any earlier query's state."""
    return load.endswith("-0")


def start_all(queries: Iterable[StreamingQuery]) -> list[StreamingQuery]:
    """Collect queries as a generator starts them. If one fails to start, stop the others."""
    started: list[StreamingQuery] = []
    try:
        for query in queries:
            started.append(query)
    except BaseException:
        for query in started:
            query.stop()
        raise
    return started


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If any fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in running:
            query.stop()
