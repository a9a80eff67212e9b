"""Read a recorded election: tables, topics and raw inputs as ``<name>.parquet`` in one folder."""

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import schemas
from tallyhouse.functions.times import utc_literal
from tallyhouse.operators.footprint import ordinal
from tallyhouse.session import session_settings
from tallyhouse.sources.tables import stream_parquet

# Both tally topics are recorded in one table, distinguished by the ``topic`` column.
TABLE_SCHEMAS = {
    "candidates": schemas.CANDIDATE,
    "voters": schemas.VOTER,
    "votes": schemas.VOTE,
    "ballots": schemas.BALLOT,
    "candidate_responses": schemas.CANDIDATE_RESPONSE,
    "voter_responses": schemas.RESPONSE,
    "profile_lines": schemas.LANDED_LINE,
    "voter_messages": schemas.MESSAGE,
    "vote_messages": schemas.MESSAGE,
    "tally_messages": schemas.record(schemas.MESSAGE, topic=schemas.TEXT),
}

_TOPIC_TABLES = {
    schemas.VOTERS_TOPIC: "voter_messages",
    schemas.VOTES_TOPIC: "vote_messages",
    schemas.CANDIDATE_TALLY_TOPIC: "tally_messages",
    schemas.GENDER_TALLY_TOPIC: "tally_messages",
}

# Spark ignores files whose names start with an underscore, so this filter matches nothing.
_MATCH_NO_FILES_OPTIONS = {"pathGlobFilter": "_"}


class Recording:
    """Read-only access to a recorded election. Each table may be a file or a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self._folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table listed in ``TABLE_SCHEMAS``."""
        return self._spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str, **options: str) -> DataFrame:
        """Stream a table listed in ``TABLE_SCHEMAS`` without copying its files."""
        return stream_parquet(
            self._spark, self.path(table), TABLE_SCHEMAS[table], options
        )

    def topic(self, name: str) -> "RecordedTopic":
        """Return a source for one of the four recorded topics."""
        return RecordedTopic(self, name)

    def with_restart(
        self, table: str, split_col: str, run: Callable[["Recording"], None]
    ) -> None:
        """Simulate stopping and restarting a job that streams ``table``, without copying data.

        ``run`` is called twice: first with the rows up to the midpoint of ``split_col``'s range,
        then with all rows available. Prefer a numeric split column where the job allows it, so
        that each run can skip the other's row groups.
        """
        df = self.read(table)
        ordinal_col = ordinal(df, split_col)
        min_ordinal, max_ordinal = df.agg(
            F.min(ordinal_col), F.max(ordinal_col)
        ).first()
        in_second_half = ordinal_col > ((min_ordinal or 0) + (max_ordinal or 0)) // 2
        # Only half of the file splits have matching rows in each run, so double the split count.
        num_splits = 2 * self._spark.sparkContext.defaultParallelism
        with session_settings(
            self._spark, {"spark.sql.files.minPartitionNum": str(num_splits)}
        ):
            for num_available in (1, 2):
                run(
                    _ReplaySource(
                        self._spark, self._folder, [in_second_half], num_available
                    )
                )

    def stopped_at(self, cutoff_times: Sequence[datetime]) -> list["Recording"]:
        """Return a snapshot of the topics just before each cutoff time, then the full recording.

        ``cutoff_times`` must be ascending. A stream over one snapshot can resume on a later one.
        """
        boundaries = [
            F.col("msg_time") >= utc_literal(cutoff) for cutoff in cutoff_times
        ]
        return [
            _ReplaySource(self._spark, self._folder, boundaries, n + 1)
            for n in range(len(boundaries) + 1)
        ]


class _ReplaySource(Recording):
    """Streams each segment between ``boundaries`` from a separate file source.

    Only the first ``num_available`` sources match any files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        boundaries: Sequence[Column],
        num_available: int,
    ):
        super().__init__(spark, folder)
        self._cuts = boundaries
        self._arrived = num_available

    def stream(self, table: str, **options: str) -> DataFrame:
        stream_table = super().stream

        def stream_segment(index: int) -> DataFrame:
            filter_options = {} if index < self._arrived else _MATCH_NO_FILES_OPTIONS
            return stream_table(table, **options, **filter_options).filter(
                self._between_cuts(index)
            )

        return reduce(DataFrame.union, map(stream_segment, range(len(self._cuts) + 1)))

    def _between_cuts(self, index: int) -> Column:
        past_boundary = [F.lit(True), *self._cuts, F.lit(False)]
        return past_boundary[index] & ~past_boundary[index + 1]


class RecordedTopic:
    """A ``TopicSource`` that replays recorded messages with their original partition and offset."""

    def __init__(self, recording: Recording, name: str):
        self.name = name
        self._recording = recording
        self._table = _TOPIC_TABLES[name]

    def read(self) -> DataFrame:
        """Read all recorded messages."""
        return self._own(self._recording.read(self._table))

    def stream(
        self, tolerate_loss: bool = False, since: datetime | None = None
    ) -> DataFrame:
        """Stream all recorded messages."""
        return self._own(
            self._recording.stream(self._table, ignoreMissingFiles=str(tolerate_loss))
        )

    def _own(self, messages: DataFrame) -> DataFrame:
        if "topic" not in messages.columns:
            return messages
        return messages.filter(F.col("topic") == self.name).drop("topic")


def read_tables(spark: SparkSession, folder: str, *tables: str) -> list[DataFrame]:
    """Read the named tables from the recording in ``folder``."""
    recording = Recording(spark, folder)
    return [recording.read(table) for table in tables]
