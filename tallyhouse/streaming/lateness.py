"""Detection of votes that exceed the allowed lateness for a time-bounded count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import MINUTE
from tallyhouse.operators.messages import decode_votes
from tallyhouse.reports.delivery import find_late_votes
from tallyhouse.schemas import LONG, POSITION_COLUMNS, TIME, record
from tallyhouse.session import cached
from tallyhouse.sources.tables import Table
from tallyhouse.sources.topics import TopicSource
from tallyhouse.streaming.runner import Progress, is_first_batch, start_foreach_batch

MAX_EVENT_TIME_SCHEMA = record(msg_partition=LONG, voting_time=TIME)

_MIN_OFFSET_SENTINEL = -(2**63)


def start_late_votes(
    votes_topic: TopicSource,
    late_votes_table: Table,
    state_table: Table,
    progress: Progress,
    allowed_lateness_seconds: int = MINUTE,
) -> StreamingQuery:
    """Stream the results of ``find_late_votes`` to ``late_votes_table``.

    ``state_table`` stores the maximum event time per partition (``MAX_EVENT_TIME_SCHEMA``).
    A watermark is not sufficient: it is shared by all partitions and advances only between batches.
    Each saved time is added to the next batch as a sentinel event that sorts before all others.
    """
    fields = ("voter_id", "candidate_id", "voting_time")
    events_df = decode_votes(votes_topic.stream(), *fields).dropna(subset="voting_time")

    def write_late_votes(batch_df: DataFrame, load: str) -> None:
        combined_df = batch_df
        if not is_first_batch(load):
            state_df = state_table.read().withColumn(
                "msg_offset", F.lit(_MIN_OFFSET_SENTINEL)
            )
            combined_df = batch_df.unionByName(state_df, allowMissingColumns=True)
        max_times_df = combined_df.groupBy("msg_partition").agg(
            F.max("voting_time").alias("voting_time")
        )
        with cached(batch_df):
            late_votes_table.append(
                find_late_votes(combined_df, allowed_lateness_seconds), load
            )
            state_table.replace(max_times_df, load)

    return start_foreach_batch(
        events_df.select(*POSITION_COLUMNS, *fields), write_late_votes, progress
    )
