"""Match the voter and vote streams to track registration-to-vote conversion and latency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import HOUR, MICROS_PER_SECOND, millis_between
from tallyhouse.operators.footprint import BatchKeyStats, with_ordinal
from tallyhouse.operators.intervals import count_following_events
from tallyhouse.operators.keyed import detect_hot_keys
from tallyhouse.schemas import ARRIVAL_ORDER, POSITION_COLUMNS
from tallyhouse.session import materialize
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.topics import TopicSource
from tallyhouse.streaming.changelog import append_revision
from tallyhouse.streaming.runner import Progress, start_foreach_batch


def start_registration_matching(
    voters_topic: TopicSource,
    votes_topic: TopicSource,
    arrivals: ParquetTable,
    changelog: ParquetTable,
    progress: Progress,
    window_seconds: int = HOUR,
) -> StreamingQuery:
    """For each voter message, count votes with the same key in the following ``window_seconds``.

    A stream-stream join would emit every matching pair, process a hot key in a single task and
    drop events behind the watermark. Instead, keys and timestamps from both topics are stored in
    ``arrivals``, and each batch recomputes only the registrations it can affect. Either topic
    may lag by any amount. The ``changelog`` is keyed by message partition and offset. Partition
    ``arrivals`` by ``is_vote`` so that each topic's rows are scanned once per batch.
    """
    window_micros = window_seconds * MICROS_PER_SECOND

    def stream_message_keys(topic: TopicSource, is_vote: bool) -> DataFrame:
        messages_df = topic.stream().dropna(subset="msg_key")
        return messages_df.select(
            *ARRIVAL_ORDER, "msg_key", F.lit(is_vote).alias("is_vote")
        )

    def update_matches(batch_df: DataFrame, load: str) -> None:
        arrivals.append(with_ordinal(batch_df, "msg_time"), load)
        batch_stats = BatchKeyStats(arrivals.read_load(load), "msg_key")
        in_window_df = batch_stats.overlapping(
            arrivals.read(), before=window_micros, after=window_micros
        )
        same_key_df = batch_stats.sharing_keys(in_window_df)
        voters_df = materialize(
            batch_stats.overlapping(
                same_key_df.filter("NOT is_vote"), before=window_micros
            )
        )
        votes_df = BatchKeyStats(voters_df, "msg_key").sharing_keys(
            same_key_df.filter("is_vote")
        )
        votes_df = materialize(votes_df.distinct())
        hot_keys = detect_hot_keys(voters_df.unionByName(votes_df), ["msg_key"])
        matches_df = count_following_events(
            voters_df, votes_df, "msg_key", "msg_time", window_seconds, hot_keys
        ).select(
            *POSITION_COLUMNS,
            "msg_key",
            F.col("msg_time").alias("registered_at"),
            "matches",
            F.col("first_match").alias("first_vote_at"),
            millis_between(F.col("msg_time"), F.col("first_match")).alias("wait_ms"),
        )
        append_revision(changelog, matches_df, load)

    combined_df = stream_message_keys(voters_topic, False).unionByName(
        stream_message_keys(votes_topic, True)
    )
    return start_foreach_batch(combined_df, update_matches, progress)
