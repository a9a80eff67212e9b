"""Streaming tallies: running totals over the votes topic, published as they change.

Each tally message holds its group's cumulative total, so the latest message per group is the
current total and duplicate delivery is harmless.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import to_instant, utc_literal
from tallyhouse.operators.constraints import conform_to_schema
from tallyhouse.operators.keyed import join_null_safe
from tallyhouse.operators.messages import decode_votes, encode_totals
from tallyhouse.operators.tallies import (
    compute_combined_tallies,
    compute_candidate_tally,
    compute_gender_tally,
)
from tallyhouse.schemas import (
    CANDIDATE_GROUP,
    GENDER_GROUP,
    POSITION_COLUMNS,
    TRACED_MESSAGE,
    VOTE_EVENT,
)
from tallyhouse.session import cached
from tallyhouse.sources.message_log import after_offsets
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.topics import Topic, TopicSource
from tallyhouse.streaming.changelog import start_changelog
from tallyhouse.streaming.runner import Progress, StateSize, start_aggregate

ALLOWED_LATENESS = "1 minute"


def with_event_time(events: DataFrame, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Add ``event_time``, the voting time as an instant, with a watermark."""
    timed_events = events.withColumn("event_time", to_instant(F.col("voting_time")))
    return timed_events.withWatermark("event_time", lateness)


def _build_vote_dedup_key() -> Column:
    """Build the deduplication key that uniquely identifies a recorded vote across resends.

    The key is the voter ID, falling back to the source row that intake recorded as the origin.
    A message with neither is indistinguishable from a separate vote with the same values, so it
    is keyed by its position in the topic.
    """
    origin_key = F.to_json(F.struct("msg_origin", "candidate_id", "voting_time"))
    fallback_key = F.when(
        F.isnull("msg_origin"), F.to_json(F.struct(*POSITION_COLUMNS))
    ).otherwise(origin_key)
    return F.struct("voter_id", F.when(F.isnull("voter_id"), fallback_key))


def _stream_vote_events(
    votes_topic: TopicSource, tolerate_loss: bool, ignore_resends: bool, *fields: str
) -> tuple[DataFrame, StateSize]:
    """Return the stream of vote events to count and the state size that the query needs."""
    messages = votes_topic.stream(tolerate_loss)
    if not ignore_resends:
        return (
            with_event_time(decode_votes(messages, *fields, "voting_time")),
            StateSize.PER_CANDIDATE,
        )
    events = decode_votes(
        conform_to_schema(messages, TRACED_MESSAGE, {}),
        *fields,
        "voting_time",
        "voter_id",
    )
    keyed_events = events.select(
        *fields, "voting_time", _build_vote_dedup_key().alias("identity")
    )
    # The watermark column is not part of the key, so duplicates are detected however late they arrive.
    return (
        with_event_time(keyed_events.dropDuplicates(["identity"])),
        StateSize.PER_VOTER,
    )


def start_live_tallies(
    votes_topic: TopicSource,
    candidate_topic: Topic,
    gender_topic: Topic,
    progress: Progress,
    tolerate_loss: bool = True,
    ignore_resends: bool = False,
) -> StreamingQuery:
    """Publish the totals per candidate, and per candidate and voter gender.

    Late messages are never dropped: neither tally groups by time, so the watermark only reports
    event-time progress. Parsing dominates the cost, so one query feeds both tallies. They resume
    from the same checkpoint, and a failure to publish either fails the query.

    With ``ignore_resends``, votes resent by intake are deduplicated and counted once.
    """

    def publish(batch: DataFrame, load_id: str) -> bool:
        def publish_totals(
            topic: Topic, group_columns: Sequence[str], predicate: str
        ) -> bool:
            totals = batch.filter(predicate).select(*group_columns, "votes")
            return topic.publish(encode_totals(totals, group_columns), load_id)

        with cached(batch):
            candidate_published = publish_totals(
                candidate_topic, CANDIDATE_GROUP, "NOT by_gender"
            )
            gender_published = publish_totals(gender_topic, GENDER_GROUP, "by_gender")
        return candidate_published or gender_published

    events, state_size = _stream_vote_events(
        votes_topic, tolerate_loss, ignore_resends, *GENDER_GROUP, "vote"
    )
    return start_aggregate(
        compute_combined_tallies(events), publish, progress, state_size
    )


def start_candidate_tally(
    votes_topic: TopicSource,
    topic: Topic,
    progress: Progress,
    tolerate_loss: bool = True,
    ignore_resends: bool = False,
) -> StreamingQuery:
    """Run only the candidate tally of ``start_live_tallies``, to stop and recover it independently."""
    fields = (*CANDIDATE_GROUP, "vote")
    events, state_size = _stream_vote_events(
        votes_topic, tolerate_loss, ignore_resends, *fields
    )
    messages = encode_totals(compute_candidate_tally(events), CANDIDATE_GROUP)
    return start_aggregate(messages, topic.publish, progress, state_size)


def start_gender_tally(
    votes_topic: TopicSource,
    topic: Topic,
    progress: Progress,
    tolerate_loss: bool = True,
    ignore_resends: bool = False,
) -> StreamingQuery:
    """Run only the gender tally of ``start_live_tallies``, to stop and recover it independently."""
    events, state_size = _stream_vote_events(
        votes_topic, tolerate_loss, ignore_resends, *GENDER_GROUP
    )
    messages = encode_totals(compute_gender_tally(events), GENDER_GROUP)
    return start_aggregate(messages, topic.publish, progress, state_size)


def start_tally_from_backlog(
    votes_topic: TopicSource,
    cutover_time: datetime,
    backlog: ParquetTable,
    candidate_topic: Topic,
    progress: Progress,
) -> StreamingQuery:
    """Recover the candidate tally after its state is lost.

    Messages that arrived before ``cutover_time``, a UTC time in the past, are backfilled in one
    batch into ``backlog``, which also records the offsets at which each partition resumes. The
    stream starts there, counts all other messages, and publishes the sum of the backfilled and
    streaming totals.
    """
    fields = (*CANDIDATE_GROUP, "vote")
    is_before_cutover = F.col("msg_time") < utc_literal(cutover_time)
    backfill_load_id = f"before-{cutover_time:%Y%m%dT%H%M%S.%f}"
    if backlog.load_count() and not backlog.has_load(backfill_load_id):
        raise ValueError(
            "the stored backlog ends at another handover; use that or a new table"
        )
    backfill_messages = votes_topic.read().withColumn(
        "msg_value", F.when(is_before_cutover, F.col("msg_value"))
    )
    totals = (
        decode_votes(backfill_messages, *fields)
        .groupBy("msg_partition", is_before_cutover.alias("counted"), *CANDIDATE_GROUP)
        .agg(
            F.sum("vote").alias("votes"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    backlog.append(
        totals.withColumn("handover", utc_literal(cutover_time)), backfill_load_id
    )
    backlog_totals = read_backlog_totals(backlog)
    candidate_topic.publish(
        encode_totals(backlog_totals, CANDIDATE_GROUP), backfill_load_id
    )

    def publish(batch: DataFrame, load_id: str) -> bool:
        live_votes = F.col("votes")
        backlog_votes = F.col("before")
        combined_totals = join_null_safe(
            batch,
            backlog_totals.withColumnRenamed("votes", "before"),
            CANDIDATE_GROUP,
            "left",
        ).select(
            *CANDIDATE_GROUP,
            F.coalesce(live_votes + backlog_votes, live_votes, backlog_votes).alias(
                "votes"
            ),
        )
        return candidate_topic.publish(
            encode_totals(combined_totals, CANDIDATE_GROUP), load_id
        )

    is_after_backfill, is_unseen = map(after_offsets, _read_backlog_offsets(backlog))
    uncounted = votes_topic.stream(since=cutover_time).filter(
        is_after_backfill & (~is_before_cutover | is_unseen)
    )
    live_events = decode_votes(uncounted, *fields)
    return start_aggregate(
        compute_candidate_tally(live_events), publish, progress, StateSize.PER_CANDIDATE
    )


def read_backlog_totals(backlog: ParquetTable) -> DataFrame:
    """Return the candidate totals backfilled by ``start_tally_from_backlog``."""
    counted = backlog.read().filter("counted")
    return counted.groupBy(*CANDIDATE_GROUP).agg(F.sum("votes").alias("votes"))


def _read_backlog_offsets(
    backlog: ParquetTable,
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the backfill's last contiguously counted offset and last read offset per partition."""
    last_read_offset = F.max("last_offset")
    last_contiguous_offset = F.coalesce(
        F.min(F.when(~F.col("counted"), F.col("first_offset"))) - 1, last_read_offset
    )
    offsets = (
        backlog.read()
        .groupBy("msg_partition")
        .agg(last_contiguous_offset, last_read_offset)
        .collect()
    )
    return {row[0]: row[1] for row in offsets}, {row[0]: row[2] for row in offsets}


def start_sql_over_votes(
    votes_topic: TopicSource,
    view_name: str,
    statement: str,
    changelog: ParquetTable,
    progress: Progress,
) -> StreamingQuery:
    """Register the vote stream as ``view_name`` and write a SQL aggregation over it to ``changelog``.

    The statement may group by any column, so its state is assumed to grow with the voter count.
    """
    events = decode_votes(votes_topic.stream()).select(*VOTE_EVENT.names)
    events.createOrReplaceTempView(view_name)
    return start_changelog(
        events.sparkSession.sql(statement), changelog, progress, StateSize.PER_VOTER
    )
