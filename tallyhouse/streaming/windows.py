"""Streaming aggregations windowed by voting time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.times import (
    MINUTE,
    floor_time,
    from_instant,
    interval_seconds,
    to_instant,
)
from tallyhouse.operators.messages import decode_votes
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import ARRIVAL_ORDER, LONG, TEXT, TIME, record
from tallyhouse.session import cached
from tallyhouse.sources.tables import ParquetTable
from tallyhouse.sources.topics import TopicSource
from tallyhouse.streaming.changelog import get_latest_revisions, start_changelog
from tallyhouse.streaming.runner import (
    Progress,
    StateSize,
    is_first_batch,
    start_foreach_batch,
)

MINUTE_KEY = ("minute_start", "candidate_id")
OPEN_MINUTE = record(
    minute_start=TIME, candidate_id=TEXT, messages=LONG, votes=LONG, clock=TIME
)
SESSION_GAP_SECONDS = 300


def _decode_timed_votes(messages: DataFrame) -> DataFrame:
    events = decode_votes(messages, "candidate_id", "voting_time", "vote")
    return events.dropna(subset=["candidate_id", "voting_time"])


def start_minute_totals(
    votes_topic: TopicSource, changelog: ParquetTable, progress: Progress
) -> StreamingQuery:
    """Maintain totals per ``MINUTE_KEY``, updating them however late a vote arrives.

    Windows never close. The state grows with the number of minutes, not the number of votes.
    """
    minute_start = floor_time(F.col("voting_time"), MINUTE).alias("minute_start")
    totals = (
        _decode_timed_votes(votes_topic.stream())
        .groupBy(minute_start, "candidate_id")
        .agg(F.count("*").alias("messages"), sum_or_zero("vote").alias("votes"))
    )
    return start_changelog(totals, changelog, progress, StateSize.PER_PERIOD)


def start_closed_minutes(
    votes_topic: TopicSource,
    closed_windows: ParquetTable,
    open_windows: ParquetTable,
    late_votes: ParquetTable,
    progress: Progress,
    allowed_lateness_seconds: int = MINUTE,
) -> StreamingQuery:
    """Write the final totals of each one-minute window to ``closed_windows`` once.

    A window closes ``allowed_lateness_seconds`` after its end, measured by message arrival time,
    so a terminal whose clock runs ahead cannot close it early. A vote that arrives after its
    window's deadline goes to ``late_votes``. Lateness is evaluated per message; a watermark only
    advances between batches, and would make the totals depend on batch boundaries.

    The only state is ``open_windows``: the totals of windows not yet closed, plus a row with a
    null minute whose ``clock`` is the latest arrival time seen on the topic.
    """
    minute_start = floor_time(F.col("voting_time"), MINUTE).alias("minute_start")
    deadline = F.col("minute_start") + interval_seconds(
        MINUTE + allowed_lateness_seconds
    )
    fields = ("voter_id", "candidate_id", "voting_time", "vote")
    events = decode_votes(votes_topic.stream(), *fields).select(
        *ARRIVAL_ORDER, *fields, minute_start
    )

    def close_windows(batch: DataFrame, load_id: str) -> None:
        if open_windows.has_load(load_id):
            return
        previous_state = open_windows.read().filter(F.lit(not is_first_batch(load_id)))
        write = ParquetTable.replace if is_first_batch(load_id) else ParquetTable.append
        votes = batch.dropna(subset=list(MINUTE_KEY))
        is_late = deadline <= F.greatest(
            "msg_time", previous_state.agg(F.max("clock")).scalar()
        )
        max_arrival_time = (
            batch.select("msg_time")
            .union(previous_state.select("clock"))
            .agg(F.max("msg_time"))
        )
        totals = (
            votes.filter(~is_late)
            .select(
                *MINUTE_KEY, F.lit(1).alias("messages"), F.col("vote").alias("votes")
            )
            .unionByName(previous_state.dropna(subset="minute_start").drop("clock"))
            .groupBy(*MINUTE_KEY)
            .agg(
                F.sum("messages").alias("messages"), sum_or_zero("votes").alias("votes")
            )
        )
        with cached(batch):
            write(late_votes, votes.filter(is_late), load_id)
            write(
                closed_windows,
                totals.filter(deadline <= max_arrival_time.scalar()),
                load_id,
            )
            open_totals = totals.filter(deadline > max_arrival_time.scalar())
            open_windows.replace(
                open_totals.unionByName(max_arrival_time.toDF("clock"), True), load_id
            )

    return start_foreach_batch(events, close_windows, progress)


def start_party_momentum(
    votes_topic: TopicSource,
    changelog: ParquetTable,
    progress: Progress,
    window_duration: str = "60 minutes",
    slide_duration: str = "15 minutes",
) -> StreamingQuery:
    """Count messages per party and sliding window. Read the result with ``read_party_momentum``."""
    events = decode_votes(votes_topic.stream(), "party", "voting_time").dropna(
        subset="party"
    )
    counts = (
        events.groupBy(
            F.window(to_instant(F.col("voting_time")), window_duration, slide_duration),
            "party",
        )
        .agg(F.count("*").alias("messages"))
        .select(
            from_instant(F.col("window.start")).alias("window_start"),
            from_instant(F.col("window.end")).alias("window_end"),
            "party",
            "messages",
        )
    )
    return start_changelog(counts, changelog, progress, StateSize.PER_PERIOD)


def read_party_momentum(changelog: ParquetTable) -> DataFrame:
    """Return the latest counts from ``start_party_momentum``, with each party's share per window."""
    counts = get_latest_revisions(changelog, ["window_start", "window_end", "party"])
    window_total = F.sum("messages").over(Window.partitionBy("window_start"))
    return counts.withColumn("share", F.col("messages") / window_total)


def start_ballot_activity(
    ballots: DataFrame,
    changelog: ParquetTable,
    progress: Progress,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> StreamingQuery:
    """Aggregate each voter's ballots into slots one session gap wide, for ``read_ballot_sessions``.

    Ballots in one slot always share a session, so they can be pre-aggregated before the shuffle.
    ``session_window`` would send all ballots of a stuck terminal to one task, and without a
    watermark, which would drop late ballots, it must rewrite every session in every batch.
    """
    slot = floor_time(F.col("voting_time"), gap_seconds).alias("slot")
    activity = (
        ballots.dropna(subset=["voter_id", "voting_time"])
        .groupBy("voter_id", slot)
        .agg(
            F.min("voting_time").alias("first_time"),
            F.max("voting_time").alias("last_time"),
            F.count("*").alias("attempts"),
            F.min("seq").alias("first_seq"),
        )
        .withColumn("open_until", F.col("last_time") + interval_seconds(gap_seconds))
    )
    return start_changelog(activity, changelog, progress, StateSize.PER_VOTER)


def read_ballot_sessions(changelog: ParquetTable, min_attempts: int = 2) -> DataFrame:
    """Merge the current slots from ``start_ballot_activity`` into sessions."""
    voter_window = Window.partitionBy("voter_id").orderBy("slot")
    is_new_session = F.col("first_time") > F.lag("open_until").over(voter_window)
    return (
        get_latest_revisions(changelog, ["voter_id", "slot"])
        .withColumn("starts_anew", is_new_session)
        .withColumn("session", F.count_if("starts_anew").over(voter_window))
        .groupBy("voter_id", "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("attempts").alias("attempts"),
            F.min("first_seq").alias("first_seq"),
        )
        .filter(F.col("attempts") >= min_attempts)
        .drop("session")
    )
