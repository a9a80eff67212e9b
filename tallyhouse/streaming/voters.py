"""Stateful streaming queries that track previously seen voters.

Voters are deduplicated by a streaming *aggregation*, not by ``dropDuplicates``. This picks the
earliest message in a batch rather than an arbitrary one, and pre-aggregates the hot key from a
stuck terminal before the shuffle. State never expires: a late first vote counts, and duplicates
are detected however late they arrive.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.sketches import distinct_sketch
from tallyhouse.operators.electorate import STATE_COLUMNS, with_demographics
from tallyhouse.operators.footprint import BatchKeyStats
from tallyhouse.operators.messages import decode_votes
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import ARRIVAL_ORDER, CANDIDATE_GROUP
from tallyhouse.session import cached, materialize
from tallyhouse.sources.tables import ParquetTable, Table
from tallyhouse.sources.topics import TopicSource
from tallyhouse.streaming.changelog import start_changelog
from tallyhouse.streaming.runner import (
    Progress,
    StateSize,
    is_first_batch,
    start_aggregate,
)


def _with_batch_time(events: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which is checkpointed with the offsets and so stable on retry."""
    return events.withColumn("batch_time", F.current_timestamp())


def _is_new_in_batch() -> Column:
    """Return an aggregate that is true if all rows of an updated group arrived in the same batch."""
    return F.min("batch_time") == F.max("batch_time")


def start_deduplicated_tally(
    votes_topic: TopicSource, totals: ParquetTable, progress: Progress
) -> StreamingQuery:
    """Maintain ``totals`` per candidate, counting only each voter's first message.

    Messages without a voter ID all count; they are summed per batch and candidate.
    """
    events = decode_votes(votes_topic.stream(), "voter_id", *CANDIDATE_GROUP, "vote")
    is_anonymous = F.col("voter_id").isNull()
    deduplicated_votes = (
        _with_batch_time(events)
        .groupBy(
            "voter_id", F.when(is_anonymous, F.struct("batch_time", *CANDIDATE_GROUP))
        )
        .agg(
            F.min_by(
                F.struct(*CANDIDATE_GROUP, "vote"), F.struct(*ARRIVAL_ORDER)
            ).alias("first"),
            F.count("*").alias("messages"),
            F.sum("vote").alias("votes"),
            _is_new_in_batch().alias("new"),
        )
        .filter("new")
        .select(
            *(f"first.{name}" for name in CANDIDATE_GROUP),
            F.when(is_anonymous, F.col("messages")).otherwise(1).alias("messages"),
            F.when(is_anonymous, F.col("votes"))
            .otherwise(F.col("first.vote"))
            .alias("votes"),
        )
    )

    def update_totals(batch: DataFrame, load_id: str) -> bool:
        combined = (
            batch if is_first_batch(load_id) else batch.unionByName(totals.read())
        )
        updated_totals = combined.groupBy(*CANDIDATE_GROUP).agg(
            F.sum("messages").alias("messages"), F.sum("votes").alias("votes")
        )
        return totals.replace(updated_totals, load_id)

    return start_aggregate(
        deduplicated_votes, update_totals, progress, StateSize.PER_VOTER
    )


def start_turnout(
    votes_topic: TopicSource,
    voter_roll: Table,
    turnout: ParquetTable,
    progress: Progress,
) -> StreamingQuery:
    """Maintain ``turnout`` per state: the number of registered voters seen on the topic.

    A voter counts for the state listed in the roll when they first appear. Each batch looks up
    only its new voters. The full roll is recounted only if its load count has changed from the
    stored ``roll_loads``.
    """
    events = decode_votes(votes_topic.stream(), "voter_id").dropna(subset="voter_id")
    new_voters = (
        _with_batch_time(events)
        .groupBy("voter_id")
        .agg(_is_new_in_batch().alias("new"))
        .filter("new")
        .select("voter_id")
    )

    def read_baseline_counts(load_id: str, roll_load_count: int) -> DataFrame:
        registrations = with_demographics(voter_roll.read()).select(
            *STATE_COLUMNS, F.lit(1).alias("registered")
        )
        if is_first_batch(load_id):
            return registrations
        previous_turnout = turnout.read()
        if not previous_turnout.filter(
            F.col("roll_loads") == roll_load_count
        ).isEmpty():
            return previous_turnout
        return registrations.unionByName(
            previous_turnout.drop("registered"), allowMissingColumns=True
        )

    def update_turnout(batch: DataFrame, load_id: str) -> None:
        roll_load_count = voter_roll.load_count()
        with cached(batch):
            key_stats = BatchKeyStats(batch, "voter_id")
            matched = key_stats.sharing_keys(voter_roll.read())
            if not key_stats.few_keys:
                matched = matched.join(batch, "voter_id", "left_semi")
            matched = with_demographics(matched).select(
                *STATE_COLUMNS, F.lit(1).alias("voted")
            )
            counts = read_baseline_counts(load_id, roll_load_count).unionByName(
                matched, allowMissingColumns=True
            )
            registered = sum_or_zero("registered")
            voted = sum_or_zero("voted")
            updated_turnout = counts.groupBy(*STATE_COLUMNS).agg(
                registered.alias("registered"),
                voted.alias("voted"),
                F.try_divide(voted, registered).alias("turnout"),
                F.lit(roll_load_count).cast("long").alias("roll_loads"),
            )
            turnout.replace(updated_turnout, load_id)

    return start_aggregate(new_voters, update_turnout, progress, StateSize.PER_VOTER)


def _find_first_conflicts(earliest_messages: DataFrame) -> DataFrame:
    """Pair each voter's first message with their first message for a different candidate.

    The input holds the earliest message per voter and candidate.
    """
    message = F.col("message")
    first_message = F.col("first")
    return (
        earliest_messages.withColumn(
            "first", F.min(message).over(Window.partitionBy("voter_id"))
        )
        .filter(message["candidate_id"] != first_message["candidate_id"])
        .groupBy("voter_id")
        .agg(
            F.min(first_message)["candidate_id"].alias("first_candidate_id"),
            F.min(first_message)["msg_time"].alias("first_at"),
            F.min(message)["candidate_id"].alias("other_candidate_id"),
            F.min(message)["msg_time"].alias("conflict_at"),
        )
    )


def start_conflict_alerts(
    votes_topic: TopicSource, alerts: ParquetTable, progress: Progress
) -> StreamingQuery:
    """Write one alert for each voter who appears with a second, different candidate.

    The state holds the earliest message per voter, and per voter and candidate.
    """
    events = decode_votes(votes_topic.stream(), "voter_id", "candidate_id")
    earliest_messages = (
        events.dropna(subset=["voter_id", "candidate_id"])
        .withColumn("scope", F.explode(F.array(F.lit(None), "candidate_id")))
        .groupBy("voter_id", "scope")
        .agg(F.min(F.struct(*ARRIVAL_ORDER, "candidate_id")).alias("message"))
    )

    def append_new_alerts(batch: DataFrame, load_id: str) -> bool:
        conflicts = _find_first_conflicts(batch)
        if not alerts.load_count():
            return alerts.append(conflicts, load_id)
        conflicts = materialize(conflicts)
        existing_alerts = BatchKeyStats(conflicts, "voter_id").sharing_keys(
            alerts.read()
        )
        return alerts.append(
            conflicts.join(existing_alerts, "voter_id", "left_anti"), load_id
        )

    return start_aggregate(
        earliest_messages, append_new_alerts, progress, StateSize.PER_VOTER
    )


def start_party_voter_estimates(
    votes_topic: TopicSource, changelog: ParquetTable, progress: Progress
) -> StreamingQuery:
    """Maintain approximate distinct voter counts, using one fixed-size HLL sketch per party."""
    events = decode_votes(votes_topic.stream(), "voter_id", "party").dropna(
        subset="voter_id"
    )
    estimates = events.groupBy("party").agg(
        F.count("*").alias("messages"),
        F.hll_sketch_estimate(distinct_sketch(F.col("voter_id"))).alias(
            "approx_voters"
        ),
    )
    return start_changelog(estimates, changelog, progress, StateSize.PER_CANDIDATE)
