"""Streaming ingestion of voters into the voter roll and votes into the ledger.

Each micro-batch is validated, stored and then published, each step exactly once. Records are
deduplicated against the target table, so bulk loads are covered too and losing a checkpoint
cannot introduce duplicates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.checks import first_failure_reason
from tallyhouse.functions.payloads import is_field_missing
from tallyhouse.jobs.admission import ALREADY_VOTED, UniqueKeyLoader
from tallyhouse.jobs.ledger import validate_ballots
from tallyhouse.jobs.registration import build_roll_loader
from tallyhouse.operators.enrichment import DEFAULT_SEED, BallotPaper, to_vote_events
from tallyhouse.operators.messages import (
    decode,
    encode_votes,
    encode_votes_with_payload,
)
from tallyhouse.operators.profiles import parse_responses, to_voters
from tallyhouse.schemas import ARRIVAL_ORDER, MAX_TEXT_LENGTH, POSITION_COLUMNS, VOTER
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.landing import LANDING_ORDER, number_lines
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import Table
from tallyhouse.sources.topics import Topic, TopicSource
from tallyhouse.streaming.runner import Progress, start_foreach_batch


def _parse_registrations(lines_df: DataFrame) -> DataFrame:
    """Parse lines into voters with any rejection ``reason``. Keep the raw text of corrupt lines."""
    is_corrupt = F.col("corrupt")
    return to_voters(parse_responses(lines_df)).withColumns(
        {
            "line_text": F.when(is_corrupt, F.col("line_text")),
            "reason": F.when(is_corrupt, "corrupt").otherwise(F.col("reason")),
        }
    )


def start_registration(
    lines_df: DataFrame,
    voter_roll: Table,
    voters_topic: Topic,
    journal: Journal,
    progress: Progress,
) -> StreamingQuery:
    """Register voters from streamed response lines, keeping the lowest ``line_id`` per voter."""
    voter_roll.create()
    loader = build_roll_loader(voter_roll, voters_topic, journal, ["line_id"])
    return start_foreach_batch(_parse_registrations(lines_df), loader.admit, progress)


def start_folder_registration(
    landing_df: DataFrame,
    voter_roll: Table,
    voters_topic: Topic,
    journal: Journal,
    progress: Progress,
) -> StreamingQuery:
    """Register voters from ``stream_landed_lines``, keeping the first line to arrive per voter."""
    voter_roll.create()
    loader = build_roll_loader(voter_roll, voters_topic, journal, LANDING_ORDER)

    def register_batch(lines_df: DataFrame, load: str) -> None:
        loader.admit(_parse_registrations(number_lines(lines_df)), load)

    return start_foreach_batch(landing_df, register_batch, progress)


def start_vote_intake(
    voters_topic: TopicSource,
    store: Store,
    votes_topic: Topic,
    journal: Journal,
    progress: Progress,
    seed: str = DEFAULT_SEED,
    include_payload: bool = False,
) -> StreamingQuery:
    """Convert each voter's first message into one ledger row and one published vote event.

    With ``include_payload``, the event contains the full message, including fields outside the
    voter schema. The journal then stores the payloads, so this setting cannot be changed later.

    Raises ``NoCandidatesError`` before consuming any messages if there are no candidates.
    """
    store.create()
    ballot_paper = BallotPaper.snapshot(store.candidates.read())

    def cast_votes(voters_df: DataFrame) -> DataFrame:
        return ballot_paper.cast_votes(voters_df, F.col("msg_time"), seed)

    def publish_votes(votes_df: DataFrame, load: str) -> None:
        if include_payload:
            votes_topic.publish(
                encode_votes_with_payload(votes_df, "msg_value", POSITION_COLUMNS), load
            )
        else:
            votes_topic.publish(encode_votes(votes_df, origin=POSITION_COLUMNS), load)

    reason = first_failure_reason(
        unreadable=~F.col("readable"),
        no_voter_key=is_field_missing("voter_id"),
        too_long=F.length("voter_id") > MAX_TEXT_LENGTH,
    )
    columns = ["voter_id", "msg_value"] if include_payload else VOTER.names
    validated_df = decode(voters_topic.stream(), VOTER).select(
        *ARRIVAL_ORDER, *columns, reason.alias("reason")
    )
    loader = UniqueKeyLoader(
        store.votes,
        journal,
        "voter_id",
        ARRIVAL_ORDER,
        ALREADY_VOTED,
        cast_votes,
        publish_votes,
    )
    return start_foreach_batch(validated_df, loader.admit, progress)


def start_ballot_intake(
    ballots_df: DataFrame,
    store: Store,
    votes_topic: Topic,
    journal: Journal,
    progress: Progress,
) -> StreamingQuery:
    """Record the first streamed ballot per voter who hasn't voted and publish an enriched event."""
    store.create()

    def publish_votes(votes_df: DataFrame, load: str) -> None:
        events_df = to_vote_events(
            votes_df, store.voters.read(), store.candidates.read()
        )
        votes_topic.publish(encode_votes(events_df, origin=["seq"]), load)

    loader = UniqueKeyLoader(
        store.votes, journal, "voter_id", ["seq"], ALREADY_VOTED, publish=publish_votes
    )
    return start_foreach_batch(validate_ballots(ballots_df), loader.admit, progress)
