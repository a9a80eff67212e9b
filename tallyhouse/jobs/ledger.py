"""Bulk-load the vote ledger and reconcile it with the votes topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.checks import first_failure_reason, too_long
from tallyhouse.functions.payloads import is_field_missing
from tallyhouse.jobs.admission import ALREADY_VOTED, UniqueKeyLoader
from tallyhouse.operators.constraints import REPEATED, first_arrival_wins
from tallyhouse.operators.enrichment import to_vote_events
from tallyhouse.operators.messages import decode_votes, encode_votes
from tallyhouse.schemas import ARRIVAL_ORDER, BALLOT, LEDGER, VOTE
from tallyhouse.session import materialize
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.tables import ParquetTable, Table
from tallyhouse.sources.topics import Topic


def validate_ballots(ballots: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to ballots that violate the ledger's row-level constraints."""
    return ballots.select(
        *BALLOT.names, first_failure_reason(too_long=too_long(LEDGER)).alias("reason")
    )


def classify_ballots(ballots: DataFrame, verdicts_table: ParquetTable) -> None:
    """Apply the one-vote-per-voter rule within a batch, without reading the ledger.

    A voter's first ballot to arrive is 'accepted', regardless of ``voting_time``; later ones are
    marked 'repeat' and reference it in ``winning_seq``. ``seq`` must be unique. Overwrites
    ``verdicts_table``, which should be partitioned by ``accepted``.
    """
    reason = F.col("reason")
    verdict = F.when(reason.isNull(), "accepted").when(reason == REPEATED, "repeat")
    classified_df = first_arrival_wins(
        validate_ballots(ballots), "voter_id", ["seq"]
    ).select(
        *BALLOT.names,
        verdict.otherwise(reason).alias("verdict"),
        F.col("winner").alias("winning_seq"),
        reason.isNull().alias("accepted"),
    )
    verdicts_table.replace(classified_df)


def merge_ballots(
    ballots: DataFrame, ledger: Table, journal: Journal, load_name: str
) -> None:
    """Insert the first ballot of each voter who is not yet in the ledger.

    Ballots with a null ``voter_id`` are all inserted, but still only once each: the journal
    deduplicates them by ``seq``.
    """
    loader = UniqueKeyLoader(ledger, journal, "voter_id", ["seq"], ALREADY_VOTED)
    loader.admit(validate_ballots(ballots), load_name)


def rebuild_ledger(
    messages: DataFrame, ledger: Table, journal: Journal, load_name: str
) -> None:
    """Replay the votes topic into the ledger, applying its constraints and default ``vote``."""
    events_df = decode_votes(messages, *VOTE.names).withColumns(
        {
            "reason": first_failure_reason(
                unreadable=~F.col("readable"),
                no_voter_key=is_field_missing("voter_id"),
                too_long=too_long(LEDGER),
            ),
            "vote": F.when(is_field_missing("vote"), LEDGER.defaults["vote"]).otherwise(
                F.col("vote")
            ),
        }
    )
    loader = UniqueKeyLoader(ledger, journal, "voter_id", ARRIVAL_ORDER, ALREADY_VOTED)
    loader.admit(events_df.select(*ARRIVAL_ORDER, *VOTE.names, "reason"), load_name)


def republish_missing_votes(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    topic: Topic,
    load_name: str,
) -> None:
    """Publish enriched events for ledger votes whose ``voter_id`` is missing from the topic.

    This recovers from a writer failing between the ledger write and the publish. Votes with a
    null ``voter_id`` can't be matched against the topic and are skipped.
    """
    published_df = (
        decode_votes(topic.read(), "voter_id").select("voter_id").dropna().distinct()
    )
    missing_df = materialize(
        votes.dropna(subset="voter_id").join(published_df, "voter_id", "left_anti")
    )
    topic.publish(
        encode_votes(to_vote_events(missing_df, voters, candidates)), load_name
    )
