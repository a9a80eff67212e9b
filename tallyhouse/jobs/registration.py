"""Populate the candidate table and the voter roll from profile responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.jobs.admission import ALREADY_REGISTERED, UniqueKeyLoader
from tallyhouse.operators.constraints import first_arrival_wins
from tallyhouse.operators.messages import encode_voters
from tallyhouse.operators.profiles import (
    PARTIES,
    parse_responses,
    to_candidates,
    to_voters,
)
from tallyhouse.sources.journal import Journal
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ParquetTable, Table, new_load_name
from tallyhouse.sources.topics import Topic


def seed_candidates(
    responses: DataFrame,
    store: Store,
    journal: Journal,
    parties: Sequence[str] = PARTIES,
) -> None:
    """Create the store's tables, and load candidates if their table is empty.

    Each fetch ``attempt`` is loaded separately, in order. Loading stops after the first attempt
    that yields a candidate, so a partially populated table is never backfilled. Rejected responses
    up to and including that attempt are recorded in ``journal`` with their reason.
    """
    store.create()
    order_by = ["slot", "seq"]
    loader = UniqueKeyLoader(
        store.candidates, journal, "candidate_id", order_by, ALREADY_REGISTERED
    )
    loader.resume()
    candidates_df = to_candidates(responses, parties)
    for (attempt,) in sorted(responses.select("attempt").dropna().distinct().collect()):
        if not store.candidates.read().isEmpty():
            return
        loader.admit(candidates_df.filter(F.col("attempt") == attempt), new_load_name())


def build_roll_loader(
    roll: Table, topic: Topic, journal: Journal, order_by: Sequence[str]
) -> UniqueKeyLoader:
    """Build a loader that inserts the first record per voter id and publishes only inserted rows."""

    def publish(registered_df: DataFrame, load_name: str) -> None:
        topic.publish(encode_voters(registered_df, origin=order_by), load_name)

    return UniqueKeyLoader(
        roll, journal, "voter_id", order_by, ALREADY_REGISTERED, publish=publish
    )


def register_voters(
    responses: DataFrame, roll: Table, topic: Topic, journal: Journal, load_name: str
) -> None:
    """Add the new voters in ``responses`` to the roll and the voters topic.

    The earliest valid response per id is kept. Existing voters are never updated.
    """
    build_roll_loader(roll, topic, journal, ["seq"]).admit(
        to_voters(responses), load_name
    )


def explain_rejections(responses: DataFrame, voters: DataFrame) -> DataFrame:
    """Dry-run ``register_voters`` and return the responses it would reject, with reasons."""
    validated_df = first_arrival_wins(
        to_voters(responses), "voter_id", ["seq"], voters, ALREADY_REGISTERED
    )
    return validated_df.filter(F.col("reason").isNotNull()).select(
        "seq", "status_code", "voter_id", "reason", F.col("winner").alias("kept_seq")
    )


def scan_profile_lines(lines: DataFrame, responses_table: ParquetTable) -> None:
    """Parse non-blank raw lines into typed, nested records and overwrite ``responses_table``.

    Corrupt lines retain their raw text. Partition ``responses_table`` by ``corrupt`` to
    quarantine them in the same pass.
    """
    parsed_df = parse_responses(lines.filter(F.trim("line_text") != ""))
    raw_text = F.when(F.col("corrupt"), F.col("line_text"))
    responses_table.replace(parsed_df.withColumn("line_text", raw_text))
