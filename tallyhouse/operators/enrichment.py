"""Assign candidates to voters, and enrich votes with voter and candidate details."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.hashing import md5_to_long, with_seed_prefix
from tallyhouse.functions.times import floor_time
from tallyhouse.operators.footprint import BatchKeyStats, broadcast_if_small
from tallyhouse.operators.keyed import left_join_nullable_key
from tallyhouse.schemas import CANDIDATE, VOTER
from tallyhouse.session import materialize

DEFAULT_SEED = "42"


class NoCandidatesError(RuntimeError):
    """Raised when votes can't be accepted because the candidate table is empty."""


@dataclass(frozen=True)
class BallotPaper:
    """A snapshot of the candidate table, indexed from 0 in id order.

    Without it, a stream would re-read the table for every micro-batch, and a candidate added
    mid-stream would shift the other candidates' indexes.
    """

    lines: DataFrame
    size: int

    @classmethod
    def snapshot(cls, candidates: DataFrame) -> "BallotPaper":
        """Read the candidates once. Raises ``NoCandidatesError`` if there are none."""
        candidate_index = (
            F.row_number().over(Window.orderBy("candidate_id")) - 1
        ).cast("long")
        indexed = materialize(
            candidates.select(*CANDIDATE.names, candidate_index.alias("_line"))
        )
        num_candidates = indexed.count()
        if num_candidates == 0:
            raise NoCandidatesError(
                "the candidate table is empty; seed it before taking votes"
            )
        return cls(broadcast_if_small(indexed), num_candidates)

    def cast_votes(
        self, voters: DataFrame, event_time: Column, seed: str = DEFAULT_SEED
    ) -> DataFrame:
        """Generate a vote event of weight 1 per voter, for a uniformly sampled candidate.

        Sampling hashes the seed and voter id, so it is deterministic across retries and replays.
        """
        candidate_index = (
            md5_to_long(with_seed_prefix(seed, F.col("voter_id"))) % self.size
        )
        events = voters.withColumns(
            {
                "_line": candidate_index,
                "voting_time": floor_time(event_time, 1),
                "vote": F.lit(1),
            }
        )
        return events.join(self.lines, "_line").drop("_line")


def to_vote_events(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Enrich ledger rows into full vote events. Fields are null for unmatched ids.

    ``votes`` is sized first, so a small batch does not shuffle the whole voter roll. Candidates
    are broadcast if small enough; otherwise Spark splits popular candidates' skewed partitions.
    """
    relevant_voters = BatchKeyStats(votes, "voter_id").sharing_keys(
        voters.select(*VOTER.names)
    )
    normalized_votes = votes.withColumn(
        "voting_time", floor_time(F.col("voting_time"), 1)
    )
    with_voter = left_join_nullable_key(normalized_votes, relevant_voters, "voter_id")
    candidate_lookup = broadcast_if_small(candidates.select(*CANDIDATE.names))
    return with_voter.join(candidate_lookup, "candidate_id", "left")
