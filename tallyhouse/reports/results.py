"""Election results, overall and by region and demographic group.

Window functions here run only on aggregated counts, with at most one row per candidate and group.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.people import GENDERS, OTHER, gender_group
from tallyhouse.functions.times import utc_literal
from tallyhouse.operators.electorate import (
    STATE_COLUMNS,
    count_ballots,
    filter_has_location,
    with_demographics,
)
from tallyhouse.operators.enrichment import DEFAULT_SEED, BallotPaper
from tallyhouse.operators.keyed import left_join_nullable_key
from tallyhouse.operators.messages import decode_votes
from tallyhouse.operators.tallies import (
    compute_candidate_tally,
    compute_gender_tally,
    sum_or_zero,
)
from tallyhouse.schemas import CANDIDATE_GROUP
from tallyhouse.session import materialize


def compute_share(count_col: str, *partition_cols: str) -> Column:
    """Divide ``count_col`` by its total over ``partition_cols``; return null if the total is 0."""
    return F.try_divide(
        count_col, F.sum(count_col).over(Window.partitionBy(*partition_cols))
    )


def recount_topic(messages: DataFrame) -> DataFrame:
    """Recompute the live count's final candidate tally from the entire votes topic."""
    return compute_candidate_tally(decode_votes(messages, *CANDIDATE_GROUP, "vote"))


def tally_ledger_by_gender(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Tally the ledger by gender. Unknown voters and candidates are counted with null attributes."""
    return (
        left_join_nullable_key(
            votes, voters.select("voter_id", "voter_gender"), "voter_id"
        )
        .groupBy("candidate_id", "voter_gender")
        .agg(F.count("candidate_id").alias("votes"))
        .join(candidates, "candidate_id", "left")
        .select(*CANDIDATE_GROUP, "voter_gender", "votes")
    )


def compute_expected_tally(
    voters: DataFrame, candidates: DataFrame, seed: str = DEFAULT_SEED
) -> DataFrame:
    """Compute the gender tally expected from vote intake once all ``voters`` are published.

    Vote assignment is deterministic, so a streaming test run can be validated against this batch.
    """
    ballot_paper = BallotPaper.snapshot(candidates)
    return compute_gender_tally(
        ballot_paper.cast_votes(voters, F.localtimestamp(), seed)
    )


def election_results(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute each listed candidate's votes, share, rank, gap to the leader and party total."""
    totals = votes.groupBy("candidate_id").agg(F.sum("vote").alias("votes"))
    candidate_votes = F.col("votes")
    party_votes = F.sum(candidate_votes).over(Window.partitionBy("party"))
    return (
        candidates.join(totals, "candidate_id", "left")
        .fillna({"votes": 0})
        .select(
            *CANDIDATE_GROUP,
            candidate_votes,
            compute_share("votes").alias("share"),
            F.rank().over(Window.orderBy(candidate_votes.desc())).alias("standing"),
            (F.max(candidate_votes).over(Window.partitionBy()) - candidate_votes).alias(
                "behind_leader"
            ),
            F.when(F.col("party").isNull(), candidate_votes)
            .otherwise(party_votes)
            .alias("party_votes"),
        )
    )


def find_regional_winners(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return each state's winner, runner-up and margin, breaking ties by lowest candidate id."""
    return _get_top_two_per_state(
        count_ballots(votes, filter_has_location(voters), candidates, STATE_COLUMNS)
    )


def _get_top_two_per_state(totals: DataFrame) -> DataFrame:
    rank_window = Window.partitionBy(*STATE_COLUMNS).orderBy(
        F.desc("votes"), "candidate_id"
    )

    def get_at_rank(rank: int, col_name: str) -> Column:
        return F.max(F.when(F.col("position") == rank, F.col(col_name)))

    return (
        totals.withColumn("position", F.row_number().over(rank_window))
        .groupBy(*STATE_COLUMNS)
        .agg(
            get_at_rank(1, "candidate_id").alias("winner_id"),
            get_at_rank(1, "candidate_name").alias("winner_name"),
            get_at_rank(1, "votes").alias("winner_votes"),
            get_at_rank(2, "candidate_id").alias("runner_up_id"),
            get_at_rank(2, "votes").alias("runner_up_votes"),
            (get_at_rank(1, "votes") - get_at_rank(2, "votes")).alias("margin"),
            F.sum("votes").alias("total_votes"),
        )
    )


def compute_race_calls(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Check whether outstanding votes could overturn the lead in each state with counted ballots.

    A race is ``called`` if the leader stays ahead even when every remaining voter casts one vote
    for the runner-up. An opponent with no ballots yet is treated as having 0 votes.
    """
    totals = materialize(
        with_demographics(filter_has_location(voters))
        .join(votes.withColumn("voted", F.lit(True)), "voter_id", "left")
        .groupBy(*STATE_COLUMNS, "candidate_id")
        .agg(
            sum_or_zero("vote").alias("votes"),
            F.count_if(F.isnull("voted")).alias("waiting"),
        )
    )
    lead = F.col("winner_votes") - F.greatest("runner_up_votes", F.lit(0))
    outstanding = F.col("outstanding")
    return (
        _get_top_two_per_state(totals.join(candidates, "candidate_id"))
        .join(
            totals.groupBy(*STATE_COLUMNS).agg(F.sum("waiting").alias("outstanding")),
            list(STATE_COLUMNS),
        )
        .select(
            *STATE_COLUMNS,
            F.col("winner_id").alias("leader_id"),
            lead.alias("lead_votes"),
            outstanding,
            (lead > outstanding).alias("called"),
        )
    )


def allocate_seats(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame, seats: int = 10
) -> DataFrame:
    """Allocate each state's ``seats`` to the parties with votes there, using the D'Hondt method.

    A party's votes are divided by 1, 2, 3 and so on, and the highest quotients win a seat each.
    Ties go to the party that sorts first. Candidates without a party are excluded.
    """
    party_candidates = candidates.dropna(subset="party")
    quotient = F.col("votes") / F.col("divisor")
    rank_window = Window.partitionBy(*STATE_COLUMNS).orderBy(quotient.desc(), "party")
    return (
        count_ballots(
            votes, filter_has_location(voters), party_candidates, STATE_COLUMNS
        )
        .groupBy(*STATE_COLUMNS, "party")
        .agg(F.sum("votes").alias("votes"))
        .filter("votes > 0")
        .withColumn("divisor", F.explode(F.sequence(F.lit(1), F.lit(seats))))
        .withColumn("wins", F.row_number().over(rank_window) <= seats)
        .groupBy(*STATE_COLUMNS, "party", "votes")
        .agg(F.count_if("wins").alias("seats"))
    )


def compute_party_support(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute each party's share by age band and gender, and the ``lift`` over its overall share."""
    group_cols = ("age_band", "gender")
    total_ballots = F.sum("ballots")
    overall_share = total_ballots.over(
        Window.partitionBy("party")
    ) / total_ballots.over(Window.partitionBy())
    return (
        count_ballots(votes, voters, candidates, group_cols)
        .groupBy(*group_cols, "party")
        .agg(total_ballots.alias("ballots"))
        .withColumn("share", compute_share("ballots", *group_cols))
        .withColumn("lift", F.col("share") / overall_share)
    )


def compute_gender_gap(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Compute each listed candidate's ballots by voter gender, and female minus male vote share."""
    gender = gender_group(F.col("voter_gender"))
    counts = (
        left_join_nullable_key(
            votes, voters.select("voter_id", "voter_gender"), "voter_id"
        )
        .groupBy("candidate_id")
        .agg(
            *(
                F.count_if(gender == name).alias(f"{name}_votes")
                for name in (*GENDERS, OTHER)
            )
        )
    )
    return (
        candidates.select(*CANDIDATE_GROUP)
        .join(counts, "candidate_id", "left")
        .fillna(0)
        .withColumns(
            {f"{name}_share": compute_share(f"{name}_votes") for name in GENDERS}
        )
        .withColumn("gender_gap", F.col("female_share") - F.col("male_share"))
    )


def projected_result(
    votes: DataFrame, voters: DataFrame, candidates: DataFrame, cutoff: datetime
) -> DataFrame:
    """Project the result from the ballots cast before ``cutoff`` (UTC).

    States report at different speeds, so each state's early shares are weighted by its number of
    registered voters rather than by the ballots counted so far.
    """
    early_votes = votes.filter(F.col("voting_time") < utc_literal(cutoff))
    state_sizes = (
        with_demographics(filter_has_location(voters))
        .groupBy(*STATE_COLUMNS)
        .agg(F.count("*").alias("size"))
    )
    projection = (
        count_ballots(
            early_votes, filter_has_location(voters), candidates, STATE_COLUMNS
        )
        .withColumn("share", compute_share("ballots", *STATE_COLUMNS))
        .join(state_sizes, list(STATE_COLUMNS))
        .groupBy("candidate_id")
        .agg(
            sum_or_zero("ballots").alias("counted"),
            F.sum(F.col("share") * F.col("size")).alias("projected"),
        )
    )
    return (
        candidates.select("candidate_id")
        .join(projection, "candidate_id", "left")
        .fillna(0)
        .select(
            "candidate_id",
            "counted",
            compute_share("counted").alias("counted_share"),
            compute_share("projected").alias("projected_share"),
        )
    )
