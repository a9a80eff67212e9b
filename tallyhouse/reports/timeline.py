"""Time-series vote reports. Votes are pre-aggregated by time to keep window inputs small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    epoch_micros,
    floor_time,
)
from tallyhouse.operators.electorate import fill_missing_candidates
from tallyhouse.operators.running import with_previous
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.session import materialize


def _sum_listed_candidate_votes(
    votes: DataFrame, candidates: DataFrame, time_col: str
) -> DataFrame:
    """Sum vote weights by ``time_col`` and candidate, keeping only those in ``candidates``."""
    return (
        votes.dropna(subset=["voting_time", "candidate_id"])
        .groupBy(time_col, "candidate_id")
        .agg(sum_or_zero("vote").alias("votes"))
        .join(candidates.select("candidate_id"), "candidate_id")
    )


def cumulative_votes_by_hour(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each candidate's votes, running total and rank for every hour with any votes."""
    votes_with_hour = votes.withColumn(
        "hour_start", floor_time(F.col("voting_time"), HOUR)
    )
    hourly_votes = _sum_listed_candidate_votes(
        votes_with_hour, candidates, "hour_start"
    )
    running_window = Window.partitionBy("candidate_id").orderBy("hour_start")
    rank_window = Window.partitionBy("hour_start").orderBy(F.desc("running_votes"))
    return (
        fill_missing_candidates(hourly_votes, ["hour_start"], "votes", candidates)
        .withColumn("running_votes", F.sum("votes").over(running_window))
        .withColumn("standing", F.rank().over(rank_window))
    )


def _compute_hour_start_totals(
    vote_deltas: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the total at the start of each hour for candidates with an earlier ledger row."""
    hourly_votes = vote_deltas.groupBy("hour", "candidate_id").agg(
        F.sum("votes").alias("votes")
    )
    candidate_window = Window.partitionBy("candidate_id").orderBy("hour")
    prior_hours_window = candidate_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        fill_missing_candidates(hourly_votes, ["hour"], "votes", candidates, fill=None)
        .withColumn("votes", F.sum("votes").over(prior_hours_window))
        .dropna(subset="votes")
    )


def find_lead_changes(votes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return one row per change of leader, breaking ties by the lowest candidate id.

    Each hour is processed independently from its starting totals. Within an hour, a total below
    another candidate's minimum cannot lead, so it is pruned from later comparisons.
    """
    vote_deltas = materialize(
        _sum_listed_candidate_votes(votes, candidates, "voting_time").withColumn(
            "hour", floor_time(F.col("voting_time"), HOUR)
        )
    )
    hour_window = Window.partitionBy("hour")
    candidate_window = Window.partitionBy("hour", "candidate_id")
    running_window = candidate_window.orderBy("moment")
    valid_until = F.coalesce(
        F.lead("moment").over(running_window) - 1, F.max("moment").over(hour_window)
    )
    has_start_total = F.bool_or(F.col("voting_time").isNull()).over(candidate_window)
    # Starting totals have a null voting_time, so they sort first within their hour.
    intervals = (
        vote_deltas.unionByName(
            _compute_hour_start_totals(vote_deltas, candidates),
            allowMissingColumns=True,
        )
        .withColumn("moment", F.dense_rank().over(hour_window.orderBy("voting_time")))
        .withColumns(
            {"total": F.sum("votes").over(running_window), "until": valid_until}
        )
        .withColumn(
            "worst", F.when(has_start_total, F.min("total").over(candidate_window))
        )
        .withColumn("hopeless", F.col("total") < F.max("worst").over(hour_window))
    )
    interval_end = F.when(F.col("hopeless"), F.col("moment")).otherwise(F.col("until"))
    leaders = materialize(
        intervals.withColumn("at", F.explode(F.sequence("moment", interval_end)))
        .groupBy("hour", "at")
        .agg(
            F.max("voting_time").alias("changed_at"),
            F.min_by("candidate_id", F.struct(-F.col("total"), "candidate_id")).alias(
                "leader_id"
            ),
            F.max("total").alias("leader_votes"),
        )
        .dropna(subset="changed_at")
    )
    previous_leader = F.col("previous.leader_id")
    return (
        with_previous(leaders, [], ["changed_at"], F.col("hour"), ["leader_id"])
        .filter(~F.col("leader_id").eqNullSafe(previous_leader))
        .select(
            "changed_at",
            "leader_id",
            "leader_votes",
            previous_leader.alias("previous_leader_id"),
        )
    )


def detect_vote_bursts(
    votes: DataFrame, min_ballots: int = 5, burst_factor: int = 5
) -> DataFrame:
    """Find minutes when a candidate's ballots exceed ``burst_factor`` times the prior-hour mean."""
    prior_hour_window = (
        Window.partitionBy("candidate_id")
        .orderBy(epoch_micros(F.col("minute_start")))
        .rangeBetween(-HOUR * MICROS_PER_SECOND, -1)
    )
    ballots = F.col("ballots")
    prior_ballots = F.col("prior_hour_ballots")
    return (
        votes.dropna(subset=["candidate_id", "voting_time"])
        .groupBy(
            "candidate_id",
            floor_time(F.col("voting_time"), MINUTE).alias("minute_start"),
        )
        .agg(F.count("*").alias("ballots"))
        .withColumn(
            "prior_hour_ballots",
            F.coalesce(F.sum(ballots).over(prior_hour_window), F.lit(0)),
        )
        .filter(
            (ballots >= min_ballots)
            & (ballots * (HOUR // MINUTE) > prior_ballots * burst_factor)
        )
    )
