"""Vote counts by voter residence, using a point-in-time address lookup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.people import parse_location
from tallyhouse.operators.electorate import STATE_COLUMNS
from tallyhouse.operators.keyed import (
    detect_hot_keys,
    left_join_nullable_key,
    salted_join,
)
from tallyhouse.operators.messages import decode
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import ARRIVAL_ORDER, VOTER, select_fields
from tallyhouse.session import materialize

_RESIDENCE_PERIODS = ("then", "now")


def count_votes_by_residence(
    votes: DataFrame, messages: DataFrame, voters: DataFrame
) -> DataFrame:
    """Count votes per state and candidate, by residence at voting time and by current residence.

    The address comes from the voter's latest message on the voters topic as of that time, even if
    the message has no address. If there is no such message, it falls back to the roll. Every vote
    is counted once in each total.
    """
    location = parse_location(F.col("address"))
    residence = F.struct(*(location[name].alias(name) for name in STATE_COLUMNS)).alias(
        "home"
    )
    updates = decode(messages, select_fields(VOTER, "voter_id", "address")).dropna(
        subset="voter_id"
    )
    updates = materialize(updates.select("voter_id", *ARRIVAL_ORDER, residence))

    voting_times = votes.select("voter_id", "voting_time")
    arrival_order = F.struct(*ARRIVAL_ORDER)
    joined = salted_join(
        updates,
        voting_times,
        ["voter_id"],
        ARRIVAL_ORDER,
        "inner",
        detect_hot_keys(updates, ["voter_id"]),
    )
    residences = joined.groupBy("voter_id").agg(
        F.max_by(
            "home", F.when(F.col("msg_time") <= F.col("voting_time"), arrival_order)
        ).alias("then"),
        F.max_by("home", arrival_order).alias("now"),
    )
    residences = voters.select("voter_id", residence).join(
        residences, "voter_id", "full"
    )
    residence_by_period = F.posexplode(
        F.array(*(F.coalesce(period, "home") for period in _RESIDENCE_PERIODS))
    )
    sum_exprs = (
        sum_or_zero(F.when(F.col("moment") == index, F.col("vote"))).alias(
            f"votes_{period}"
        )
        for index, period in enumerate(_RESIDENCE_PERIODS)
    )
    return (
        left_join_nullable_key(votes, residences, "voter_id")
        .select("candidate_id", "vote", residence_by_period.alias("moment", "home"))
        .groupBy(*(f"home.{name}" for name in STATE_COLUMNS), "candidate_id")
        .agg(*sum_exprs)
    )
