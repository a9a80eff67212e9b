"""Joins between the voter roll, vote ledger and candidates, shared by most reports.

``voter_id`` is unique in both the roll and the ledger, so their join has no hot keys. Candidates
are joined only after aggregation, so popular candidates do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.people import (
    age_band,
    gender_group,
    has_location,
    parse_location,
)
from tallyhouse.operators.tallies import sum_or_zero
from tallyhouse.schemas import CANDIDATE_GROUP
from tallyhouse.session import materialize

STATE_COLUMNS = ("country", "state")
CITY_COLUMNS = (*STATE_COLUMNS, "city")

_CANDIDATE_BLOCKS = 16


def with_demographics(voters: DataFrame) -> DataFrame:
    """Add ``age_band``, ``gender``, ``country``, ``state`` and ``city`` to the voter roll."""
    return voters.withColumns(
        {
            "age_band": age_band(F.col("voter_age")),
            "gender": gender_group(F.col("voter_gender")),
            **parse_location(F.col("address")),
        }
    )


def filter_has_location(voters: DataFrame) -> DataFrame:
    """Return the voters whose address contains a location."""
    return voters.filter(has_location(F.col("address")))


def with_voted(voters: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``voted``: whether the voter has a ledger row, regardless of candidate or weight."""
    voted_ids = votes.select("voter_id", F.lit(True).alias("voted"))
    return voters.join(voted_ids, "voter_id", "left").fillna({"voted": False})


def count_turnout(
    voters: DataFrame, votes: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return ``registered`` and ``voted`` counts for the voter roll, grouped by ``group_cols``."""
    return (
        with_voted(with_demographics(voters), votes)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("registered"), F.count_if("voted").alias("voted"))
    )


def count_ballots(
    votes: DataFrame,
    voters: DataFrame,
    candidates: DataFrame,
    group_cols: Sequence[str],
) -> DataFrame:
    """Return ``ballots`` (row count) and ``votes`` (weight sum) by ``group_cols`` and candidate.

    Ledger rows with an unknown voter or candidate are excluded.
    """
    return (
        votes.join(with_demographics(voters), "voter_id")
        .groupBy(*group_cols, "candidate_id")
        .agg(F.count("*").alias("ballots"), sum_or_zero("vote").alias("votes"))
        .join(candidates.select(*CANDIDATE_GROUP), "candidate_id")
    )


def fill_missing_candidates(
    counts: DataFrame,
    keys: Sequence[str],
    count_col: str,
    candidates: DataFrame,
    fill: int | None = 0,
) -> DataFrame:
    """Densify ``counts`` to one row per key and candidate, using ``fill`` for missing counts.

    The cross join of keys and candidates has no more rows than the output. It is bucketed by
    candidate, so a long candidate list need not fit into one task or a broadcast.
    """
    counts = materialize(counts.select(*keys, "candidate_id", count_col))
    bucket = F.pmod(F.hash("candidate_id"), F.lit(_CANDIDATE_BLOCKS))
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(_CANDIDATE_BLOCKS - 1)))
    fill_rows = (
        counts.select(*keys)
        .distinct()
        .withColumn("_block", all_buckets)
        .join(candidates.select("candidate_id", bucket.alias("_block")), "_block")
        .select(*keys, "candidate_id", F.lit(fill).cast("long").alias(count_col))
    )
    return (
        counts.unionByName(fill_rows)
        .groupBy(*keys, "candidate_id")
        .agg(F.sum(count_col).alias(count_col))
    )
