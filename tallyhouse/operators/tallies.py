"""Candidate and gender vote tallies, shared by batch and streaming jobs.

Neither tally deduplicates, and null is treated as a regular grouping value. Both use partial
aggregation before the shuffle, so skew toward a few candidates adds no cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import CANDIDATE_GROUP, GENDER_GROUP


def sum_or_zero(value: Column | str) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def compute_candidate_tally(events: DataFrame) -> DataFrame:
    """Sum vote weights per candidate. The total is null if all of a candidate's weights are null."""
    return events.groupBy(*CANDIDATE_GROUP).agg(F.sum("vote").alias("votes"))


def compute_gender_tally(events: DataFrame) -> DataFrame:
    """Count events with a non-null ``candidate_id``, per candidate and voter gender."""
    return events.groupBy(*GENDER_GROUP).agg(F.count("candidate_id").alias("votes"))


def compute_combined_tallies(events: DataFrame) -> DataFrame:
    """Compute both tallies in a single pass, with a ``by_gender`` flag to distinguish their rows."""
    by_gender = F.grouping("voter_gender") == 0
    votes = F.when(by_gender, F.count("candidate_id")).otherwise(F.sum("vote"))
    grouped = events.groupingSets([CANDIDATE_GROUP, GENDER_GROUP], *GENDER_GROUP)
    return grouped.agg(votes.alias("votes"), by_gender.alias("by_gender"))
