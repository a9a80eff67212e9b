"""Approximate plans that trade a small, known error for fixed memory usage."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.bloom import build_bloom_filter, filter_definitely_absent
from tallyhouse.reports import estimates
from tallyhouse.sources.recording import read_tables
from tallyhouse.sources.workspace import Workspace


def approx_distinct_voters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per candidate and day, then merge the sketches to estimate distinct voters."""
    sketches = estimates.build_voter_sketches(
        *read_tables(spark, data_dir, "vote_messages")
    )
    return estimates.estimate_distinct_voters(
        Workspace(spark, out_dir).save("voter_sketches", sketches)
    )


def approx_delivery_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of delivery latency to the votes topic."""
    return estimates.estimate_delivery_latency(
        *read_tables(spark, data_dir, "vote_messages")
    )


def approx_heavy_voter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: keys with more than 0.1% of the messages on the votes topic."""
    return estimates.find_heavy_hitters(*read_tables(spark, data_dir, "vote_messages"))


def approx_unregistered_ballot_screen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of the voter roll and return ballots whose voter is definitely absent."""
    ballots, voters = read_tables(spark, data_dir, "ballots", "voters")
    bloom_filter = Workspace(spark, out_dir).save(
        "roll_filter", build_bloom_filter(voters, "voter_id")
    )
    ballots_to_check = ballots.select("seq", "voter_id", "candidate_id")
    return filter_definitely_absent(
        ballots_to_check, bloom_filter, "voter_id", spread="seq"
    )


def quick_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's vote share and margin of error from a 10% random ledger sample."""
    return estimates.estimate_vote_shares(
        *read_tables(spark, data_dir, "votes", "candidates")
    )
