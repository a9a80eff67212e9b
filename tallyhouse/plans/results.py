"""Plans for election results: vote totals, turnout and trends over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.jobs import exports
from tallyhouse.reports import results, timeline, turnout
from tallyhouse.reports.residence import count_votes_by_residence
from tallyhouse.sources.recording import read_tables
from tallyhouse.sources.workspace import Workspace

PROJECTION_CUTOFF = datetime(2024, 3, 9, 12)


def votes_per_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum vote weights per candidate from a batch read of the votes topic."""
    return results.recount_topic(*read_tables(spark, data_dir, "vote_messages"))


def votes_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger rows by candidate and voter gender."""
    return results.tally_ledger_by_gender(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def rehearsal_expected_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected gender tally for a simulated election that ingests the full roll."""
    return results.compute_expected_tally(
        *read_tables(spark, data_dir, "voters", "candidates")
    )


def election_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the final result for each candidate."""
    result = results.election_results(
        *read_tables(spark, data_dir, "votes", "candidates")
    )
    return Workspace(spark, out_dir).save("election_results", result)


def regional_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winner, runner-up and margin in each state."""
    return results.find_regional_winners(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def state_race_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the lead in each state exceeds the number of voters yet to vote."""
    return results.compute_race_calls(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def state_seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate ten seats per state among the parties."""
    return results.allocate_seats(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def party_support_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute party support by age band and gender."""
    return results.compute_party_support(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def candidate_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate's support among women and men."""
    return results.compute_gender_gap(
        *read_tables(spark, data_dir, "votes", "voters", "candidates")
    )


def projected_result(
    spark: SparkSession, data_dir: str, cutoff: datetime = PROJECTION_CUTOFF
) -> DataFrame:
    """Project the final result from ballots cast before the cutoff."""
    input_dfs = read_tables(spark, data_dir, "votes", "voters", "candidates")
    return results.projected_result(*input_dfs, cutoff)


def public_city_results(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export and return city results, partitioned by country, with small counts suppressed."""
    path = Workspace(spark, out_dir).path("public_city_results")
    export = exports.LocationExport(spark, path, ["country"])
    input_dfs = read_tables(spark, data_dir, "votes", "voters", "candidates")
    export.replace(exports.public_city_results(*input_dfs))
    return export.read()


def turnout_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up turnout by city, state and country, with a grand total."""
    return turnout.turnout_by_region(*read_tables(spark, data_dir, "voters", "votes"))


def turnout_by_age_and_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute turnout by age band and gender, with subtotals for both dimensions."""
    return turnout.compute_turnout_by_age_and_gender(
        *read_tables(spark, data_dir, "voters", "votes")
    )


def cumulative_votes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's hourly votes, running total and rank."""
    return timeline.cumulative_votes_by_hour(
        *read_tables(spark, data_dir, "votes", "candidates")
    )


def lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the timestamps at which the leading candidate changed."""
    return timeline.find_lead_changes(
        *read_tables(spark, data_dir, "votes", "candidates")
    )


def vote_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a candidate's ballots per minute relative to the preceding hour."""
    return timeline.detect_vote_bursts(*read_tables(spark, data_dir, "votes"))


def votes_by_residence_when_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count votes per state by residence as of voting time and by current residence."""
    return count_votes_by_residence(
        *read_tables(spark, data_dir, "votes", "voter_messages", "voters")
    )
