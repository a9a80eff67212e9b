"""Plans for voter roll maintenance and data quality checks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.payloads import top_level_keys
from tallyhouse.functions.people import VOTING_AGE
from tallyhouse.jobs import exports, roll
from tallyhouse.jobs.erasure import VoterEraser
from tallyhouse.operators.electorate import STATE_COLUMNS
from tallyhouse.operators.messages import decode
from tallyhouse.reports import delivery, roll_quality
from tallyhouse.schemas import POSITION_COLUMNS, ROLL, TEXT, VOTER, VOTERS_TOPIC
from tallyhouse.sources.recording import Recording, read_tables
from tallyhouse.sources.workspace import Workspace

AS_OF_TIME = datetime(2024, 3, 9, 12)


def voter_roll_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the full roll to a new voters topic and return the raw and decoded messages."""
    topic = Workspace(spark, out_dir).topic(VOTERS_TOPIC)
    roll.publish_roll(*read_tables(spark, data_dir, "voters"), topic)
    payload = F.col("msg_value")
    return decode(topic.read(), VOTER).select(
        "msg_key",
        payload.cast("string").alias("msg_json"),
        F.array_size(top_level_keys(payload)).alias("field_count"),
        *VOTER.names,
    )


def voter_roll_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the voters topic into the recorded roll. Return the roll with each voter's outcome."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    voters = out.store_table(ROLL, data.path("voters"), outcome=TEXT)
    original_df = data.read("voters") if voters.load_count() else None
    roll.upsert_roll(
        data.read("voter_messages"), voters, out.table("rejects"), original_df
    )
    return voters.read()


def voter_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 history of each voter on the voters topic."""
    history = roll.build_change_history(*read_tables(spark, data_dir, "voter_messages"))
    return Workspace(spark, out_dir).save("voter_history", history)


def voter_roll_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AS_OF_TIME
) -> DataFrame:
    """Return a point-in-time snapshot of the roll as of ``moment``, built from the voters topic."""
    history = roll.build_change_history(*read_tables(spark, data_dir, "voter_messages"))
    return roll.roll_as_of(history, moment).select(*VOTER.names)


def voter_erasure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase minors' PII from the roll and both topics and return all rewritten rows, decoded."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    tables = {
        name: out.table(name) for name in ("voters", "voter_messages", "vote_messages")
    }
    voters, voter_messages, vote_messages = map(data.read, tables)
    eraser = VoterEraser(voters.filter(F.col("voter_age") < VOTING_AGE))
    eraser.rewrite(
        voters, voter_messages.distinct(), vote_messages, tuple(tables.values())
    )
    roll_df, *topic_dfs = (
        table.read().withColumn("source", F.lit(n)) for n, table in tables.items()
    )
    combined_df = decode(DataFrame.union(*topic_dfs), VOTER).unionByName(
        roll_df, allowMissingColumns=True
    )
    return combined_df.select(
        "source", *POSITION_COLUMNS, "msg_key", "erased", *VOTER.names
    )


def non_voter_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export and return registered voters who have not yet voted, partitioned by state."""
    export = exports.LocationExport(
        spark, Workspace(spark, out_dir).path("non_voters"), STATE_COLUMNS
    )
    export.replace(
        exports.find_non_voters(
            *read_tables(spark, data_dir, "voters", "votes", "ballots")
        )
    )
    return export.read()


def voter_roll_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each roll column: null, blank and distinct counts and the most frequent value."""
    return roll_quality.profile_columns(*read_tables(spark, data_dir, "voters"))


def registration_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive failed profile requests."""
    return delivery.registration_outages(
        *read_tables(spark, data_dir, "voter_responses")
    )


def crowded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses with more than five registered voters."""
    return roll_quality.find_crowded_addresses(
        *read_tables(spark, data_dir, "voters", "votes")
    )


def near_duplicate_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of voters with the same address and age and a fuzzy name match."""
    return roll_quality.find_near_duplicates(*read_tables(spark, data_dir, "voters"))


def duplicate_voter_clusters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return clusters of voters linked by shared emails or phone numbers."""
    clusters = roll_quality.cluster_voters_by_contact(
        *read_tables(spark, data_dir, "voters")
    )
    return Workspace(spark, out_dir).save("voter_clusters", clusters)


def linked_identity_recount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recount the election after deduplicating to one vote per cluster of linked voters."""
    votes, voters, candidates = read_tables(
        spark, data_dir, "votes", "voters", "candidates"
    )
    return roll_quality.recount_by_cluster(
        votes, roll_quality.cluster_voters_by_contact(voters), candidates
    )
