"""Batch plans over the recorded topics: archives, changelogs and health checks."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.jobs import archive, compaction, daily_tally
from tallyhouse.reports import changelogs, delivery
from tallyhouse.schemas import CANDIDATE_TALLY_TOPIC, POSITION_COLUMNS
from tallyhouse.sources.recording import Recording, read_tables
from tallyhouse.sources.workspace import Workspace


def _read_all_messages(data: Recording) -> DataFrame:
    """Union the messages from all topics, with the table or tally topic name in ``source``."""
    message_dfs = [data.read("tally_messages").withColumnRenamed("topic", "source")]
    for table_name in ("voter_messages", "vote_messages"):
        message_dfs.append(
            data.read(table_name).withColumn("source", F.lit(table_name))
        )
    return reduce(DataFrame.unionByName, message_dfs)


def vote_event_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the votes topic into a table partitioned by vote date and return the table."""
    events = Workspace(spark, out_dir).table("vote_events", partition_by=["vote_date"])
    archive.archive_events(*read_tables(spark, data_dir, "vote_messages"), events)
    return events.read()


def vote_message_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid vote messages and return them with their rejection reasons."""
    classified_table = Workspace(spark, out_dir).table(
        "screened_votes", partition_by=["quarantined"]
    )
    archive.quarantine_invalid_messages(
        *read_tables(spark, data_dir, "vote_messages"), classified_table
    )
    quarantined_df = classified_table.read().filter("quarantined")
    return quarantined_df.select(*POSITION_COLUMNS, "msg_key", "reason", "value_bytes")


def incremental_daily_tally(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the votes topic incrementally by day, reload the last day and return the tally."""
    messages = Recording(spark, data_dir).read("vote_messages")
    out = Workspace(spark, out_dir)
    increments = out.table("daily_increments", daily_tally.DAILY_TALLY)
    summary = out.table("daily_tally", daily_tally.DAILY_TALLY)
    days = daily_tally.list_arrival_days(messages)
    daily_tally.load_days(messages, increments, summary, days)
    daily_tally.load_days(messages, increments, summary, days[-1:])
    return summary.read()


def compacted_voters_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compact the voters topic and return the latest message per key with the bytes saved."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    compacted_table = out.table("compacted_voters")
    compaction.compact_topic(
        data.read("voter_messages"), compacted_table, out.table("rejects")
    )
    out.save("compaction_totals", compaction.compaction_totals(compacted_table.read()))
    hashed_df = compacted_table.read().withColumn("msg_value", F.md5("msg_value"))
    return hashed_df.withColumnRenamed("msg_value", "value_md5")


def current_totals_from_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current total for each group on both tally topics."""
    return changelogs.summarize_current_totals(
        *read_tables(spark, data_dir, "tally_messages")
    )


def tally_changelog_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas between consecutive published candidate totals and flag decreases."""
    return changelogs.compute_total_deltas(
        Recording(spark, data_dir).topic(CANDIDATE_TALLY_TOPIC).read()
    )


def tally_as_of_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published candidate totals as of the end of each hour."""
    messages = Recording(spark, data_dir).topic(CANDIDATE_TALLY_TOPIC).read()
    return changelogs.compute_hourly_snapshots(messages)


def tally_topics_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the candidate tally with the gender tally for each candidate."""
    return changelogs.compare_tallies(*read_tables(spark, data_dir, "tally_messages"))


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level JSON keys and their observed types on each topic."""
    return delivery.profile_json_fields(_read_all_messages(Recording(spark, data_dir)))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing offsets on each topic."""
    return delivery.find_offset_gaps(_read_all_messages(Recording(spark, data_dir)))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each topic's partition skew by message count and bytes."""
    return delivery.compute_partition_load(
        _read_all_messages(Recording(spark, data_dir))
    )


def votes_lost_by_allowance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute votes dropped per candidate at each allowed lateness: a minute, an hour or longer."""
    return delivery.compute_lateness_losses(
        *read_tables(spark, data_dir, "vote_messages")
    )
