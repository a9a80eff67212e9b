"""Plans that reconcile the ledger, the ballots and the votes topic."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.messages import decode
from tallyhouse.reports import audits
from tallyhouse.schemas import VOTER, select_fields
from tallyhouse.sources.recording import read_tables
from tallyhouse.sources.workspace import Workspace


def ledger_topic_reconciliation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the voters whose records differ between the ledger and the votes topic."""
    discrepancies = audits.reconcile_ledger(
        *read_tables(spark, data_dir, "votes", "vote_messages")
    )
    return Workspace(spark, out_dir).save("reconciliation", discrepancies)


def recount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live count with a one-vote-per-voter recount and with the ledger."""
    return audits.recount_audit(*read_tables(spark, data_dir, "votes", "vote_messages"))


def repeat_voter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each voter who submitted more than one ballot."""
    return audits.find_repeat_voters(*read_tables(spark, data_dir, "ballots"))


def changed_vote_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes that would move between candidates if each voter's last ballot counted."""
    return audits.count_changed_votes(*read_tables(spark, data_dir, "ballots"))


def ledger_integrity_violations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return ledger rows with unknown IDs, underage voters, null times or invalid weights."""
    tables = read_tables(spark, data_dir, "votes", "voters", "candidates")
    return Workspace(spark, out_dir).save(
        "violations", audits.find_ledger_violations(*tables)
    )


def candidate_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the name and party variants for each candidate ID on the votes topic."""
    return audits.find_label_variants(
        *read_tables(spark, data_dir, "vote_messages", "candidates")
    )


def event_roll_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find voter attributes in vote events that differ from the voter roll."""
    return audits.find_roll_mismatches(
        *read_tables(spark, data_dir, "vote_messages", "voters")
    )


def voter_whereabouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count voters in each combination of sources: roll, topics, pending ballots and ledger."""
    voters, registrations, ballots, votes, events = read_tables(
        spark, data_dir, "voters", "voter_messages", "ballots", "votes", "vote_messages"
    )
    voter_id_schema = select_fields(VOTER, "voter_id")
    return audits.voter_whereabouts(
        on_roll=voters,
        on_voters_topic=decode(registrations, voter_id_schema),
        in_ballots=ballots,
        in_ledger=votes,
        on_votes_topic=decode(events, voter_id_schema),
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample of ledger rows, stratified by candidate."""
    return audits.audit_sample(*read_tables(spark, data_dir, "votes"))
