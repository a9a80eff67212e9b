"""Plans that populate the store: registration, vote ingestion, the ledger and end-to-end runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.election import Election, Settings
from tallyhouse.functions.payloads import json_member_types
from tallyhouse.jobs import ledger, registration
from tallyhouse.jobs.snapshot import compute_control_totals, copy_store
from tallyhouse.operators.messages import decode, decode_votes, decode_origin
from tallyhouse.operators.profiles import get_first_person
from tallyhouse.schemas import (
    BALLOT,
    LEDGER,
    LONG,
    MESSAGE,
    POSITION_COLUMNS,
    ROLL,
    VOTE,
    VOTE_EVENT,
    VOTER,
    VOTERS_TOPIC,
    VOTES_TOPIC,
    select_fields,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.landing import write_landed_lines, read_landed_lines
from tallyhouse.sources.recording import Recording, read_tables
from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import new_load_name
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming.intake import (
    start_ballot_intake,
    start_registration,
    start_vote_intake,
)
from tallyhouse.streaming.runner import Progress, await_all


def seed_candidates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create an empty store, seed its candidates and return the candidate table."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    store = out.store(data)
    registration.seed_candidates(
        data.read("candidate_responses"), store, out.journal("candidates")
    )
    return store.candidates.read()


def register_voters(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load profile responses into the recorded roll and return the decoded voter messages."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    roll = out.store_table(ROLL, data.path("voters"))
    topic = out.topic(VOTERS_TOPIC)
    responses = data.read("voter_responses")
    journal = out.journal("registration")
    registration.register_voters(responses, roll, topic, journal, new_load_name())
    return decode(topic.read(), VOTER).select("msg_key", *VOTER.names)


def register_voters_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream raw profile lines into an empty roll, restarting once, and return the roll."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    roll = out.store_table(ROLL, line_id=LONG)
    topic = out.topic(VOTERS_TOPIC)
    journal = out.journal("registration")
    progress = Progress(out.path("progress"))

    def run_stream(snapshot: Recording) -> None:
        lines = snapshot.stream("profile_lines")
        await_all(start_registration(lines, roll, topic, journal, progress))

    data.with_restart("profile_lines", "line_id", run_stream)
    return roll.read()


def registration_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the rejected profile responses with their rejection reasons."""
    rejected_df = registration.explain_rejections(
        *read_tables(spark, data_dir, "voter_responses", "voters")
    )
    return Workspace(spark, out_dir).save("registration_rejects", rejected_df)


def profile_file_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse landing-zone JSON Lines files into a typed table and return one flat row per line."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    landing_path = out.path(f"landing/{new_load_name()}")
    write_landed_lines(data.read("profile_lines"), landing_path)
    responses = out.table("responses", partition_by=["corrupt"])
    registration.scan_profile_lines(read_landed_lines(spark, landing_path), responses)
    person = get_first_person()
    return responses.read().select(
        "file_name",
        "corrupt",
        "seq",
        "status_code",
        F.array_size("results").alias("result_count"),
        person["login"]["uuid"].alias("uuid"),
        person["name"]["first"].alias("first_name"),
        person["name"]["last"].alias("last_name"),
        person["dob"]["age"].alias("age"),
        person["location"]["street"]["number"].alias("street_number"),
        person["location"]["city"].alias("city"),
    )


def vote_intake_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest one vote per voter on the voters topic and return events with their source offsets."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    store = out.store(data, "candidates")
    journal = out.journal("intake")
    voters_topic = data.topic(VOTERS_TOPIC)
    votes_topic = out.topic(VOTES_TOPIC)
    progress = Progress(out.path("progress"))
    await_all(start_vote_intake(voters_topic, store, votes_topic, journal, progress))
    source_columns = decode_origin(select_fields(MESSAGE, *POSITION_COLUMNS))
    return decode_votes(votes_topic.read()).select(*source_columns, *VOTE_EVENT.names)


def vote_event_passthrough(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest votes with the full voter payload and return each event with its JSON field types."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    settings = Settings(home=out.path("election"), carry_payload=True)
    election = Election(
        spark, settings, out.store(data, "candidates"), data.topic(VOTERS_TOPIC)
    )
    election.stream(election.start_intake)
    id_columns = ("voter_id", "candidate_id")
    payload = F.col("msg_value")
    return decode_votes(election.topic(VOTES_TOPIC).read(), *id_columns).select(
        *decode_origin(select_fields(MESSAGE, *POSITION_COLUMNS)),
        *id_columns,
        json_member_types(payload).alias("field_types"),
        payload.cast("string").alias("body"),
    )


def ballot_intake_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream ballots into the recorded ledger, restarting once, and return the new events."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    store = out.store(data, "candidates", "voters", "votes")
    run_concurrently(spark, store.voters.absorb_base, store.votes.absorb_base)
    topic = out.topic(VOTES_TOPIC)
    journal = out.journal("ballots")
    progress = Progress(out.path("progress"))

    def run_stream(snapshot: Recording) -> None:
        await_all(
            start_ballot_intake(
                snapshot.stream("ballots"), store, topic, journal, progress
            )
        )

    data.with_restart("ballots", "seq", run_stream)
    return decode_votes(topic.read()).select(
        *decode_origin(select_fields(BALLOT, "seq")), *VOTE_EVENT.names
    )


def one_vote_per_voter(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify ballots as accepted or rejected and return each ballot with its status."""
    classified_table = Workspace(spark, out_dir).table(
        "sorted_ballots", partition_by=["accepted"]
    )
    ledger.classify_ballots(
        Recording(spark, data_dir).read("ballots"), classified_table
    )
    return classified_table.read().drop("accepted")


def ledger_merge_ballots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge ballots into the recorded ledger twice to exercise idempotency. Return the ledger."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    votes = out.store_table(LEDGER, data.path("votes"), seq=LONG)
    for _ in range(2):
        ledger.merge_ballots(
            data.read("ballots"), votes, out.journal("ballots"), new_load_name()
        )
    return votes.read().withColumnRenamed("seq", "ballot_seq")


def ledger_rebuild_from_topic(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the ledger from the votes topic and return it with source partitions and offsets."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    votes = out.store_table(LEDGER, msg_partition=LONG, msg_offset=LONG)
    messages = data.read("vote_messages")
    ledger.rebuild_ledger(messages, votes, out.journal("rebuild"), new_load_name())
    return votes.read().select(*POSITION_COLUMNS, *VOTE.names)


def republish_missing_votes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish ledger votes missing from the votes topic and return the new events, decoded."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    topic = out.topic(VOTES_TOPIC, base=data.path("vote_messages"))
    input_dfs = read_tables(spark, data_dir, "votes", "voters", "candidates")
    load_name = new_load_name()
    ledger.republish_missing_votes(*input_dfs, topic, load_name)
    events = decode_votes(topic.table.read_load(load_name)).select(
        "msg_key", *VOTE_EVENT.names
    )
    return events.withColumn("voting_time", F.col("voting_time").cast("string"))


def store_snapshot_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy the recorded store, overwrite the copy and return its row counts and checksums."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    source = out.store(data, "candidates", "voters", "votes")
    target = Store.open(spark, out.path("snapshot"))
    for _ in range(2):
        copy_store(spark, source, target)
    return compute_control_totals(target, checksum_type="bigint")


def election_end_to_end(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all four stages on the profile responses and return a three-way tally reconciliation."""
    election = Election(spark, Settings(home=out_dir))
    responses = read_tables(spark, data_dir, "candidate_responses", "voter_responses")
    election.run(*responses, new_load_name())
    return election.cross_check(election.index().read())
