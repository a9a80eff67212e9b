"""Plans that run streaming queries over the recorded topics and return their final results."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.election import Election, Settings
from tallyhouse.operators.keyed import join_null_safe
from tallyhouse.operators.messages import decode
from tallyhouse.reports import changelogs
from tallyhouse.reports.changelogs import get_latest_totals
from tallyhouse.schemas import (
    CANDIDATE_GROUP,
    CANDIDATE_TALLY_TOPIC,
    GENDER_GROUP,
    GENDER_TALLY_TOPIC,
    POSITION_COLUMNS,
    ROLL,
    VOTERS_TOPIC,
    VOTES_TOPIC,
    select_fields,
)
from tallyhouse.sources.index import FolderIndex
from tallyhouse.sources.recording import Recording
from tallyhouse.sources.workspace import Workspace
from tallyhouse.streaming import (
    indexing,
    lateness,
    matching,
    privacy,
    tallies,
    voters,
    windows,
)
from tallyhouse.streaming.changelog import get_latest_revisions
from tallyhouse.streaming.runner import Progress, await_all, start_all

BACKFILL_CUTOFF = datetime(2024, 3, 10)
GENDER_STOP = datetime(2024, 3, 9)
CANDIDATE_STOP = datetime(2024, 3, 10)

ROLL_STATUS_SQL = """
    SELECT party, roll_status, sum(vote) AS votes, max(voting_time) AS last_vote_at
    FROM (
        SELECT party, vote, voting_time,
               CASE WHEN voters.voter_id IS NULL THEN 'unknown'
                    WHEN live_votes.address <=> voters.address THEN 'same'
                    ELSE 'differs' END AS roll_status
        FROM live_votes LEFT JOIN voters ON live_votes.voter_id = voters.voter_id
    )
    GROUP BY party, roll_status
"""

YOUNG_VOTERS_SQL = """
    SELECT party, candidate_gender, voter_gender,
           count(*) AS events, sum(vote) AS votes, avg(voter_age) AS mean_age
    FROM live_votes
    WHERE candidate_id IS NOT NULL AND voter_age BETWEEN 18 AND 29
    GROUP BY party, candidate_gender, voter_gender
"""


def _init_plan_context(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[Recording, Workspace, Progress]:
    out = Workspace(spark, out_dir)
    return Recording(spark, data_dir), out, Progress(out.path("progress"))


def _read_latest_totals(out: Workspace) -> DataFrame:
    candidate_totals, gender_totals = (
        get_latest_totals(out.topic(name).read()).select(
            F.lit(name).alias("topic"), "*"
        )
        for name in (CANDIDATE_TALLY_TOPIC, GENDER_TALLY_TOPIC)
    )
    return candidate_totals.union(gender_totals)


def live_tallies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run both streaming tallies, restarting once, and return the latest total per group."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    sinks = out.topic(CANDIDATE_TALLY_TOPIC), out.topic(GENDER_TALLY_TOPIC)

    def run_stream(snapshot: Recording) -> None:
        await_all(
            tallies.start_live_tallies(snapshot.topic(VOTES_TOPIC), *sinks, progress)
        )

    data.with_restart("vote_messages", "msg_offset", run_stream)
    return _read_latest_totals(out)


def independent_tallies_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stop and resume both tally streams independently. Return the interim and final totals."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    start_fns = {
        CANDIDATE_TALLY_TOPIC: tallies.start_candidate_tally,
        GENDER_TALLY_TOPIC: tallies.start_gender_tally,
    }

    def start_tally(name: str, snapshot: Recording) -> StreamingQuery:
        return start_fns[name](
            snapshot.topic(VOTES_TOPIC), out.topic(name), progress.child(name)
        )

    gender_input, candidate_input, full_input = data.stopped_at(
        [GENDER_STOP, CANDIDATE_STOP]
    )
    totals_at_stop = out.table("totals_at_stop")
    if not totals_at_stop.load_count():
        await_all(
            *start_all(map(start_tally, start_fns, (candidate_input, gender_input)))
        )
        totals_at_stop.replace(
            _read_latest_totals(out).withColumnRenamed("votes", "votes_at_stop")
        )
    for name in reversed(start_fns):
        await_all(start_tally(name, full_input))
    join_keys = ("topic", *GENDER_GROUP)
    joined_df = join_null_safe(
        _read_latest_totals(out), totals_at_stop.read(), join_keys, "left"
    )
    return joined_df.select(*join_keys, "votes_at_stop", "votes")


def tally_backfill_then_live(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    handover: datetime = BACKFILL_CUTOFF,
) -> DataFrame:
    """Backfill up to ``handover`` in batch, stream the rest and return both stages' totals."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    source = data.topic(VOTES_TOPIC)
    sink = out.topic(CANDIDATE_TALLY_TOPIC)
    backlog = out.table("backlog")
    await_all(
        tallies.start_tally_from_backlog(source, handover, backlog, sink, progress)
    )
    backfill_df = tallies.read_backlog_totals(backlog).withColumnRenamed(
        "votes", "backlog_votes"
    )
    joined_df = join_null_safe(
        get_latest_totals(sink.read()), backfill_df, CANDIDATE_GROUP, "left"
    )
    return joined_df.select(*CANDIDATE_GROUP, "backlog_votes", "votes")


def index_tallies_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the candidate tally topic, replay it with a new checkpoint and return the index."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    topic = data.topic(CANDIDATE_TALLY_TOPIC)
    rejects = out.table("rejects")
    index = FolderIndex(spark, out.path("index"))
    for run_name in ("first", "replay"):
        await_all(
            indexing.start_indexing(topic, index, rejects, progress.child(run_name))
        )
    return index.read().select(
        "doc_id", *CANDIDATE_GROUP, "votes", "field_names", "body"
    )


def index_standings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the candidate tally topic and return each candidate's latest document and rank."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    topic = data.topic(CANDIDATE_TALLY_TOPIC)
    index = FolderIndex(spark, out.path("index"))
    await_all(indexing.start_indexing(topic, index, out.table("rejects"), progress))
    return changelogs.index_standings(index.read())


def gender_standings_upsert_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the gender tally topic into a standings table, restarting once. Return the table."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    standings = out.table("standings", indexing.STANDING)
    rejects = out.table("rejects")

    def run_stream(snapshot: Recording) -> None:
        topic = snapshot.topic(GENDER_TALLY_TOPIC)
        await_all(indexing.start_standings(topic, standings, rejects, progress))

    data.with_restart("tally_messages", "msg_offset", run_stream)
    updated_at = F.col("msg_time").alias("updated_at")
    return standings.read().select(
        *GENDER_GROUP, "votes", updated_at, *POSITION_COLUMNS
    )


def anonymous_vote_publish(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Republish votes with PII removed and return the new messages, decoded."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    anonymized_topic = out.topic("anonymous_votes")
    await_all(
        privacy.start_anonymous_feed(
            data.topic(VOTES_TOPIC), anonymized_topic, progress
        )
    )
    schema = select_fields(privacy.ANONYMIZED_VOTE, *privacy.TALLY_FIELDS)
    return decode(anonymized_topic.read(), schema).select(*schema.names)


def stream_deduplicated_tally(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Tally only the first message per voter, restarting once, and return the final totals."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    totals = out.table("totals")

    def run_stream(snapshot: Recording) -> None:
        await_all(
            voters.start_deduplicated_tally(
                snapshot.topic(VOTES_TOPIC), totals, progress
            )
        )

    data.with_restart("vote_messages", "msg_time", run_stream)
    return totals.read()


def stream_sql_over_votes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate votes from voters aged 18 to 29 with streaming SQL and return the result."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    topic = data.topic(VOTES_TOPIC)
    changelog = out.table("changelog")
    query = tallies.start_sql_over_votes(
        topic, "live_votes", YOUNG_VOTERS_SQL, changelog, progress
    )
    await_all(query)
    return get_latest_revisions(
        changelog, ["party", "candidate_gender", "voter_gender"]
    )


def election_live_sql(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check votes against the roll with a SQL query started mid-ingestion and return its result."""
    data = Recording(spark, data_dir)
    out = Workspace(spark, out_dir)
    settings = Settings(home=out.path("election"))
    store = out.store(data, "candidates", "voters")
    election = Election(spark, settings, store)
    start_sql_query = partial(
        election.start_sql, "roll_status", "live_votes", ROLL_STATUS_SQL
    )

    def run_streams(snapshot: Recording) -> None:
        stages = [
            Election(spark, settings, store, snapshot.topic(VOTERS_TOPIC)).start_intake
        ]
        if store.votes.load_count():
            stages.append(start_sql_query)
        await_all(
            *start_all(query for start_stage in stages for query in start_stage())
        )

    data.with_restart("voter_messages", "msg_time", run_streams)
    election.stream(start_sql_query)
    return get_latest_revisions(
        election.sql_changelog("roll_status"), ["party", "roll_status"]
    )


def stream_votes_per_minute(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count votes per candidate and minute, restarting once, and return the final totals."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    changelog = out.table("changelog")

    def run_stream(snapshot: Recording) -> None:
        await_all(
            windows.start_minute_totals(
                snapshot.topic(VOTES_TOPIC), changelog, progress
            )
        )

    data.with_restart("vote_messages", "msg_offset", run_stream)
    return get_latest_revisions(changelog, windows.MINUTE_KEY)


def stream_closed_minute_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Finalize each one-minute window exactly once across a restart. Return the closed windows."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    sink = out.table("closed_minutes")
    tables = (
        sink,
        out.table("open_minutes", windows.OPEN_MINUTE),
        out.table("dropped_votes"),
    )

    def run_stream(snapshot: Recording) -> None:
        await_all(
            windows.start_closed_minutes(snapshot.topic(VOTES_TOPIC), *tables, progress)
        )

    data.with_restart("vote_messages", "msg_time", run_stream)
    return sink.read()


def stream_party_momentum(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track party vote share in one-hour windows sliding every 15 minutes. Return all windows."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    changelog = out.table("changelog")
    await_all(
        windows.start_party_momentum(data.topic(VOTES_TOPIC), changelog, progress)
    )
    return windows.read_party_momentum(changelog)


def stream_late_votes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return votes over a minute behind their partition's max event time, restarting once."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    sink = out.table("late_votes")
    state = out.table("newest", lateness.MAX_EVENT_TIME_SCHEMA)

    def run_stream(snapshot: Recording) -> None:
        await_all(
            lateness.start_late_votes(
                snapshot.topic(VOTES_TOPIC), sink, state, progress
            )
        )

    data.with_restart("vote_messages", "msg_offset", run_stream)
    return sink.read()


def stream_turnout_by_state(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track turnout per state from the votes topic and return the final figures."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    roll = out.store_table(ROLL, data.path("voters"))
    turnout = out.table("turnout")
    roll.absorb_base()
    await_all(voters.start_turnout(data.topic(VOTES_TOPIC), roll, turnout, progress))
    return turnout.read().drop("roll_loads")


def stream_registration_to_vote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join registrations to votes within one hour and return one row per voter message."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    sources = data.topic(VOTERS_TOPIC), data.topic(VOTES_TOPIC)
    arrivals = out.table("arrivals", partition_by=["is_vote"])
    changelog = out.table("changelog")
    await_all(
        matching.start_registration_matching(*sources, arrivals, changelog, progress)
    )
    return get_latest_revisions(changelog, POSITION_COLUMNS)


def stream_conflicting_vote_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit and return one alert per voter who votes for more than one candidate."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    alerts = out.table("alerts")
    await_all(voters.start_conflict_alerts(data.topic(VOTES_TOPIC), alerts, progress))
    return alerts.read()


def stream_ballot_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize the ballot stream by voter and return sessions with at least two ballots."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    changelog = out.table("changelog")
    await_all(
        windows.start_ballot_activity(data.stream("ballots"), changelog, progress)
    )
    return windows.read_ballot_sessions(changelog)


def stream_approx_voters_per_party(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct voters per party with fixed-size state and return the final estimates."""
    data, out, progress = _init_plan_context(spark, data_dir, out_dir)
    changelog = out.table("changelog")
    await_all(
        voters.start_party_voter_estimates(data.topic(VOTES_TOPIC), changelog, progress)
    )
    return get_latest_revisions(changelog, ["party"])
