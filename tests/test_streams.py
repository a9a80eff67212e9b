"""Tests for streaming tallies: incremental output and handling of late and duplicate votes."""

import json

import pytest

from tallyhouse.plans import live
from tallyhouse.schemas import (
    ARRIVAL_ORDER,
    BALLOT,
    CANDIDATE_TALLY_TOPIC,
    GENDER_TALLY_TOPIC,
    VOTE_EVENT,
    VOTER,
)
from tallyhouse.session import session_settings
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.streaming import lateness, privacy, tallies, voters, windows
from tallyhouse.streaming.runner import (
    Progress,
    await_all,
    start_foreach_batch,
    start_all,
)
from tests.compare import collect_sorted_rows
from tests.faults import SimulatedCrash, crash, killed_at
from tests.rows import (
    time_after_open,
    append_messages_at_offsets,
    make_df,
    make_message,
    make_vote,
)


@pytest.fixture
def votes(out):
    return out.topic("votes")


def read_published_payloads(topic) -> list[dict]:
    return [
        json.loads(message.msg_value)
        for message in topic.read().orderBy(*ARRIVAL_ORDER).collect()
    ]


def get_vote_total_history(topic, candidate_id: str) -> list[int]:
    return [
        total["votes"]
        for total in read_published_payloads(topic)
        if total.get("candidate_id") == candidate_id
    ]


def test_updated_groups_emit_cumulative_totals_including_late_votes(
    spark, out, votes, progress
):
    sinks = out.topic("per_candidate"), out.topic("per_gender")
    batches = [
        [
            make_message(0, make_vote("v1", "a", time_after_open(hours=9))),
            make_message(1, make_vote("v2", "b", time_after_open(hours=9))),
        ],
        [make_message(2, make_vote("v3", "a", time_after_open(hours=12), vote=3))],
        [make_message(3, make_vote("v1", "a", time_after_open(days=-400), vote=-1))],
    ]
    for batch in batches:
        append_messages_at_offsets(spark, votes, *batch)
        query = tallies.start_live_tallies(votes, *sinks, progress)
        await_all(query)
    assert [
        get_vote_total_history(sinks[0], candidate_id) for candidate_id in "ab"
    ] == [[1, 4, 3], [1]]
    assert [
        get_vote_total_history(sinks[1], candidate_id) for candidate_id in "ab"
    ] == [[1, 2, 3], [1]]
    assert query.lastProgress.eventTime["watermark"].startswith("2024-03-08T11:59:00")


def test_tally_query_fails_on_publish_error_and_recovers_on_restart(
    spark, out, votes, progress
):
    sinks = out.topic("per_candidate"), out.topic("per_gender")
    append_messages_at_offsets(spark, votes, make_message(0, make_vote("v1", "a")))
    with killed_at(sinks[1], "publish"):
        await_all(tallies.start_live_tallies(votes, *sinks, progress))
    append_messages_at_offsets(spark, votes, make_message(1, make_vote("v2", "a")))
    await_all(tallies.start_live_tallies(votes, *sinks, progress))
    assert (
        get_vote_total_history(sinks[0], "a")
        == get_vote_total_history(sinks[1], "a")
        == [1, 2]
    )


def test_small_state_uses_few_partitions_regardless_of_session_config(
    spark, out, votes, progress
):
    append_messages_at_offsets(spark, votes, make_message(0, make_vote("v1", "a")))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4000"}):
        original_conf = spark.conf.getAll
        query = tallies.start_candidate_tally(votes, out.topic("totals"), progress)
        await_all(query)
        assert spark.conf.getAll == original_conf
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 16


def test_stream_resumes_from_backlog_without_double_counting(
    spark, out, votes, progress
):
    backlog = out.table("backlog")
    totals = out.topic("totals")
    for offsets in (range(4), range(4, 5)):
        append_messages_at_offsets(
            spark,
            votes,
            *(make_message(offset, make_vote("v", "a")) for offset in offsets),
        )
        await_all(
            tallies.start_tally_from_backlog(
                votes, time_after_open(seconds=3), backlog, totals, progress
            )
        )
    assert get_vote_total_history(totals, "a") == [3, 4, 5]
    with pytest.raises(ValueError, match="another handover"):
        tallies.start_tally_from_backlog(
            votes, time_after_open(seconds=9), backlog, totals, progress
        )


def test_deduplicated_tally_counts_late_first_vote_and_drops_late_duplicate(
    spark, out, votes, progress
):
    totals = out.table("totals")
    batches = [
        [make_message(0, make_vote("v1", "a", time_after_open(hours=10)))],
        [make_message(1, make_vote("v2", "b", time_after_open(days=90)))],
        [
            make_message(2, make_vote("v3", "a", time_after_open(hours=9))),
            make_message(3, make_vote("v1", "b", time_after_open(days=91))),
        ],
    ]
    for batch in batches:
        append_messages_at_offsets(spark, votes, *batch)
        await_all(voters.start_deduplicated_tally(votes, totals, progress))
    assert collect_sorted_rows(totals.read(), "candidate_id", "votes") == [
        ("a", 2),
        ("b", 1),
    ]


def test_running_totals_reset_after_checkpoint_loss(spark, out, store, votes, progress):
    store.voters.append(make_df(spark, VOTER, [("v1",), ("v2",)]), "roll")
    append_messages_at_offsets(
        spark,
        votes,
        make_message(0, make_vote("v1", "a")),
        make_message(1, make_vote("v9", "a", time_after_open(hours=1))),
    )
    totals, turnout, late_votes = map(out.table, ("totals", "turnout", "late"))
    max_event_times = out.table("newest", lateness.MAX_EVENT_TIME_SCHEMA)
    for checkpoint in (progress.child("lost"), progress.child("new")):
        await_all(
            voters.start_deduplicated_tally(votes, totals, checkpoint.child("totals")),
            voters.start_turnout(
                votes, store.voters, turnout, checkpoint.child("turnout")
            ),
            lateness.start_late_votes(
                votes, late_votes, max_event_times, checkpoint.child("late")
            ),
        )
        assert collect_sorted_rows(totals.read(), "votes") == [(2,)]
        assert collect_sorted_rows(turnout.read(), "registered", "voted") == [(2, 1)]
        assert late_votes.read().isEmpty()


@pytest.mark.parametrize("batch_size", [8, 4, 1])
def test_minute_windows_and_dropped_late_votes_are_independent_of_batch_size(
    spark, out, votes, progress, batch_size
):
    tables = (
        out.table("closed"),
        out.table("open", windows.OPEN_MINUTE),
        out.table("dropped"),
    )
    # (arrival time, event time) of each vote, in seconds after the polls open.
    times = [
        (5, 5),
        (10, 86_400),
        (75, 75),
        (119, 20),
        (120, 59),
        (130, 130),
        (150, 100),
        (600, 600),
    ]
    for start in range(0, len(times), batch_size):
        batch = times[start : start + batch_size]
        append_messages_at_offsets(
            spark,
            votes,
            *(
                make_message(
                    offset, make_vote("v", "a", time_after_open(seconds=event_seconds))
                )
                for offset, event_seconds in batch
            ),
        )
        await_all(windows.start_closed_minutes(votes, *tables, progress))
    closed_df, open_df, dropped_df = (table.read() for table in tables)
    minute_totals = collect_sorted_rows(closed_df, "minute_start", "votes")
    assert minute_totals == [
        (time_after_open(), 2),
        (time_after_open(minutes=1), 2),
        (time_after_open(minutes=2), 1),
    ]
    assert collect_sorted_rows(open_df, "minute_start") == [
        (None,),
        (time_after_open(minutes=10),),
        (time_after_open(days=1),),
    ]
    assert collect_sorted_rows(dropped_df, "msg_offset") == [(120,)]


def test_turnout_includes_newly_registered_voters(spark, out, store, votes, progress):
    for offset, voter_id in enumerate(["v1", "v2"]):
        store.voters.append(
            make_df(spark, VOTER, [(voter_id,), (voter_id.upper(),)]), voter_id
        )
        append_messages_at_offsets(
            spark, votes, make_message(offset, make_vote(voter_id, "a"))
        )
        await_all(
            voters.start_turnout(votes, store.voters, out.table("turnout"), progress)
        )
    assert collect_sorted_rows(out.table("turnout").read(), "registered", "voted") == [
        (4, 2)
    ]


@pytest.mark.parametrize("broken", [CANDIDATE_TALLY_TOPIC, GENDER_TALLY_TOPIC])
def test_job_fails_if_either_independent_tally_fails(
    spark, odd_election, monkeypatch, broken
):
    original_publish = FolderTopic.publish

    def publish_or_crash(topic, *args):
        return crash() if topic.name == broken else original_publish(topic, *args)

    monkeypatch.setattr(FolderTopic, "publish", publish_or_crash)
    with pytest.raises(Exception, match="killed on purpose"):
        live.independent_tallies_stream(spark, odd_election)
    assert not spark.streams.active


def test_late_ballot_merges_two_sessions(spark, out, progress):
    ballots = out.table("ballots", BALLOT)
    changelog = out.table("changelog")

    def ingest_and_read_sessions(load_id: str, *seconds: int) -> list[tuple]:
        ballots.append(
            make_df(
                spark,
                BALLOT,
                [(n, "a", "v", time_after_open(seconds=n)) for n in seconds],
            ),
            load_id,
        )
        await_all(windows.start_ballot_activity(ballots.stream(), changelog, progress))
        return collect_sorted_rows(
            windows.read_ballot_sessions(changelog), "first_seq", "attempts"
        )

    assert ingest_and_read_sessions("early", 0, 300, 601, 700, 1001) == [
        (0, 2),
        (601, 2),
    ]
    assert ingest_and_read_sessions("late", 400) == [(0, 5)]


def test_anonymous_feed_excludes_pii(spark, out, votes, progress):
    public_topic = out.topic("public")
    event = dict.fromkeys([*VOTE_EVENT.names, "note"], "private") | {"party": "Harbour"}
    append_messages_at_offsets(spark, votes, make_message(0, event, key="private"))
    await_all(
        privacy.start_anonymous_feed(
            votes, public_topic, progress, ["party", "voting_hour"]
        )
    )
    assert read_published_payloads(public_topic) == [
        {"party": "Harbour", "voting_hour": None}
    ]
    assert collect_sorted_rows(public_topic.read(), "msg_key", "msg_origin") == [
        (None, None)
    ]
    with pytest.raises(ValueError, match="email"):
        privacy.start_anonymous_feed(votes, public_topic, progress, ["party", "email"])


def test_query_failure_stops_other_queries(spark, out, votes):
    append_messages_at_offsets(spark, votes, make_message(0, {}))
    long_running_progress = Progress(out.path("progress"), "100 milliseconds")
    healthy_query = start_foreach_batch(
        votes.stream(),
        lambda batch_df, load_id: None,
        long_running_progress.child("healthy"),
    )
    with pytest.raises(Exception, match="killed on purpose"):
        await_all(
            healthy_query,
            start_foreach_batch(
                votes.stream(), crash, long_running_progress.child("broken")
            ),
        )
    assert not spark.streams.active


def test_query_startup_failure_stops_running_queries(spark, out, votes):
    def start_query_then_crash():
        yield start_foreach_batch(
            votes.stream(), crash, Progress(out.path("progress"), "1 second")
        )
        crash()

    with pytest.raises(SimulatedCrash):
        start_all(start_query_then_crash())
    assert not spark.streams.active
