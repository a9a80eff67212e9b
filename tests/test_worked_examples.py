"""Report tests on small datasets with hand-computed results, covering ties, nulls and boundaries.

All personal data and payloads, including the malformed ones, are synthetic.
"""

import pytest

from tallyhouse.election import Election, Settings
from tallyhouse.jobs.roll import publish_roll
from tallyhouse.plans.catalog import get_all_plans
from tallyhouse.reports.changelogs import get_latest_totals
from tallyhouse.schemas import CANDIDATE_TALLY_TOPIC, GENDER_TALLY_TOPIC, VOTERS_TOPIC
from tallyhouse.sources.recording import Recording
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import (
    time_after_open,
    make_message,
    make_response,
    make_vote,
    write_recording,
)

NORTH = "1 Elm Row, Arn, North, Vell"
SOUTH = "2 Oak Row, Bry, South, Vell"
CANDIDATES = [
    {"candidate_id": candidate_id, "party": party}
    for candidate_id, party in zip("abcd", ["P", "P", None, None])
]


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name: str, *columns: str, **tables: list) -> list[tuple]:
        return collect_sorted_rows(
            get_all_plans()[name](spark, write_recording(tmp_path, **tables)), *columns
        )

    return run_plan


def make_voter(voter_id: str, address: str | None) -> dict:
    return {"voter_id": voter_id, "address": address}


def test_election_results(run):
    weights = [
        ("a", 3),
        ("a", -1),
        ("b", 2),
        ("b", None),
        ("c", 1),
        ("x", 9),
        (None, 9),
    ]
    votes = [(candidate_id, None, None, weight) for candidate_id, weight in weights]
    assert run("election_results", candidates=CANDIDATES, votes=votes) == [
        ("a", None, "P", 2, 0.4, 1, 0, 4),
        ("b", None, "P", 2, 0.4, 1, 0, 4),
        ("c", None, None, 1, 0.2, 3, 1, 1),
        ("d", None, None, 0, 0.0, 4, 2, 0),
    ]


def test_projected_result(run):
    voters = [make_voter(f"v{n}", NORTH if n < 2 else SOUTH) for n in range(8)]
    voters.append(make_voter("w", "n/a"))
    cutoff = time_after_open(days=1, hours=12)
    votes = [
        ("a", "v0", time_after_open(), 5),
        ("b", "v1", time_after_open(), 1),
        ("b", "v2", time_after_open(), 1),
        ("b", "v3", time_after_open(), 0),
    ]
    votes += [
        ("a", "v4", cutoff, 1),
        ("a", "v5", None, 1),
        ("a", "w", time_after_open(), 1),
    ]
    projected = run(
        "projected_result", candidates=CANDIDATES[:3], voters=voters, votes=votes
    )
    assert projected == [
        ("a", 1, 0.25, 0.125),
        ("b", 3, 0.75, 0.875),
        ("c", 0, 0.0, 0.0),
    ]


def test_recount_audit(run):
    messages = [
        make_message(9, make_vote("v1", "a"), time=time_after_open()),
        make_message(1, make_vote("v1", "b", vote=5)),
    ]
    messages += [
        make_message(2, make_vote(None, "b")),
        make_message(3, make_vote(None, "b")),
        make_message(4, b"{"),
    ]
    audit = run(
        "recount_audit",
        vote_messages=messages,
        votes=[("b", "v1", time_after_open(), 5), ("c", "v2", time_after_open(), None)],
    )
    assert audit == [
        ("a", 1, 1, 0, 0, 1),
        ("b", 7, 2, 5, 5, -3),
        ("c", *[0] * 5),
        (None, *[0] * 5),
    ]


def test_repeat_voter_report(run):
    candidate_by_seq = {10**15: None, 5: "a", 6: "a", 70: None, 800: "b"}
    ballots = [
        (
            seq,
            candidate_id,
            "v",
            time_after_open(seconds=-seq) if candidate_id else None,
        )
        for seq, candidate_id in candidate_by_seq.items()
    ]
    ballots += [(1, "a", "V"), (2, "a", None), (3, "a", None)]
    expected = [
        (
            "v",
            5,
            5,
            2,
            "a",
            None,
            3,
            time_after_open(seconds=-800),
            time_after_open(seconds=-5),
        )
    ]
    assert run("repeat_voter_report", ballots=ballots) == expected


def test_tally_as_of_hour(run):
    totals = [("a", 9, 10), ("a", 4, 20), ("b", 4, 59), ("b", 7, 60), ("a", "8", 200)]
    messages = [
        make_message(
            minute,
            {"candidate_id": candidate_id, "votes": votes},
            time=time_after_open(minutes=minute),
        )
        | {"topic": CANDIDATE_TALLY_TOPIC}
        for candidate_id, votes, minute in totals
    ]
    standings = run(
        "tally_as_of_hour",
        "as_of",
        "candidate_id",
        "votes",
        "standing",
        tally_messages=messages * 2,
    )
    hour_1 = time_after_open(hours=1)
    hour_2 = time_after_open(hours=2)
    assert standings == [
        (hour_1, "a", 4, 1),
        (hour_1, "b", 4, 1),
        (hour_2, "a", 4, 2),
        (hour_2, "b", 7, 1),
    ]


def test_registration_outages(run):
    statuses = [503, 500, None, 200, 500, 500, 200, None, None, None]
    responses = [
        make_response(i**9, status=status) for i, status in enumerate(statuses)
    ]
    expected = [(0, 2**9, 3, 1, 500), (7**9, 9**9, 3, 3, None)]
    assert run("registration_outages", voter_responses=responses) == expected


def test_voter_roll_upsert(run):
    voters = [
        make_voter(voter_id, NORTH)
        for voter_id in ("back", "blanked", "idle", "refused")
    ]
    updates = [
        ("back", SOUTH),
        ("back", NORTH),
        ("blanked", None),
        ("new", SOUTH),
        ("refused", "x" * 256),
    ]
    messages = [
        make_message(offset, make_voter(*update))
        for offset, update in enumerate(updates)
    ]
    columns = "voter_id", "address", "outcome"
    assert run(
        "voter_roll_upsert", *columns, voters=voters, voter_messages=messages
    ) == [
        ("back", NORTH, "unchanged"),
        ("blanked", None, "updated"),
        ("idle", NORTH, "unchanged"),
        ("new", SOUTH, "inserted"),
        ("refused", NORTH, "unchanged"),
    ]


def test_vote_message_quarantine(run):
    invalid_payloads_by_reason = {
        "empty": b"",
        "bad_encoding": b"\xff",
        "not_object": b"[]",
        "no_voter": make_vote(None, None),
        "no_candidate": make_vote("v", None, vote="1"),
        "bad_type": make_vote("v", "a", vote=2**31, voting_time=None),
        "bad_time": make_vote("V", "a", voting_time="2024-02-30 00:00:00"),
        "key_mismatch": make_vote("V", "a"),
    }
    payloads = [
        *invalid_payloads_by_reason.values(),
        make_vote("v", "a", vote=None, extra=[1]),
    ]
    messages = [
        make_message(offset, payload, "v") for offset, payload in enumerate(payloads)
    ]
    reasons = run(
        "vote_message_quarantine", "msg_offset", "reason", vote_messages=messages
    )
    assert reasons == list(enumerate(invalid_payloads_by_reason))


def test_topic_partition_load(run):
    messages = [
        make_message(0, b"12"),
        make_message(0, b"12"),
        make_message(1, b"123"),
        make_message(2, None),
    ]
    partition_load = run(
        "topic_partition_load",
        voter_messages=[*messages, make_message(0, None, partition=1)],
    )
    assert partition_load == [
        ("voter_messages", 0, 3, 1, 5, 3, 1.5),
        ("voter_messages", 1, 1, 0, 0, None, 0.5),
    ]


def test_votes_lost_by_allowance(run):
    messages = [
        make_message(
            offset,
            make_vote("v", "a", time_after_open(seconds=-delay_seconds), vote=offset),
        )
        for offset, delay_seconds in enumerate([0, 60, 61, 301])
    ]
    messages.append(
        make_message(9, make_vote("v", "a", time_after_open(days=-9)), partition=1)
    )
    assert run("votes_lost_by_allowance", vote_messages=messages) == [
        (300, "a", 1, 3),
        (60, "a", 2, 5),
    ]


def test_count_voters_by_source(run):
    messages = [
        make_message(0, {"voter_id": "v3"}, key="v1"),
        make_message(1, {"voter_id": "v3"}),
    ]
    votes = [("a", "v3"), ("a", None)]
    counts_by_source = run(
        "voter_whereabouts",
        voters=[("v1",), ("v2",)],
        vote_messages=messages,
        votes=votes,
    )
    assert counts_by_source == [
        (False, False, False, True, True, 1),
        (True, False, False, False, False, 2),
    ]


def test_voter_roll_as_of(run):
    address_changes = [
        ("v", None, 35),
        ("v", NORTH, 36),
        ("v", SOUTH, 37),
        ("later", NORTH, 37),
    ]
    messages = [
        make_message(
            offset, make_voter(voter_id, address), time=time_after_open(hours=hour)
        )
        for offset, (voter_id, address, hour) in enumerate(address_changes)
    ]
    assert run("voter_roll_as_of", "voter_id", "address", voter_messages=messages) == [
        ("v", NORTH)
    ]


def test_votes_by_residence_when_cast(run):
    address_changes = [("on_time", SOUTH, 5), ("after", SOUTH, 6), ("undated", None, 0)]
    messages = [
        make_message(
            offset, make_voter(voter_id, address), time=time_after_open(hours=hour)
        )
        for offset, (voter_id, address, hour) in enumerate(address_changes)
    ]
    voters = [
        make_voter(voter_id, NORTH) for voter_id in ("on_time", "after", "undated")
    ]
    votes = [
        ("a", "on_time", time_after_open(hours=5), 1),
        ("a", "after", time_after_open(hours=5), 2),
        ("a", "undated", None, 4),
    ]
    counts = run(
        "votes_by_residence_when_cast",
        voters=voters,
        voter_messages=messages,
        votes=votes,
    )
    assert counts == [
        ("Vell", "North", "a", 6, 0),
        ("Vell", "South", "a", 1, 3),
        (None, None, "a", 0, 4),
    ]


def test_profile_file_scan_handles_special_characters_in_filename_and_duplicate_keys(
    run,
):
    file_name = "有権者名簿" * 8 + " 100%.jsonl"
    line = '{"results":[{"login":{"uuid":"u"},"k":1,"k":2},7]}'
    scanned = run(
        "profile_file_scan",
        "file_name",
        "result_count",
        "uuid",
        profile_lines=[(1, file_name, line)],
    )
    assert scanned == [(file_name, 2, "u")]


def test_expected_tally_matches_end_to_end_rehearsal(spark, odd_election, out):
    store = out.store(Recording(spark, odd_election), "candidates", "voters")
    election = Election(spark, Settings(home=out.path("election")), store)
    publish_roll(store.voters.read(), election.topic(VOTERS_TOPIC))
    election.stream(election.start_intake, election.start_tallies)
    actual_df = get_latest_totals(election.topic(GENDER_TALLY_TOPIC).read())
    expected_df = get_all_plans()["rehearsal_expected_tally"](spark, odd_election)
    assert_same_rows(actual_df.collect(), expected_df.collect())
