"""Test candidate seeding and voter registration, injecting failures at every step."""

import json
import os

import pytest

from tallyhouse.jobs.registration import (
    register_voters,
    scan_profile_lines,
    seed_candidates,
)
from tallyhouse.operators.profiles import to_voters
from tallyhouse.schemas import CANDIDATE, CANDIDATE_RESPONSE, RESPONSE, VOTER
from tallyhouse.sources.landing import read_landed_lines, stream_landed_lines
from tallyhouse.streaming.intake import start_folder_registration
from tallyhouse.streaming.runner import await_all
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import fail_first_attempt, killed_at, drop_cached_blocks
from tests.rows import make_df, make_person, make_response

RESPONSES = [
    make_response(1, make_person("a", "First")),
    make_response(2, make_person("a", "Second")),
    make_response(3, make_person("b"), status=503),
    make_response(4, make_person("b"), status=None),
    make_response(5),
    make_response(6, make_person(None)),
    make_response(7, make_person("b", email="𝔵" * 256)),
    make_response(8, make_person("b", email="𝔵" * 255), make_person("ignored")),
    make_response(9, make_person("old")),
]
REJECTION_REASONS = {
    2: "repeated",
    3: "bad_status",
    4: "bad_status",
    5: "no_person",
    6: "no_id",
    7: "too_long",
    9: "already_registered",
}


@pytest.fixture
def topic(out):
    return out.topic("voters")


@pytest.fixture
def journal(out):
    return out.journal("registration")


@pytest.fixture
def roll(spark, store):
    store.voters.append(make_df(spark, VOTER, [("old", "Olga Dunn")]), "earlier")
    return store.voters


def assert_registered_once(roll, topic, journal):
    expected_voters = [("a", "First Quill"), ("b", "Ada Quill"), ("old", "Olga Dunn")]
    assert collect_sorted_rows(roll.read(), "voter_id", "voter_name") == expected_voters
    assert collect_sorted_rows(topic.read(), "msg_key") == [("a",), ("b",)]
    assert collect_sorted_rows(journal.rejected(), "seq", "reason") == list(
        REJECTION_REASONS.items()
    )
    assert collect_sorted_rows(journal.accepted(), "seq") == [(1,), (8,)]


def test_null_name_and_address_components_are_skipped(spark):
    partial_location = {"street": {"name": "Elm Row"}, "city": "", "country": "Vell"}
    people = [
        make_person("whole"),
        make_person("gaps", None, location=partial_location),
        make_person("none", name={}, location={"street": {}}),
    ]
    voters = to_voters(
        make_df(spark, RESPONSE, [make_response(0, person) for person in people])
    )
    assert collect_sorted_rows(voters, "voter_id", "voter_name", "address") == [
        ("gaps", "Quill", "Elm Row, , Vell"),
        ("none", None, None),
        ("whole", "Ada Quill", "7 Elm Row, Arn, North, Vell"),
    ]


def test_registration_recovers_from_task_failures(spark, roll, topic, journal):
    register_voters(
        fail_first_attempt(make_df(spark, RESPONSE, RESPONSES)),
        roll,
        topic,
        journal,
        "day-1",
    )
    assert_registered_once(roll, topic, journal)


def test_registration_recovers_from_cache_loss(
    spark, roll, topic, journal, monkeypatch
):
    original_record = journal.record

    def drop_cache_and_record(validated_df, load_id):
        drop_cached_blocks(spark)
        original_record(validated_df, load_id)

    monkeypatch.setattr(journal, "record", drop_cache_and_record)
    register_voters(make_df(spark, RESPONSE, RESPONSES), roll, topic, journal, "day-1")
    assert_registered_once(roll, topic, journal)


@pytest.mark.parametrize(
    ("step", "next_load"),
    [
        ("judge", "day-1"),
        ("store", "day-1"),
        ("store", "again"),
        ("publish", "again"),
        ("end", "day-1"),
    ],
)
def test_rerun_completes_interrupted_registration(
    spark, roll, topic, journal, step, next_load
):
    failure_points = {
        "judge": (journal, "record"),
        "store": (roll, "append"),
        "publish": (topic, "publish"),
        "end": (journal, "finish"),
    }
    responses = make_df(spark, RESPONSE, RESPONSES)
    with killed_at(*failure_points[step]):
        register_voters(responses, roll, topic, journal, "day-1")
    assert set(collect_sorted_rows(topic.read(), "msg_key")) <= set(
        collect_sorted_rows(roll.read(), "voter_id")
    )
    register_voters(responses, roll, topic, journal, next_load)
    assert_registered_once(roll, topic, journal)


def test_successful_retry_of_failed_request_registers_voter(
    spark, store, topic, journal
):
    for load_id, status in (("failed", 503), ("refetched", 200)):
        responses = make_df(
            spark, RESPONSE, [make_response(1, make_person("a"), status=status)]
        )
        register_voters(responses, store.voters, topic, journal, load_id)
    assert collect_sorted_rows(store.voters.read(), "voter_id") == [("a",)]


def test_seed_candidates_uses_first_attempt_with_valid_candidates(
    spark, store, journal
):
    responses = [
        make_response(0, make_person("failed"), status=500, attempt=0, slot=0),
        make_response(
            1, make_person("a", picture={"large": "p" * 999}), attempt=1, slot=0
        ),
        make_response(2, make_person("lost"), status=None, attempt=1, slot=1),
        make_response(3, make_person("c"), attempt=1, slot=2),
        make_response(4, make_person("spare"), attempt=1, slot=3),
        make_response(5, make_person("late"), attempt=2, slot=1),
    ]
    seed_candidates(make_df(spark, CANDIDATE_RESPONSE, responses[:1]), store, journal)
    with killed_at(store.candidates, "append"):
        seed_candidates(
            make_df(spark, CANDIDATE_RESPONSE, responses[1:]), store, journal
        )
    seed_candidates(make_df(spark, CANDIDATE_RESPONSE, responses[-1:]), store, journal)

    parties = collect_sorted_rows(store.candidates.read(), "candidate_id", "party")
    assert parties == [("a", "Republican"), ("c", "Independent")]
    rejected = collect_sorted_rows(journal.rejected(), "seq", "reason")
    assert rejected == [(0, "bad_status"), (2, "bad_status"), (4, "bad_slot")]


def test_seed_candidates_skips_partially_populated_table(spark, store, journal):
    store.candidates.append(make_df(spark, CANDIDATE, [("only",)]), "by-hand")
    responses = make_df(
        spark,
        CANDIDATE_RESPONSE,
        [make_response(0, make_person("a"), attempt=0, slot=0)],
    )
    seed_candidates(responses, store, journal)
    assert collect_sorted_rows(store.candidates.read(), "candidate_id") == [("only",)]


def test_folder_registration_keeps_earliest_record_per_voter(
    spark, store, topic, journal, progress, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_file(name: str, mtime: int, *people) -> None:
        lines = [json.dumps(make_response(0, person)) for person in people]
        (landing_dir / name).write_text("\n".join([*lines, "<html>busy</html>"]))
        os.utime(landing_dir / name, (mtime, mtime))

    def run_registration() -> None:
        line_stream = stream_landed_lines(spark, str(landing_dir))
        await_all(
            start_folder_registration(
                line_stream, store.voters, topic, journal, progress
            )
        )

    write_file("z.jsonl", 10, make_person("a", "First"), make_person("a", "Second"))
    write_file("y.jsonl", 20, make_person("a", "Third"), make_person("b", "First"))
    run_registration()
    write_file("x.jsonl", 30, make_person("b", "Second"), make_person("c", "First"))
    run_registration()
    assert (
        collect_sorted_rows(store.voters.read(), "voter_name") == [("First Quill",)] * 3
    )
    assert collect_sorted_rows(topic.read(), "msg_key") == [("a",), ("b",), ("c",)]
    reason_counts = collect_sorted_rows(journal.rejected().groupBy("reason").count())
    assert reason_counts == [("already_registered", 1), ("corrupt", 3), ("repeated", 2)]


def test_corrupt_lines_are_quarantined_with_file_name_and_text(spark, out, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The second line is intentionally truncated.
    (landing_dir / "a b+c%.jsonl").write_text('{"seq": 1}\r\n{"seq": 2\n  \n')
    responses = out.table("responses", partition_by=["corrupt"])
    scan_profile_lines(read_landed_lines(spark, str(landing_dir)), responses)
    assert_same_rows(
        responses.read().select("file_name", "corrupt", "seq", "line_text").collect(),
        [("a b+c%.jsonl", False, 1, None), ("a b+c%.jsonl", True, None, '{"seq": 2')],
    )
