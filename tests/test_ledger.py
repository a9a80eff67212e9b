"""Tests that the ledger records one vote per voter across ingestion paths and redeliveries."""

import pytest

from tallyhouse.jobs import ledger
from tallyhouse.operators.enrichment import BallotPaper, NoCandidatesError
from tallyhouse.operators.messages import decode_votes
from tallyhouse.schemas import BALLOT, CANDIDATE, MESSAGE, VOTE
from tallyhouse.streaming.intake import start_vote_intake
from tallyhouse.streaming.runner import await_all
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.faults import killed_at
from tests.rows import (
    time_after_open,
    append_messages_at_offsets,
    make_df,
    make_message,
    make_vote,
)


def add_candidates(spark, store, *candidate_ids: str) -> None:
    store.candidates.append(
        make_df(spark, CANDIDATE, [(key,) for key in candidate_ids]),
        "-".join(candidate_ids),
    )


def test_intake_fails_fast_without_candidates(spark, out, store, progress):
    voters_topic = out.topic("voters")
    votes_topic = out.topic("votes")
    journal = out.journal("intake")
    with pytest.raises(NoCandidatesError):
        start_vote_intake(voters_topic, store, votes_topic, journal, progress)
    assert not spark.streams.active


def test_ballot_paper_ignores_candidates_added_after_snapshot(spark, store):
    add_candidates(spark, store, "b", "c", "d")
    ballot_paper = BallotPaper.snapshot(store.candidates.read())
    add_candidates(spark, store, "a")
    voters_df = make_df(
        spark, "voter_id STRING, time TIMESTAMP_NTZ", [(str(n),) for n in range(3000)]
    )
    counts = dict(
        ballot_paper.cast_votes(voters_df, voters_df.time)
        .groupBy("candidate_id")
        .count()
        .collect()
    )
    assert counts == pytest.approx({"b": 1000, "c": 1000, "d": 1000}, abs=100)


def test_replay_after_checkpoint_loss_completes_without_duplicates(
    spark, out, store, progress
):
    voters_topic = out.topic("voters")
    votes_topic = out.topic("votes")
    journal = out.journal("intake")
    payloads = [*({"voter_id": voter} for voter in ("v1", None, None, "v1")), {}, b""]
    append_messages_at_offsets(
        spark,
        voters_topic,
        *(make_message(offset, payload) for offset, payload in enumerate(payloads))
    )
    add_candidates(spark, store, "c1")
    with killed_at(votes_topic, "publish"):
        await_all(
            start_vote_intake(
                voters_topic, store, votes_topic, journal, progress.child("lost")
            )
        )
    add_candidates(spark, store, "c2", "c3")
    await_all(
        start_vote_intake(
            voters_topic, store, votes_topic, journal, progress.child("replay")
        )
    )

    expected_votes = [
        ("c1", voter, time_after_open(seconds=n), 1)
        for n, voter in enumerate(["v1", None, None])
    ]
    assert_same_rows(store.votes.read().collect(), expected_votes)
    assert_same_rows(
        decode_votes(votes_topic.read()).select(*VOTE.names).collect(), expected_votes
    )
    rejected_rows = collect_sorted_rows(journal.rejected(), "msg_offset", "reason")
    assert rejected_rows == [(3, "repeated"), (4, "no_voter_key"), (5, "unreadable")]


def test_overlapping_loads_record_each_ballot_once(spark, out, store):
    ballots = [
        (1, "x" * 256, "v1", time_after_open(hours=3), 1),
        (2, "c1", "v1", time_after_open(hours=2), None),
        (3, "c1", None, None, 1),
        (4, "c2", "v1", time_after_open(hours=1), 1),
        (5, "c1", None, None, 1),
    ]
    journal = out.journal("ballots")
    ledger.merge_ballots(
        make_df(spark, BALLOT, ballots[:3] * 2), store.votes, journal, "morning"
    )
    ledger.merge_ballots(
        make_df(spark, BALLOT, ballots), store.votes, journal, "whole-day"
    )
    assert_same_rows(store.votes.read().collect(), [ballots[n][1:] for n in (1, 2, 4)])
    assert collect_sorted_rows(journal.rejected(), "seq", "reason") == [
        (1, "too_long"),
        (4, "already_voted"),
    ]


def test_ballots_with_same_seq_are_deduplicated_by_voter(spark, out, store):
    ballots = [(1, "c1", "v1"), (1, "c2", "v1"), (1, "c2", "v2")]
    journal = out.journal("ballots")
    ledger.merge_ballots(
        make_df(spark, BALLOT, ballots), store.votes, journal, "two-terminals"
    )
    assert collect_sorted_rows(store.votes.read(), "voter_id") == [("v1",), ("v2",)]
    assert collect_sorted_rows(journal.rejected(), "reason", "winner.seq") == [
        ("repeated", 1)
    ]


def test_rebuild_applies_default_weight_only_when_vote_field_is_missing(
    spark, out, store
):
    payloads = [
        {"voter_id": "omitted"},
        make_vote("null", "c", vote=None),
        make_vote("text", "c", vote="1"),
    ]
    messages_df = make_df(
        spark,
        MESSAGE,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    for load_id in ("first", "second"):
        ledger.rebuild_ledger(messages_df, store.votes, out.journal("rebuild"), load_id)
    weights = collect_sorted_rows(store.votes.read(), "voter_id", "vote")
    assert weights == [("null", None), ("omitted", 0), ("text", None)]


def test_republish_missing_votes_is_idempotent(spark, out, store):
    topic = out.topic("votes")
    append_messages_at_offsets(
        spark,
        topic,
        make_message(0, make_vote("sent", "c1")),
        make_message(1, b"{", key="lost"),
    )
    votes_df = make_df(
        spark,
        VOTE,
        [("c1", voter, time_after_open(), 1) for voter in ("sent", "lost", None)],
    )
    voters_df = store.voters.read()
    candidates_df = store.candidates.read()
    for load_id in ("first", "second"):
        ledger.republish_missing_votes(
            votes_df, voters_df, candidates_df, topic, load_id
        )
    published_df = decode_votes(topic.read()).filter("readable")
    assert collect_sorted_rows(published_df, "voter_id") == [("lost",), ("sent",)]
