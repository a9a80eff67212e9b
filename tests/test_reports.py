"""Test reports on small elections with hand-computed expected results."""

from tallyhouse.reports.audits import count_changed_votes
from tallyhouse.reports.results import allocate_seats, compute_race_calls
from tallyhouse.reports.timeline import find_lead_changes
from tallyhouse.schemas import BALLOT, CANDIDATE, VOTE, VOTER
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.rows import time_after_open, make_df


def make_single_state_election(
    spark, party_weights: dict[str, int], outstanding: int = 0
):
    """Build vote, voter and candidate DataFrames with one weighted vote per party."""
    voter_ids = [*party_weights, *map(str, range(outstanding))]
    voters = [
        {"voter_id": voter_id, "address": "1 Elm Row, Arn, North, Vell"}
        for voter_id in voter_ids
    ]
    return (
        make_df(
            spark,
            VOTE,
            [
                (party, party, time_after_open(), weight)
                for party, weight in party_weights.items()
            ],
        ),
        make_df(spark, VOTER, voters),
        make_df(
            spark,
            CANDIDATE,
            [{"candidate_id": party, "party": party} for party in party_weights],
        ),
    )


def test_seats_are_allocated_by_highest_averages(spark):
    election = make_single_state_election(
        spark, {"a": 100, "b": 80, "c": 30, "d": 20, "e": -1}
    )
    seats = collect_sorted_rows(allocate_seats(*election, seats=8), "party", "seats")
    assert seats == [("a", 4), ("b", 3), ("c", 1), ("d", 0)]


def test_race_is_called_only_when_margin_exceeds_outstanding_votes(spark):
    for outstanding, called in ((2, True), (3, False)):
        race_calls = compute_race_calls(
            *make_single_state_election(spark, {"a": 5, "b": 2}, outstanding)
        )
        assert collect_sorted_rows(
            race_calls, "leader_id", "outstanding", "called"
        ) == [("a", outstanding, called)]


def test_negative_weight_shifts_lead_to_candidate_with_no_votes_that_hour(spark):
    votes = [
        ("b", None, time_after_open(), 2),
        ("a", None, time_after_open(hours=1), 2),
        ("c", None, time_after_open(hours=5), 1),
        ("a", None, time_after_open(hours=5, seconds=1), -1),
    ]
    changes = find_lead_changes(
        make_df(spark, VOTE, votes), make_df(spark, CANDIDATE, zip("abc"))
    )
    assert_same_rows(
        changes.collect(),
        [
            (time_after_open(), "b", 2, None),
            (time_after_open(hours=1), "a", 2, "b"),
            (time_after_open(hours=5, seconds=1), "b", 2, "a"),
        ],
    )


def test_reverting_to_first_choice_is_not_counted_as_changed_vote(spark):
    choices_by_voter = {
        "returns": ["a", "b", "a"],
        "moves": ["x" * 256, "a", "b"],
        "blanks": ["a", None],
    }
    ballots = [
        (choice, voter_id)
        for voter_id, choices in choices_by_voter.items()
        for choice in choices
    ]
    ballots_df = make_df(
        spark, BALLOT, [(seq, *ballot) for seq, ballot in enumerate(ballots)]
    )
    assert_same_rows(
        count_changed_votes(ballots_df).collect(), [("a", "b", 1), ("a", None, 1)]
    )
