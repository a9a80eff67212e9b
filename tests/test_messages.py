"""Tests for JSON message encoding and decoding. The malformed payloads are synthetic."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.functions.payloads import ill_typed, is_field_missing
from tallyhouse.operators.messages import (
    decode,
    decode_votes,
    encode,
    encode_totals,
    encode_voters,
)
from tallyhouse.operators.tallies import (
    compute_combined_tallies,
    compute_candidate_tally,
    compute_gender_tally,
)
from tallyhouse.reports.delivery import profile_json_fields
from tallyhouse.schemas import (
    CANDIDATE,
    CANDIDATE_GROUP,
    GENDER_GROUP,
    MESSAGE,
    VOTE_EVENT,
    VOTER,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_election import MALFORMED_PAYLOADS
from tests.rows import make_df, make_message

TEXTS = st.none() | st.text(st.characters(codec="utf-8"))
AGES = st.none() | st.integers(-(2**31), 2**31 - 1)


def make_messages_df(spark, *payloads):
    return make_df(
        spark,
        MESSAGE,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )


def collect_payloads(messages_df) -> list[dict]:
    return [json.loads(row.msg_value) for row in messages_df.collect()]


def test_malformed_payloads_are_marked_unreadable(spark):
    decoded_df = decode_votes(
        make_messages_df(spark, *MALFORMED_PAYLOADS), "voter_id", "vote"
    )
    expected = [(False, None, None)] * len(MALFORMED_PAYLOADS)
    assert collect_sorted_rows(decoded_df, "readable", "voter_id", "vote") == expected


def test_type_mismatch_nulls_only_the_affected_field(spark):
    invalid_weights = ["1", 1.5, 1.0, True, 2**31, [1], {"vote": 1}]
    payloads = [
        {"party": "P", "vote": weight, "voter_id": "v"} for weight in invalid_weights
    ]
    decoded_df = decode_votes(make_messages_df(spark, *payloads)).filter("readable")
    assert collect_sorted_rows(decoded_df, "party", "vote", "voter_id") == [
        ("P", None, "v")
    ] * len(invalid_weights)


def test_string_field_decodes_non_string_values_as_json_text(spark):
    payloads = [
        {"phone": 5550100},
        {"phone": False},
        {"phone": [1]},
        {"PHONE": "x"},
        b" {}\n",
    ]
    decoded_df = decode_votes(make_messages_df(spark, *payloads), "phone").filter(
        "readable"
    )
    phones = [row.phone for row in decoded_df.orderBy("msg_offset").collect()]
    assert phones == ["5550100", "false", "[1]", None, None]


def test_string_field_preserves_numeric_literals(spark):
    literals = ["5551234567.0", "1.50", "1e400", "-1E400", "-0.0", "2e3", "1" * 40]
    payloads = [
        f'{{"vote": 1, "party": "1.5", "phone" : {literal}}}'.encode()
        for literal in literals
    ]
    decoded_df = decode_votes(make_messages_df(spark, *payloads))
    assert_same_rows(
        collect_sorted_rows(decoded_df, "vote", "party", "phone"),
        [(1, "1.5", literal) for literal in literals],
    )


def test_distinguishes_missing_null_and_wrong_type_fields(spark):
    payloads = [{"vote": 1}, {"vote": None}, {"vote": "1"}, {"inner": {"vote": 1}}]
    decoded_df = decode_votes(make_messages_df(spark, *payloads), "vote")
    assert collect_sorted_rows(
        decoded_df.select("msg_offset", is_field_missing("vote"), ill_typed("vote"))
    ) == [
        (0, False, False),
        (1, False, False),
        (2, False, True),
        (3, True, False),
    ]


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(TEXTS, TEXTS, AGES, TEXTS, TEXTS, TEXTS, TEXTS), min_size=5))
def test_voters_round_trip_through_json(spark, voters):
    decoded_df = decode(encode_voters(make_df(spark, VOTER, voters)), VOTER)
    expected = [(voter[0], *voter) for voter in voters]
    assert_same_rows(decoded_df.select("msg_key", *VOTER.names).collect(), expected)


def test_encode_preserves_null_fields(spark):
    encoded_df = encode(make_df(spark, CANDIDATE, [{"candidate_id": "c1"}]))
    assert collect_payloads(encoded_df) == [
        dict.fromkeys(CANDIDATE.names) | {"candidate_id": "c1"}
    ]


def test_encode_totals_omits_null_fields(spark):
    null_event_df = make_df(spark, VOTE_EVENT, [{}])
    assert collect_payloads(
        encode_totals(compute_candidate_tally(null_event_df), CANDIDATE_GROUP)
    ) == [{}]
    assert collect_payloads(
        encode_totals(compute_gender_tally(null_event_df), GENDER_GROUP)
    ) == [{"votes": 0}]


def test_candidate_tally_sums_weights_and_gender_tally_counts_events(spark):
    weighted_events = [
        {"candidate_id": "c1", "vote": weight} for weight in (1, 0, 3, None, 2)
    ]
    renamed_candidate_event = {"candidate_id": "c1", "candidate_name": "Ines Orr"}
    totals_df = compute_combined_tallies(
        make_df(spark, VOTE_EVENT, [*weighted_events, renamed_candidate_event])
    )
    assert_same_rows(
        totals_df.select("by_gender", "candidate_name", "votes").collect(),
        [
            (False, None, 6),
            (False, "Ines Orr", None),
            (True, None, 5),
            (True, "Ines Orr", 1),
        ],
    )


def test_field_profile_uses_last_value_of_duplicate_json_key(spark):
    payloads = [
        b'{"a": 1, "a": "x", "A": 1e400}',
        b'{"a": {"n": 1, "n": 2}, "b": [1]}',
        b"{}",
    ]
    profile_df = profile_json_fields(
        make_messages_df(spark, *payloads).selectExpr("*", "'votes' AS source")
    )
    field_types = [("A", "number"), ("a", "object"), ("a", "string"), ("b", "array")]
    assert collect_sorted_rows(profile_df, "field", "json_type", "share") == [
        (*field_type, 1 / 3) for field_type in field_types
    ]
