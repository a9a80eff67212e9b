"""Tests for payload passthrough during intake, PII erasure and topic compaction.

All personal data and payloads, including the malformed ones, are synthetic.
"""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.functions.payloads import set_json_fields
from tallyhouse.jobs import erasure
from tallyhouse.jobs.compaction import compact_topic, compaction_totals
from tallyhouse.jobs.erasure import PERSONAL, VoterEraser, TallyChangedError
from tallyhouse.plans.intake import vote_event_passthrough
from tallyhouse.schemas import CANDIDATE, MESSAGE, VOTER
from tests.compare import collect_sorted_rows
from tests.faults import delete_last_commit
from tests.rows import (
    add_to_recording,
    time_after_open,
    make_df,
    make_message,
    make_vote,
)

SPECIAL_CHAR_TEXT = st.text('a,:{}[]"\\ \x01é', max_size=4)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(-1e9, 1e9)
    | SPECIAL_CHAR_TEXT,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, children, max_size=3),
    max_leaves=6,
)
JSON_OBJECTS = st.dictionaries(
    SPECIAL_CHAR_TEXT | st.just("vote"), JSON_VALUES, max_size=4
)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(JSON_OBJECTS, min_size=15, max_size=15))
def test_set_json_fields_matches_dict_union(spark, payloads):
    rows = [
        (n, json.dumps(payload, indent=n % 2 or None).encode())
        for n, payload in enumerate(payloads)
    ]
    df = make_df(spark, "n INT, value BINARY", rows).orderBy("n")
    results = df.select(set_json_fields(F.col("value"), {"vote": F.lit(1)})).collect()
    assert [json.loads(value) for (value,) in results] == [
        payload | {"vote": 1} for payload in payloads
    ]


def test_passthrough_preserves_payload_fields_across_restart(spark, tmp_path):
    first_payload = (
        b' {"voter_id":"v1","voter_age":"41","big":1.50e400,"geo":{"k":1,"k":[2]}}\n'
    )
    second_payload = (
        b'{"x":1,"vote":99,"voter_id":"v2","x":true,"candidate\\u005fid":"mine"}'
    )
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    add_to_recording(
        data_dir, candidates=[("c1",)], voter_messages=[make_message(0, first_payload)]
    )
    vote_event_passthrough(spark, str(data_dir), str(output_dir))
    delete_last_commit(output_dir)
    add_to_recording(
        data_dir,
        voter_messages=[
            make_message(1, second_payload),
            make_message(2, first_payload),
        ],
    )
    first_event, second_event = (
        vote_event_passthrough(spark, str(data_dir), str(output_dir))
        .orderBy("msg_offset")
        .collect()
    )

    assert first_event.body.startswith(first_payload.decode().strip()[:-1])
    added_fields = dict.fromkeys(CANDIDATE.names) | {
        "voting_time": "2024-03-08 00:00:01",
        "vote": 1,
    }
    assert json.loads(second_event.body) == added_fields | {
        "voter_id": "v2",
        "x": True,
        "candidate_id": "c1",
    }
    assert len(json.loads(second_event.body, object_pairs_hook=list)) == 10
    assert first_event.field_types == (
        "big:number,candidate_age:null,candidate_gender:null,candidate_id:string,"
        "candidate_name:null,geo:object,image_url:null,party:null,vote:number,voter_age:string,"
        "voter_id:string,voting_time:string"
    )


def test_erasure_matches_on_key_or_payload_and_is_idempotent(spark):
    event = make_vote(
        "kid", "a", vote="1", email="kid@example.test", note="private", voter_gender="f"
    )
    payload_key_pairs = [
        (event, None),
        (b'{"voter_id":"kid"', "kid"),
        ({}, "kid"),
        (b' {"email" : "x"}', "adult"),
    ]
    messages_df = make_df(
        spark,
        MESSAGE,
        [make_message(offset, *pair) for offset, pair in enumerate(payload_key_pairs)],
    )
    eraser = VoterEraser(make_df(spark, VOTER, [("kid",), ("kid",), (None,)]))
    erased_df = eraser.from_topic(messages_df)
    well_formed, malformed, empty, unmatched = (
        row.msg_value for row in erased_df.orderBy("msg_offset").collect()
    )
    assert json.loads(well_formed) == make_vote(
        "kid", "a", vote="1", voter_gender="f"
    ) | dict.fromkeys(PERSONAL)
    assert (malformed, json.loads(empty), unmatched) == (
        None,
        dict.fromkeys(PERSONAL),
        payload_key_pairs[3][0],
    )
    assert collect_sorted_rows(eraser.from_topic(erased_df)) == collect_sorted_rows(
        erased_df
    )


def test_erasure_fails_if_tally_would_change(spark, out, monkeypatch):
    monkeypatch.setattr(erasure, "PERSONAL", ("voter_gender",))
    voters_df = make_df(spark, VOTER, [("kid",)])
    messages_df = make_df(
        spark, MESSAGE, [make_message(0, make_vote("kid", "a", voter_gender="f"))]
    )
    with pytest.raises(TallyChangedError):
        VoterEraser(voters_df).rewrite(
            voters_df, messages_df, messages_df, tuple(map(out.table, "abc"))
        )


def test_compaction_keeps_highest_offset_and_is_idempotent(spark, out):
    messages = [
        make_message(1, b"1234", "é", time=time_after_open(hours=5)),
        make_message(2, None, "é"),
        make_message(3, b"x"),
    ]
    messages += [make_message(0, b"{", "é", partition=1), make_message(4, b"12", "")]
    compacted, recompacted, rejects = map(out.table, ("compacted", "again", "rejects"))
    compact_topic(make_df(spark, MESSAGE, messages * 2), compacted, rejects)
    retained_rows = collect_sorted_rows(
        compacted.read(), "msg_offset", "kept_bytes", "removed", "bytes_saved"
    )
    assert retained_rows == [(0, 3, 0, 0), (2, 2, 1, 6), (4, 2, 0, 0)]
    compact_topic(compacted.read(), recompacted, rejects)
    assert collect_sorted_rows(compaction_totals(recompacted.read())) == [(3, 7, 0, 0)]
    assert collect_sorted_rows(rejects.read(), "msg_offset", "reason") == [
        (3, "no_key")
    ]
