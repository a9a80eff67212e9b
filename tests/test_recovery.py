"""Test reruns and restarts with old files, appended input, config changes and clock skew."""

import os
import time
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pytest

from tallyhouse.jobs import daily_tally, ledger
from tallyhouse.operators import keyed
from tallyhouse.plans import intake, roll
from tallyhouse.reports.changelogs import get_latest_totals
from tallyhouse.schemas import BALLOT, MESSAGE
from tallyhouse.sources import topics
from tallyhouse.sources.landing import stream_landed_lines
from tallyhouse.sources.tables import stream_parquet
from tallyhouse.streaming.runner import await_all, start_foreach_batch
from tallyhouse.streaming.tallies import start_candidate_tally
from tests.compare import collect_sorted_rows
from tests.rows import (
    add_to_recording,
    append_messages_at_offsets,
    make_df,
    make_message,
    make_vote,
    write_recording,
)


@pytest.mark.parametrize("source", ["folder", "table", "landing"])
def test_resumed_stream_reads_month_old_file(spark, tmp_path, out, progress, source):
    table = out.table("ballots", BALLOT)
    landing_dir = tmp_path / "landing"
    batch_sizes = []
    landing_dir.mkdir()

    def write_input_files(seq: int) -> list[Path]:
        existing_paths = set(tmp_path.rglob("*"))
        add_to_recording(tmp_path, ballots=[(seq,)])
        table.append(make_df(spark, BALLOT, [(seq,)]), str(seq))
        (landing_dir / f"{seq}.jsonl").write_text("{}")
        return list(set(tmp_path.rglob("*")) - existing_paths)

    streams = {
        "folder": lambda: stream_parquet(
            spark, f"{tmp_path}/ballots.parquet", BALLOT, {}
        ),
        "table": table.stream,
        "landing": lambda: stream_landed_lines(spark, str(landing_dir)),
    }
    for seq, age_days in enumerate((0, 30)):
        for path in write_input_files(seq):
            os.utime(path, (time.time() - age_days * 86_400,) * 2)
        await_all(
            start_foreach_batch(
                streams[source](),
                lambda df, _: batch_sizes.append(df.count()),
                progress,
            )
        )
    assert batch_sizes == [1, 1]


def test_changing_shuffle_partitions_mid_load_creates_no_duplicates(
    spark, out, store, as_if_large, monkeypatch
):
    partition_counts = count(3)
    monkeypatch.setattr(keyed, "shuffle_partitions", lambda df: next(partition_counts))
    ballots = make_df(spark, BALLOT, [(seq, "c", f"v{seq % 50}") for seq in range(150)])
    ledger.merge_ballots(ballots, store.votes, out.journal("ballots"), "load")
    assert store.votes.read().count() == 50


def test_restart_with_clock_skew_returns_latest_total(
    spark, out, progress, monkeypatch
):
    class SkewedDatetime(datetime):
        @classmethod
        def now(cls, tz=None):
            return datetime.now(tz) - timedelta(hours=1)

    for offset in range(2):
        append_messages_at_offsets(
            spark, out.topic("votes"), make_message(offset, make_vote("v", "a"))
        )
        await_all(
            start_candidate_tally(out.topic("votes"), out.topic("totals"), progress)
        )
        monkeypatch.setattr(topics, "datetime", SkewedDatetime)
    assert collect_sorted_rows(
        get_latest_totals(out.topic("totals").read()), "votes"
    ) == [(2,)]


def test_republish_missing_votes_returns_no_rows_on_rerun(spark, odd_election, out):
    first, second = (
        intake.republish_missing_votes(spark, odd_election, out.path("run"))
        for _ in "12"
    )
    assert not first.isEmpty() and second.isEmpty()


def test_second_merge_of_same_batch_is_also_validated(spark, tmp_path, out):
    data_dir = write_recording(
        tmp_path / "data", ballots=[(1, "c", None), (2, "c", "v")]
    )
    assert intake.ledger_merge_ballots(spark, data_dir, out.path("run")).count() == 2
    assert out.table("run/journals/ballots").load_count() == 2


def test_republishing_voter_roll_adds_only_new_voters(spark, tmp_path, out):
    for voter_id in ("v1", "v2"):
        data_dir = add_to_recording(tmp_path / "data", voters=[(voter_id,)])
        published = roll.voter_roll_publish(spark, data_dir, out.path("run"))
    assert collect_sorted_rows(published, "msg_key") == [("v1",), ("v2",)]


def test_daily_tally_is_recomputed_on_new_messages_but_not_on_expiry(spark, out):
    tables = [
        out.table(name, daily_tally.DAILY_TALLY) for name in ("increments", "summary")
    ]

    def load_offsets(offsets: range) -> tuple:
        messages = make_df(
            spark,
            MESSAGE,
            [make_message(offset, make_vote("v", "a")) for offset in offsets],
        )
        loaded_days = daily_tally.load_days(
            messages, *tables, daily_tally.list_arrival_days(messages)
        )
        return len(loaded_days), tables[1].read().first().messages

    offset_ranges = range(2), range(2), range(5), range(4, 5)
    assert list(map(load_offsets, offset_ranges)) == [(1, 2), (0, 2), (1, 5), (0, 5)]
