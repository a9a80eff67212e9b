"""Test every plan against its SQL definition on recorded data, on edge cases and after restarts."""

import os
from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter
from pathlib import Path

import pytest

from tallyhouse.plans.catalog import get_all_plans, load_sql_definitions, writes_output
from tallyhouse.schemas import ARRIVAL_ORDER
from tests.compare import assert_matches_sql
from tests.faults import delete_last_commit
from tests.odd_election import generate_edge_case_tables, write_edge_case_election
from tests.rows import add_to_recording, write_recording

PLANS = get_all_plans()
SQL = load_sql_definitions()

STREAMING_JOBS = [
    "anonymous_vote_publish",
    "election_live_sql",
    "index_standings",
    "live_tallies",
    *(
        name
        for name in SQL
        if "stream" in name and name != "independent_tallies_stream"
    ),
]
INCREMENTAL_JOBS = [
    "compacted_voters_topic",
    "election_end_to_end",
    "incremental_daily_tally",
    "ledger_merge_ballots",
    "ledger_rebuild_from_topic",
    "one_vote_per_voter",
    "profile_file_scan",
    "register_voters",
    "vote_event_archive",
    "vote_message_quarantine",
    "voter_roll_upsert",
]
# Rerunning this job returns no rows.
NON_IDEMPOTENT_JOB = "republish_missing_votes"
EMPTY_INPUT_SPECIAL_CASES = [
    "duplicate_voter_clusters",
    "election_results",
    "incremental_daily_tally",
    "ledger_merge_ballots",
    "live_tallies",
    "profile_file_scan",
    "seed_candidates",
    "store_snapshot_load",
    "voter_roll_profile",
]
BROADCAST_JOBS = [
    "audit_sample",
    "ballot_intake_stream",
    "event_roll_mismatches",
    "index_tallies_stream",
    "stream_registration_to_vote",
    "stream_turnout_by_state",
    "vote_intake_stream",
    "voter_erasure",
]

# Sort keys that define the arrival order of each streamed table.
ARRIVAL_SORT_KEYS = {
    "profile_lines": itemgetter("line_id"),
    "ballots": itemgetter("seq"),
    "voter_responses": itemgetter("seq"),
    "voter_messages": itemgetter(*ARRIVAL_ORDER),
    "vote_messages": itemgetter(*ARRIVAL_ORDER),
    "tally_messages": itemgetter(*ARRIVAL_ORDER),
}


def make_input_batches(num_batches: int) -> list[dict[str, list]]:
    """Batch edge-case data in arrival order. The last batch also redelivers some early messages."""
    tables = generate_edge_case_tables(seed=2)
    batches = [{} for _ in range(num_batches)]
    for name, sort_key in ARRIVAL_SORT_KEYS.items():
        rows = sorted(tables.pop(name), key=sort_key)
        for i, batch in enumerate(batches):
            batch[name] = rows[
                i * len(rows) // num_batches : (i + 1) * len(rows) // num_batches
            ]
    for name in ("voter_messages", "tally_messages"):
        batches[-1][name] += batches[0][name][::2]
    batches[0] |= tables
    return batches


def on_recorded_data(spark, name: str, _folder: Path) -> None:
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    assert_matches_sql(PLANS[name](spark, data_dir), SQL[name], data_dir)


def on_empty_tables(spark, name: str, folder: Path) -> None:
    data_dir = write_recording(folder)
    assert_matches_sql(PLANS[name](spark, data_dir), SQL[name], data_dir)


def twice_on_odd_rows(spark, name: str, folder: Path) -> None:
    plan = PLANS[name]
    data_dir = write_edge_case_election(folder / "data")
    args = [spark, data_dir]
    if writes_output(plan) and name != NON_IDEMPOTENT_JOB:
        args.append(str(folder / "out"))
        plan(*args)
    assert_matches_sql(plan(*args), SQL[name], data_dir)


def with_restarts_and_a_repeated_batch(spark, name: str, folder: Path) -> None:
    data_dir = folder / "data"
    output_dir = folder / "out"

    def run_plan(batch: dict[str, list]):
        return PLANS[name](spark, add_to_recording(data_dir, **batch), str(output_dir))

    first, second, third = make_input_batches(3)
    run_plan(first)
    run_plan(second)
    delete_last_commit(output_dir)
    run_plan({})
    assert_matches_sql(run_plan(third), SQL[name], str(data_dir))


def again_on_grown_input(spark, name: str, folder: Path) -> None:
    for batch in (*make_input_batches(2), {}):
        data_dir = add_to_recording(folder / "data", **batch)
        assert_matches_sql(
            PLANS[name](spark, data_dir, str(folder / "out")), SQL[name], data_dir
        )


CASES = [
    *((with_restarts_and_a_repeated_batch, name) for name in STREAMING_JOBS),
    *((again_on_grown_input, name) for name in INCREMENTAL_JOBS),
    *(
        (twice_on_odd_rows, name)
        for name in SQL
        if name not in STREAMING_JOBS + INCREMENTAL_JOBS
    ),
    *((on_recorded_data, name) for name in SQL),
    *((on_empty_tables, name) for name in EMPTY_INPUT_SPECIAL_CASES),
]


@pytest.fixture(scope="module")
def running(request, spark, tmp_path_factory):
    """Run selected cases concurrently in separate sessions, as one alone leaves most cores idle."""
    pool = ThreadPoolExecutor(min(6, os.cpu_count()))
    futures = {}
    for item in request.session.items:
        if "running" in item.fixturenames:
            check, name = itemgetter("check", "name")(item.callspec.params)
            folder = tmp_path_factory.mktemp(name)
            futures[check, name] = pool.submit(check, spark.newSession(), name, folder)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("check", "name"), CASES)
def test_plan_matches_sql_definition(running, check, name):
    running[check, name].result()


@pytest.mark.parametrize("name", BROADCAST_JOBS)
def test_plan_matches_sql_definition_without_broadcast(
    spark, odd_election, as_if_large, name
):
    assert_matches_sql(PLANS[name](spark, odd_election), SQL[name], odd_election)
