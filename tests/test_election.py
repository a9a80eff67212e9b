"""End-to-end tests of the four pipeline stages through the Python API and the CLI."""

import json
import shlex
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse import cli
from tallyhouse.election import Election, Settings
from tallyhouse.operators.enrichment import NoCandidatesError
from tallyhouse.plans.catalog import get_all_plans
from tallyhouse.reports.changelogs import get_latest_totals
from tallyhouse.schemas import (
    CANDIDATE_RESPONSE,
    CANDIDATE_TALLY_TOPIC,
    RESPONSE,
    VOTES_TOPIC,
)
from tallyhouse.sources.index import SearchIndex
from tallyhouse.sources.topics import KafkaTopic
from tests.compare import collect_sorted_rows
from tests.rows import (
    add_to_recording,
    time_after_open,
    make_df,
    make_person,
    make_response,
)

CANDIDATE_RESPONSES = [
    make_response(slot, make_person(f"c{slot}"), attempt=0, slot=slot)
    for slot in range(3)
]


def make_voter_responses(voter_numbers: range) -> list[dict]:
    return [
        make_response(number, make_person(f"v{number}")) for number in voter_numbers
    ]


def run(spark, election: Election, voters: range, load: str) -> None:
    responses_df = make_df(spark, RESPONSE, make_voter_responses(voters))
    election.run(
        make_df(spark, CANDIDATE_RESPONSE, CANDIDATE_RESPONSES), responses_df, load
    )


def get_reconciled_vote_total(election: Election) -> int:
    totals = election.cross_check(election.index().read()).collect()
    assert all(
        total.votes == total.gender_votes == total.ledger_votes for total in totals
    )
    return sum(total.votes for total in totals)


def test_election_runs_on_database_with_separate_tallies(spark, out, database_url):
    settings = Settings(
        home=out.path("home"), store=database_url, separate_tallies=True
    )
    run(spark, Election(spark, settings), range(20), "day-1")
    run(spark, Election(spark, settings), range(10, 30), "day-2")
    assert get_reconciled_vote_total(Election(spark, settings)) == 30


def test_replaying_all_topics_leaves_totals_unchanged(spark, out):
    for checkpoint_name in ("lost", "new"):
        election = Election(
            spark, Settings(home=out.path("home"), progress=out.path(checkpoint_name))
        )
        run(spark, election, range(20), checkpoint_name)
        assert get_reconciled_vote_total(election) == 20


@pytest.mark.parametrize("separate", [False, True])
def test_ignore_resends_deduplicates_republished_load(spark, tmp_path, separate):
    ballots = [
        (1, "c1", "v1", time_after_open(), 2),
        (2, "c1", None, time_after_open(), 1),
        (3, "c1", None, time_after_open(), 1),
    ]
    landing_dir = (
        add_to_recording(tmp_path / "data", ballots=ballots) + "/ballots.parquet"
    )
    settings = Settings(
        home=f"{tmp_path}/home", ignore_resends=True, separate_tallies=separate
    )
    election = Election(spark, settings)
    election.count_ballots(landing_dir)
    votes_topic = election.topic(VOTES_TOPIC)
    votes_topic.publish(
        votes_topic.read().select("msg_key", "msg_value", "msg_origin"), "resent"
    )
    election.count_ballots(landing_dir)
    assert votes_topic.read().count() == 6 and collect_sorted_rows(
        election.standings(), "votes"
    ) == [(4,)]


def test_settings_select_kafka_and_search_backends(spark, out):
    settings = Settings(
        home=out.path("home"),
        kafka_servers="broker.example.test:9092",
        topic_names={CANDIDATE_TALLY_TOPIC: "totals"},
        search_url="http://search.example.test",
    )
    election = Election(spark, settings)
    topic = election.topic(CANDIDATE_TALLY_TOPIC)
    assert isinstance(topic, KafkaTopic) and topic.name == "totals"
    assert isinstance(election.index(), SearchIndex)


def test_run_without_candidates_raises_and_records_no_votes(spark, out):
    election = Election(spark, Settings(home=out.path("home")))
    failed_responses_df = make_df(
        spark, CANDIDATE_RESPONSE, [make_response(0, status=503, attempt=0, slot=0)]
    )
    with pytest.raises(NoCandidatesError):
        election.run(
            failed_responses_df,
            make_df(spark, RESPONSE, make_voter_responses(range(3))),
            "day-1",
        )
    assert election.store.votes.read().isEmpty()


def test_active_streams_count_newly_registered_voters(spark, out):
    election = Election(
        spark, Settings(home=out.path("home"), interval="200 milliseconds")
    )

    def wait_for_total(expected_total: int) -> None:
        deadline = time.monotonic() + 120
        tally_topic = election.topic(CANDIDATE_TALLY_TOPIC)
        while (
            sum(row.votes for row in get_latest_totals(tally_topic.read()).collect())
            != expected_total
        ):
            assert time.monotonic() < deadline and not run_future.done()

    with ThreadPoolExecutor(1) as pool:
        run_future = pool.submit(run, spark, election, range(5), "day-1")
        try:
            wait_for_total(5)
            election.register_voters(
                make_df(spark, RESPONSE, make_voter_responses(range(9))), "day-2"
            )
            wait_for_total(9)
        finally:
            for query in spark.streams.active:
                query.stop()


def test_cli_runs_each_stage(spark, tmp_path, capsys):
    data = add_to_recording(
        tmp_path / "data",
        candidate_responses=CANDIDATE_RESPONSES,
        voter_responses=make_voter_responses(range(4)),
        ballots=[
            (1, "c1", "v0", time_after_open(), 1),
            (2, "c1", "postal", time_after_open(), 1),
        ],
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "more.jsonl").write_text(
        "\n".join(map(json.dumps, make_voter_responses(range(3, 6))))
    )
    config_path = tmp_path / "election.toml"
    target_config_path = tmp_path / "copy.toml"
    config_path.write_text(
        f'home = "{tmp_path}/home"\n[topic_names]\nvoting_topic = "cast"'
    )
    target_config_path.write_text(f'home = "{tmp_path}/copy"')

    for command in (
        f"seed --candidates {data}/candidate_responses.parquet",
        f"register --voters {data}/voter_responses.parquet --load day-1",
        f"watch --landing {landing_dir}",
        f"admit --ballots {data}/ballots.parquet",
        "compact",
        "intake",
        "republish --load repair",
        "tally",
        "index",
        "standings",
        "sql --statement 'SELECT party, voter_id FROM votes NATURAL JOIN voting_topic'",
        "sql --statement 'SELECT voter_id, reason FROM rejected_intake'",
        f"count --ballots {data}/ballots.parquet",
        "follow --name total --statement 'SELECT sum(vote) AS votes FROM live_votes'",
        f"sql --statement 'SELECT votes FROM live_total' --save {tmp_path}/total",
        f"snapshot --target {target_config_path}",
    ):
        cli.main([*shlex.split(command), "--config", str(config_path)])

    assert (
        get_reconciled_vote_total(Election(spark, Settings(home=f"{tmp_path}/home")))
        == 7
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/total")) == [(7,)]
    assert (tmp_path / "home/topics/cast").is_dir()
    stdout = capsys.readouterr().out.replace(" ", "")
    for row in (
        "|c1|AdaQuill|Democrat|",
        "|Democrat|postal|",
        "|v0|already_voted|",
        "|votes|7|7|",
    ):
        assert row in stdout


def test_cli_lists_and_runs_plans(spark, odd_election, tmp_path, capsys):
    cli.main(["plans"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_plans()
    )
    output_path = str(tmp_path / "result")
    cli.main(
        ["plan", "election_results", "--data", odd_election, "--save", output_path]
    )
    expected_df = get_all_plans()["election_results"](spark, odd_election)
    assert collect_sorted_rows(spark.read.parquet(output_path)) == collect_sorted_rows(
        expected_df
    )
