"""Scalability tests for query plan efficiency, data skew and shared scratch storage."""

import hashlib
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyhouse.jobs import daily_tally
from tallyhouse.operators.constraints import first_arrival_wins
from tallyhouse.operators.keyed import detect_hot_keys, salted_join, with_key_totals
from tallyhouse.operators.messages import decode_votes
from tallyhouse.operators.running import (
    chunk_by_arrival,
    chunk_by_sequence,
    with_previous,
)
from tallyhouse.plans.catalog import get_all_plans
from tallyhouse.reports.changelogs import get_latest_totals
from tallyhouse.reports.delivery import registration_outages
from tallyhouse.schemas import ARRIVAL_ORDER, BALLOT
from tallyhouse.session import materialize, new_scratch_path, get_shared_folder
from tallyhouse.streaming.intake import start_ballot_intake
from tallyhouse.streaming.runner import await_all
from tallyhouse.streaming.tallies import start_tally_from_backlog
from tallyhouse.streaming.voters import start_turnout
from tests.compare import collect_sorted_rows
from tests.metrics import measured
from tests.rows import time_after_open, make_df

NUM_ROWS = 60_000
KEY, ORDER = ["key"], ["seq"]

HOT_KEY_OPERATORS = {
    "first_arrival_wins": lambda df: first_arrival_wins(df, "key", ORDER),
    "salted_join": lambda df: salted_join(
        df, df.groupBy(KEY).count(), KEY, ORDER, "left"
    ),
    "with_key_totals": lambda df: with_key_totals(
        df, KEY, ORDER, detect_hot_keys(df, KEY), size=(F.sum, F.lit(1))
    ),
    "with_previous": lambda df: with_previous(
        df, KEY, ORDER, chunk_by_sequence(df, "seq"), [], detect_hot_keys(df, KEY)
    ),
}


def make_timestamped_votes_topic(spark, out, num_days: int = 10):
    """Create a topic with ``NUM_ROWS`` votes spread over ``num_days``, stored in arrival order."""
    topic = out.topic("votes")
    messages_df = spark.range(0, NUM_ROWS, 1, num_days).selectExpr(
        "id % 2 AS msg_partition",
        "id DIV 2 AS msg_offset",
        f"TIMESTAMP_NTZ '2024-03-08' + INTERVAL '1' DAY * (id DIV {NUM_ROWS // num_days}) AS msg_time",
        """binary('{"candidate_id": "a", "vote": 1}') AS msg_value""",
    )
    topic.table.append(messages_df, "all")
    return topic


def assert_balanced_partitions(df) -> None:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS and max(partition_sizes) < NUM_ROWS / 5


@pytest.fixture
def explain(spark, odd_election, capsys):
    def get_physical_plan(name: str) -> str:
        get_all_plans()[name](spark, odd_election).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", HOT_KEY_OPERATORS)
def test_hot_key_is_distributed_across_tasks(spark, as_if_large, name):
    skewed_df = spark.range(NUM_ROWS).selectExpr(
        "id * 1000 AS seq",
        "if(id % 3 = 0, 'hot', string(id)) AS key",
        "string(NULL) AS reason",
    )
    with measured(spark) as read_metrics:
        assert_balanced_partitions(materialize(HOT_KEY_OPERATORS[name](skewed_df)))
    assert read_metrics.largest_task < NUM_ROWS / 3


@pytest.mark.parametrize("seq", ["id * 100000", "if(id = 0, -1e18, id)"])
def test_sparse_or_clustered_sequence_numbers_do_not_cause_skew(
    spark, as_if_large, seq
):
    responses_df = spark.range(NUM_ROWS).selectExpr(
        f"bigint({seq}) AS seq", "if(id % 50 < 3, 500, 200) AS status_code"
    )
    with measured(spark) as read_metrics:
        assert registration_outages(responses_df).count() == NUM_ROWS / 50
    assert 0 < read_metrics.largest_task < NUM_ROWS / 5


def test_small_batch_avoids_full_scan_of_roll_and_ledger(spark, out, store, progress):
    voters_df = spark.range(0, 5 * NUM_ROWS, 1, 2).selectExpr(
        "md5(string(id)) AS voter_id", "'Ada' AS voter_name"
    )
    store.voters.append(voters_df, "roll")
    store.votes.append(voters_df.filter("voter_id < '8'"), "ledger")
    ballots = out.table("ballots", BALLOT)
    topic = out.topic("votes")
    turnout = out.table("turnout")
    voter_ids = [hashlib.md5(str(i).encode()).hexdigest() for i in range(20)]
    for start in (0, 10):
        ballots.append(
            make_df(
                spark,
                BALLOT,
                [(n, "a", voter_ids[n]) for n in range(start, start + 10)],
            ),
            str(start),
        )
        with measured(spark) as read_metrics:
            journal = out.journal("ballots")
            await_all(
                start_ballot_intake(
                    ballots.stream(), store, topic, journal, progress.child("in")
                )
            )
            await_all(
                start_turnout(topic, store.voters, turnout, progress.child("turnout"))
            )
    assert 0 < read_metrics.stored_rows < 0.05 * 5 * NUM_ROWS
    expected_voters = sorted(
        (voter_id, "Ada") for voter_id in voter_ids if voter_id >= "8"
    )
    assert (
        collect_sorted_rows(decode_votes(topic.read()), "voter_id", "voter_name")
        == expected_voters
    )
    assert collect_sorted_rows(turnout.read(), "registered", "voted") == [
        (5 * NUM_ROWS, len(expected_voters))
    ]


def test_stream_skips_backlog_after_backfill(spark, out, progress):
    votes = make_timestamped_votes_topic(spark, out)
    totals = out.topic("totals")
    with measured(spark) as read_metrics:
        await_all(
            start_tally_from_backlog(
                votes, time_after_open(days=9), out.table("backlog"), totals, progress
            )
        )
    assert NUM_ROWS < read_metrics.stored_rows < 1.15 * NUM_ROWS
    assert collect_sorted_rows(get_latest_totals(totals.read()), "votes") == [
        (NUM_ROWS,)
    ]


def test_daily_load_scans_only_requested_day(spark, out):
    messages_df = make_timestamped_votes_topic(spark, out).read()
    tables = [
        out.table(name, daily_tally.DAILY_TALLY) for name in ("increments", "summary")
    ]
    day = daily_tally.list_arrival_days(messages_df)[4]
    with measured(spark) as read_metrics:
        daily_tally.load_days(messages_df, *tables, [day])
    assert (
        read_metrics.stored_rows < 0.11 * NUM_ROWS
        and tables[1].read().first().messages == NUM_ROWS / 10
    )


def test_messages_with_same_timestamp_are_distributed_across_tasks(spark, as_if_large):
    messages_df = spark.range(NUM_ROWS).selectExpr(
        f"TIMESTAMP_NTZ '2024-03-08' + INTERVAL '1' SECOND * least(id, {NUM_ROWS // 2}) AS msg_time",
        "0 AS msg_partition",
        "id * 100 AS msg_offset",
    )
    lagged_df = materialize(
        with_previous(messages_df, [], ARRIVAL_ORDER, chunk_by_arrival(messages_df), [])
    )
    assert_balanced_partitions(lagged_df)
    assert (
        lagged_df.filter("previous.msg_offset = msg_offset - 100").count()
        == NUM_ROWS - 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "votes_per_candidate",
        "recount_audit",
        "candidate_label_variants",
        "approx_delivery_delay_quantiles",
        "current_totals_from_changelog",
        "tally_topics_consistency",
    ],
)
def test_topic_is_parsed_once_without_python_udfs(explain, name):
    plan = explain(name)
    assert len(re.findall(r"from_json\(ArrayType", plan)) == 1
    assert "Python" not in plan and "address" not in plan


def test_recount_reads_one_column_and_shuffles_only_partial_sums(explain):
    plan = explain("votes_per_candidate")
    assert "ReadSchema: struct<msg_value:binary>" in plan
    assert len(re.findall(r"\) Exchange", plan)) == 1 and "partial_sum(vote" in plan


@pytest.mark.parametrize(
    "name",
    [
        "votes_by_gender",
        "turnout_by_region",
        "projected_result",
        "cumulative_votes_by_hour",
    ],
)
def test_reports_do_not_force_broadcast_or_read_contact_columns(
    explain, as_if_large, name
):
    assert not re.search("Broadcast|CartesianProduct|email|phone", explain(name))


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
