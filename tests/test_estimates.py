"""Tests that each estimate is within its stated error bound of the exact result."""

import math
from collections import Counter

import pytest

from tallyhouse.operators.bloom import build_bloom_filter, filter_definitely_absent
from tallyhouse.plans import estimates, live
from tallyhouse.reports.estimates import find_heavy_hitters, estimate_vote_shares
from tallyhouse.schemas import CANDIDATE, MESSAGE, VOTE
from tests.compare import collect_sorted_rows, fetch_sql_rows
from tests.rows import make_df, make_message


def assert_close_counts(estimated_rows, exact_rows) -> None:
    """Assert that rows match exactly, except for an approximate voter count in the last column."""
    voter_counts = {row[:-1]: row[-1] for row in map(tuple, estimated_rows)}
    assert len(voter_counts) == len(estimated_rows)
    assert voter_counts == pytest.approx(
        {row[:-1]: row[-1] for row in exact_rows}, rel=0.05, abs=2
    )


def test_merged_sketches_approximate_distinct_voters(spark, data):
    exact_rows = fetch_sql_rows(
        data,
        """SELECT candidate_id, msg_time::DATE AS day, count(*), count(DISTINCT voter_id)
        FROM vote_events WHERE voter_id IS NOT NULL AND candidate_id IS NOT NULL
        GROUP BY CUBE (candidate_id, day)""",
    )
    assert_close_counts(
        estimates.approx_distinct_voters(spark, data).collect(), exact_rows
    )


def test_streaming_sketches_approximate_distinct_voters_per_party(spark, data):
    exact_rows = fetch_sql_rows(
        data,
        """SELECT party, count(*), count(DISTINCT voter_id)
        FROM vote_events WHERE voter_id IS NOT NULL GROUP BY party""",
    )
    assert_close_counts(
        live.stream_approx_voters_per_party(spark, data).collect(), exact_rows
    )


def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data):
    query = """SELECT date_trunc('hour', msg_time), list(epoch_ms(msg_time - voting_time))
        FROM vote_events WHERE voting_time IS NOT NULL GROUP BY ALL"""
    delays_by_hour = dict(fetch_sql_rows(data, query))
    hourly_rows = estimates.approx_delivery_delay_quantiles(spark, data).collect()
    assert sorted(row.hour_start for row in hourly_rows) == sorted(delays_by_hour)
    for row in hourly_rows:
        delays = delays_by_hour[row.hour_start]
        assert (row.messages, row.max_ms) == (len(delays), max(delays))
        assert row.over_one_minute == sum(delay > 60_000 for delay in delays)
        for quantile, value in (
            (0.5, row.p50_ms),
            (0.9, row.p90_ms),
            (0.99, row.p99_ms),
        ):
            assert value in delays
            assert sum(delay <= value for delay in delays) >= (quantile - 0.005) * len(
                delays
            )
            assert sum(delay < value for delay in delays) <= (quantile + 0.005) * len(
                delays
            )


def assert_heavy_hitters(heavy_hitters, exact_counts: Counter) -> None:
    total = exact_counts.total()
    approx_counts = {row.msg_key: row.approx_messages for row in heavy_hitters}
    assert {row.total_messages for row in heavy_hitters} == {total}
    assert approx_counts.keys() >= {
        key for key, count in exact_counts.items() if count > total / 1000
    }
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= total / 2000
            and abs(estimate - exact_counts[key]) <= total / 2000
        )


def test_finds_all_heavy_hitters(spark, data):
    keys = fetch_sql_rows(
        data, "SELECT msg_key FROM vote_messages WHERE msg_key IS NOT NULL"
    )
    heavy_hitters = estimates.approx_heavy_voter_keys(spark, data).collect()
    assert_heavy_hitters(heavy_hitters, Counter(key for (key,) in keys))


def test_finds_heavy_hitters_when_key_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 3 = 0 THEN '' WHEN id % 600 = 1 THEN 'just heavy'
        WHEN id % 2400 = 2 THEN 'just light' ELSE string(id) END AS msg_key"""
    messages_df = spark.range(0, 400_000, numPartitions=5).selectExpr(key_expr)
    exact_counts = Counter(messages_df.toArrow()["msg_key"].to_pylist())
    assert_heavy_hitters(find_heavy_hitters(messages_df).collect(), exact_counts)


def test_null_keys_produce_no_heavy_hitters(spark):
    assert (
        find_heavy_hitters(
            make_df(spark, MESSAGE, [make_message(0, {})]).repartition(2)
        ).collect()
        == []
    )


def test_ballot_screen_flags_only_unregistered_voters(spark, data):
    query = "SELECT seq, voter_id, candidate_id FROM ballots ANTI JOIN voters USING (voter_id)"
    unregistered_ballots = set(fetch_sql_rows(data, query))
    flagged_ballots = set(
        collect_sorted_rows(estimates.approx_unregistered_ballot_screen(spark, data))
    )
    assert flagged_ballots <= unregistered_ballots
    missed_voters = {voter for _, voter, _ in unregistered_ballots - flagged_ballots}
    assert None not in missed_voters and not missed_voters & {
        voter for _, voter, _ in flagged_ballots
    }
    assert len(missed_voters) <= max(
        2, 0.02 * len({voter for _, voter, _ in unregistered_ballots})
    )


def test_bloom_filter_keeps_low_false_positive_rate_without_broadcast(
    spark, as_if_large
):
    keys_df = spark.range(40_000).selectExpr("id AS seq", "md5(string(id)) AS key")
    bloom_df = build_bloom_filter(keys_df.filter("seq < 20000"), "key")
    absent_seqs = [
        seq
        for (seq,) in collect_sorted_rows(
            filter_definitely_absent(keys_df, bloom_df, "key", "seq"), "seq"
        )
    ]
    assert min(absent_seqs) >= 20_000 and len(absent_seqs) > 0.995 * 20_000
    assert bloom_df.count() <= 20_000 / 16


def test_quick_count_is_within_margin_of_error(spark, data):
    query = """SELECT candidate_id, count(votes.candidate_id)
        FROM candidates LEFT JOIN votes USING (candidate_id) GROUP BY ALL"""
    exact_counts = dict(fetch_sql_rows(data, query))
    population_size = sum(exact_counts.values())
    rows = estimates.quick_count_estimate(spark, data).collect()
    sample_size = sum(row.sampled for row in rows)
    assert sorted(row.candidate_id for row in rows) == sorted(exact_counts)
    assert abs(sample_size - population_size / 10) <= 1.5 * math.sqrt(population_size)
    for row in rows:
        true_share = exact_counts[row.candidate_id] / population_size
        sample_share = row.sampled / sample_size
        margin = 1.96 * math.sqrt(sample_share * (1 - sample_share) / sample_size)
        assert (row.sample_size, row.est_share, row.margin) == pytest.approx(
            (sample_size, sample_share, margin)
        )
        assert (
            abs(sample_share - true_share)
            <= 5 * math.sqrt(true_share * (1 - true_share) / sample_size)
            + 3 / sample_size
        )


def test_duplicate_ledger_rows_are_sampled_independently_and_deterministically(spark):
    votes_df = make_df(spark, VOTE, [("c1", None, None, 1)] * 10_000)
    candidates_df = make_df(spark, CANDIDATE, [("c1",)])
    sample_sizes = {
        estimate_vote_shares(votes_df.repartition(n), candidates_df).first().sampled
        for n in (1, 7)
    }
    assert len(sample_sizes) == 1 and 850 <= sample_sizes.pop() <= 1150
