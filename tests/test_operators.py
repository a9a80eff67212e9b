"""Test operators against brute force on skewed data, where one key has a third of the rows."""

import random
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.components import connected_components
from tallyhouse.operators.constraints import first_arrival_wins
from tallyhouse.operators.intervals import count_following_events
from tallyhouse.operators.keyed import (
    detect_hot_keys,
    left_join_nullable_key,
    salted_join,
    subtract_distinct,
    with_key_totals,
)
from tallyhouse.operators.running import chunk_by_sequence, with_preceding_totals
from tallyhouse.operators.similar_text import find_similar_pairs
from tests.compare import assert_same_rows
from tests.rows import time_after_open, make_df

KEYS = ["hot", "hot", "hot", "a", "b", "A", "", " a", None]
HOT_KEY_CONDITIONS = ("true", "false", "key <=> 'hot'")


@pytest.fixture
def draw() -> random.Random:
    return random.Random(7)


def edit_distance(source: str, target: str) -> int:
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.sampled_from(KEYS), st.sampled_from([None, None, "bad"])),
        min_size=12,
    ),
    st.sets(st.sampled_from(KEYS), max_size=3),
)
def test_enforce_unique_key_matches_sequential_inserts(
    spark, incoming_rows, existing_keys
):
    expected, first_seq_by_key = [], {}
    for seq, (key, reason) in enumerate(incoming_rows):
        if reason or key is None:
            expected.append((seq, reason, None))
        elif key in existing_keys:
            expected.append((seq, "taken", None))
        elif first_seq_by_key.setdefault(key, seq) == seq:
            expected.append((seq, None, None))
        else:
            expected.append((seq, "repeated", first_seq_by_key[key]))

    reversed_rows = [(seq, *row) for seq, row in enumerate(incoming_rows)][::-1]
    incoming_df = make_df(spark, "seq LONG, key STRING, reason STRING", reversed_rows)
    existing_df = make_df(spark, "key STRING", [(key,) for key in existing_keys])
    result_df = first_arrival_wins(incoming_df, "key", ["seq"], existing_df)
    assert_same_rows(result_df.select("seq", "reason", "winner").collect(), expected)


@pytest.mark.parametrize("hot", HOT_KEY_CONDITIONS)
@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, draw, how, hot):
    left_df = make_df(
        spark, "key STRING, seq LONG", [(draw.choice(KEYS), n % 70) for n in range(90)]
    )
    right_df = make_df(
        spark, "key STRING, mark INT", [("hot", 1), ("hot", 2), ("", 3), (None, 4)]
    )
    result_df = salted_join(left_df, right_df, ["key"], ["seq"], how, F.expr(hot))
    assert_same_rows(result_df.collect(), left_df.join(right_df, "key", how).collect())


def test_left_join_preserves_rows_with_null_keys(spark, draw):
    left_df = make_df(
        spark, "key STRING, seq LONG", [(draw.choice(KEYS), n) for n in range(40)]
    )
    right_df = make_df(spark, "key STRING, mark INT", [("hot", 1), (None, 2)])
    result_df = left_join_nullable_key(left_df, right_df, "key")
    assert_same_rows(
        result_df.collect(), left_df.join(right_df, "key", "left").collect()
    )


def test_subtract_distinct_deduplicates_and_is_null_safe(spark):
    left_df = make_df(
        spark, "a INT, b INT", [(1, 1), (1, 1), (2, None), (3, None), (None, None)]
    )
    right_df = make_df(
        spark, "b INT, a INT, c INT", [(None, 2, 0), (None, None, 0), (9, 1, 0)]
    )
    assert_same_rows(
        subtract_distinct(left_df, right_df).collect(), [(1, 1), (3, None)]
    )


def test_detects_hot_keys_with_few_false_positives(spark):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id) END AS key"
    )
    df = spark.range(30_000).selectExpr("id", key_expr)
    hot_keys = {row.key for row in df.filter(detect_hot_keys(df, ["key"])).collect()}
    assert {"hot", None} <= hot_keys and len(hot_keys) < 30
    assert df.filter(detect_hot_keys(df, ["id"])).isEmpty()


@pytest.mark.parametrize("hot", HOT_KEY_CONDITIONS)
def test_key_totals_are_independent_of_hot_key_condition(spark, draw, hot):
    rows = [(draw.choice(KEYS[:-1]), seq) for seq in range(120)]
    totals_df = with_key_totals(
        make_df(spark, "key STRING, seq LONG", rows),
        ["key"],
        ["seq"],
        F.expr(hot),
        size=(F.sum, F.lit(1)),
        last=(F.max, F.col("seq")),
    )
    seqs_by_key = {
        key: [seq for row_key, seq in rows if row_key == key] for key in KEYS
    }
    expected = [
        (key, seq, len(seqs_by_key[key]), max(seqs_by_key[key])) for key, seq in rows
    ]
    assert_same_rows(totals_df.collect(), expected)


@pytest.mark.parametrize("hot", HOT_KEY_CONDITIONS)
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_chunks(spark, draw, descending, hot):
    seqs = draw.sample(range(-300_000, 300_000), 150)
    rows = [(draw.choice(KEYS), seq, draw.choice([None, -2, 1, 5])) for seq in seqs]

    def sum_preceding(key, seq):
        preceding = [
            v
            for k, s, v in rows
            if k == key and s != seq and (s > seq) == descending and v
        ]
        return sum(preceding) if preceding else None

    df = make_df(spark, "key STRING, seq LONG, value LONG", rows)
    totals_df = with_preceding_totals(
        df,
        ["key"],
        ["seq"],
        chunk_by_sequence(df, "seq"),
        descending,
        F.expr(hot),
        total=(F.sum, F.col("value")),
    )
    assert_same_rows(
        totals_df.collect(), [(*row, sum_preceding(*row[:2])) for row in rows]
    )


def test_count_following_events_uses_inclusive_bounds(spark, draw):
    def make_events(count):
        return [
            (draw.choice(KEYS[:5]), time_after_open(seconds=10 * draw.randrange(30)))
            for _ in range(count)
        ]

    rows = [(n, *event) for n, event in enumerate(make_events(60))]
    events = make_events(60)

    def aggregate_window(key, start):
        timestamps = [
            t for k, t in events if k == key and 0 <= (t - start).total_seconds() <= 30
        ]
        return len(timestamps), min(timestamps, default=None)

    result_df = count_following_events(
        make_df(spark, "id INT, key STRING, time TIMESTAMP_NTZ", rows),
        make_df(spark, "key STRING, time TIMESTAMP_NTZ", events),
        "key",
        "time",
        limit_seconds=30,
    )
    assert_same_rows(
        result_df.collect(), [(*row, *aggregate_window(*row[1:])) for row in rows]
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark, draw):
    nodes = draw.sample(range(1000), 400)
    chain = nodes[:200]
    star = nodes[200:300]
    rest = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *((draw.choice(rest), draw.choice(rest)) for _ in range(70)),
    ]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)

    edges_df = make_df(
        spark, "one INT, other INT", [*edges, *edges[:9], (None, chain[0])]
    )
    assert_same_rows(
        connected_components(edges_df, "one", "other").collect(),
        [
            (node, min(component))
            for node, component in components.items()
            if node != min(component)
        ],
    )


def test_connected_components_handles_large_graph_with_low_and_high_id_hubs(spark):
    edges_df = spark.range(10, 30_010).selectExpr(
        "id", "array(0, 1, 99999)[id % 3] AS hub"
    )
    sizes_df = connected_components(edges_df, "id", "hub").groupBy("root").count()
    assert dict(sizes_df.collect()) == {0: 10_000, 1: 10_000, 11: 10_000}


@pytest.mark.parametrize("crowded_segment", [0, 12, 10_000])
def test_finds_all_similar_pairs_with_either_filter(spark, draw, crowded_segment):
    texts = {
        (draw.choice([1, 1, 2]), "".join(draw.choices("ab𝔵", k=draw.randrange(10))))
        for _ in range(250)
    }
    expected = [
        (block, text, other_text, edit_distance(text, other_text))
        for (block, text), (other_block, other_text) in combinations(sorted(texts), 2)
        if block == other_block and edit_distance(text, other_text) <= 2
    ]
    pairs_df = find_similar_pairs(
        make_df(spark, "block INT, text STRING", texts), crowded_segment
    )
    assert_same_rows(pairs_df.collect(), expected)
