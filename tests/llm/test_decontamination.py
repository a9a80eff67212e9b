"""Test the suffix automaton and decontamination against a brute-force search of every token window."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.decontamination import decontaminate, find_contamination
from tallyhouse.llm.suffix_automaton import WindowAutomaton
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import (
    assert_input_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

TOKENS_STRATEGY = st.lists(st.integers(0, 2), max_size=14)


def find_occurrences(items, tokens, window_size):
    items_by_ngram = {}
    for item_index, item in enumerate(items):
        for start in range(max(len(item) - window_size + 1, bool(item))):
            items_by_ngram.setdefault(
                tuple(item[start : start + window_size]), set()
            ).add(item_index)
    return {
        (start, start + width, item_index)
        for width in set(map(len, items_by_ngram))
        for start in range(len(tokens) - width + 1)
        for item_index in items_by_ngram.get(tuple(tokens[start : start + width]), ())
    }


def brute_force(rows, items):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    for doc_id, text in rows:
        matches = find_occurrences(
            [tokenize(item) for _, item in items], tokenize(text), 13
        )
        hit_count = len(
            {position for start, end, _ in matches for position in range(start, end)}
        )
        item_ids = sorted(
            map(str, {items[item_index][0] for *_, item_index in matches} - {None})
        )
        yield doc_id, len(
            tokenize(text)
        ), hit_count, item_ids, hit_count > 0 and 20 * hit_count >= len(tokenize(text))


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(max_examples=500, deadline=None)
@given(
    st.lists(TOKENS_STRATEGY, max_size=5),
    st.lists(st.integers(0, 3), max_size=40),
    st.integers(1, 6),
)
def test_automaton_finds_all_matching_windows_and_items(items, tokens, window_size):
    automaton = WindowAutomaton(items, window_size)
    matches = automaton.windows(tokens)
    actual = {
        (start, end, item)
        for start, end, state in matches
        for item in automaton.items[state]
    }
    assert actual == find_occurrences(items, tokens, window_size)


@pytest.mark.parametrize("shard_bytes", [1 << 21, 1000])
def test_matches_brute_force_regardless_of_shard_count(spark, shard_bytes):
    items = [(item_id, generate_text(100 + item_id, 30)) for item_id in range(12)]
    items += [
        (20, items[2][1]),
        (3, "Word"),
        (None, "again, again"),
        (21, None),
        (22, "?!"),
    ]
    rng = random.Random(3)
    rows = make_edge_case_rows()
    for doc_id in range(60):
        excerpts = [
            " ".join(text.split()[rng.randrange(22) :])
            for _, text in rng.sample(items[:12], 2)
        ]
        rows.append(
            (
                doc_id,
                f"{excerpts[0].upper()}\n{generate_text(doc_id, rng.randrange(700))}-{excerpts[1]}",
            )
        )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    result = find_contamination(
        docs,
        with_conflicting_columns(make_benchmark_df(spark, items)),
        shard_bytes=shard_bytes,
    )
    columns = "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    assert collect_sorted_rows(result, *columns) == sort_rows(brute_force(rows, items))
    assert_input_columns_preserved(result, replaced=("n_words",))


def test_drops_documents_at_five_percent_overlap_and_removes_matches_below_threshold(
    spark,
):
    rows = [
        (1, "Quiz" + " x" * 19),
        (2, "A quiz!" + " x" * 19),
        (3, "quizzes"),
        (4, None),
    ]
    result = decontaminate(
        with_conflicting_columns(make_documents_df(spark, rows)),
        make_benchmark_df(spark, [(1, "quiz")]),
    )
    assert collect_sorted_rows(result, "doc_id", "text") == [
        (2, "A !" + " x" * 19),
        *rows[2:],
    ]
    assert_input_columns_preserved(result)


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    assert collect_sorted_rows(
        decontaminate(
            make_documents_df(spark, [(1, "a")]), make_benchmark_df(spark, [])
        )
    ) == [(1, "a")]
